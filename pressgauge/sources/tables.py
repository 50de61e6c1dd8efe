"""Read input tables with their declared schemas."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressgauge.execution import repartition_if_small, stage_and_count
from pressgauge.files import Folder
from pressgauge.functions.markup import Allowlist
from pressgauge.period import Period
from pressgauge.roster import Roster
from pressgauge.sources.news_store import NewsStore
from pressgauge.sources.schemas import TABLE_SCHEMAS
from pressgauge.vocabulary import Vocabulary

# Format and reader options by file extension. Any other path is read as Parquet.
_TEXT_FORMATS = {
    ".csv": (
        "csv",
        {"header": True, "escape": '"', "multiLine": True, "enforceSchema": False},
    ),
    ".jsonl": ("json", {}),
}
_STRICT = {"mode": "FAILFAST", "timeZone": "UTC"}

MAX_BROADCAST_PAYLOADS = 4_000_000


def read_table(
    spark: SparkSession, name: str, path: str, period: Period | None = None
) -> DataFrame:
    """Read the table `name` from Parquet, or from a path that ends in `.csv` or `.jsonl`.

    `news` may also be a news store, and `lexicon` a `.txt` word list. Records that do not match the
    schema raise an error. If `period` is given, only rows published in it are returned, and a news
    store prunes the partitions of other months.
    """
    if name == "news" and NewsStore.exists(spark, path):
        return NewsStore.open(spark, path).read(period)
    if name == "lexicon" and path.endswith(".txt"):
        return read_word_list(spark, path)
    file_format, options = _infer_format(path)
    table = spark.read.load(path, file_format, TABLE_SCHEMAS[name], **options)
    return table.filter(period.contains()) if period else table


def deduplicate_payloads(scan: DataFrame) -> DataFrame:
    """Deduplicate a Parquet scan of payloads on `payload_seq`.

    The row to keep is chosen using only the key, file path and row index. As long as the duplicate
    keys are few enough to broadcast, the bodies are read once and never shuffled.
    """
    with_row_id = scan.withColumn(
        "_place", F.xxhash64("_metadata.file_path", "_metadata.row_index")
    )
    min_row_id = F.min("_place").alias("_kept")
    key_counts = with_row_id.groupBy("payload_seq").agg(
        F.count("*").alias("n"), min_row_id
    )
    duplicate_keys, duplicate_count = stage_and_count(
        key_counts.filter("n > 1").drop("n")
    )
    if duplicate_count > MAX_BROADCAST_PAYLOADS:
        return scan.dropDuplicates(["payload_seq"])
    joined = with_row_id.join(F.broadcast(duplicate_keys), "payload_seq", "left")
    return joined.filter("_kept IS NULL OR _kept = _place").select(scan.columns)


def read_word_list(spark: SparkSession, path: str) -> DataFrame:
    """Read a lexicon in the common tab-separated format: token, valence and any extra fields.

    Published lists contain a few duplicate tokens; the last occurrence of each is kept.
    """
    fields = F.split("value", "\t")
    lines = spark.read.text(path).withColumn("line", F.monotonically_increasing_id())
    by_token = lines.filter(F.trim("value") != "").groupBy(fields[0].alias("token"))
    return by_token.agg(
        F.max_by(fields[1].cast("decimal(4,2)"), "line").alias("valence")
    )


def stream_table(
    spark: SparkSession, name: str, path: str, **options: object
) -> DataFrame:
    """Read the files that land at `path` as a stream of the table `name`."""
    if NewsStore.exists(spark, path):
        raise ValueError(
            f"{path} is a store; a stream needs a folder in which plain files land"
        )
    # Spark treats a literal path as a folder. A glob pattern can also match a single file, or a
    # landing folder that the collector has not created yet.
    parent, separator, basename = path.rstrip("/").rpartition("/")
    file_format, defaults = _infer_format(path)
    glob_pattern = f"{parent}{separator}{{{basename}}}"
    return spark.readStream.load(
        glob_pattern, file_format, TABLE_SCHEMAS[name], **defaults | options
    )


def _infer_format(path: str) -> tuple[str, dict[str, object]]:
    if format_spec := _TEXT_FORMATS.get(PurePosixPath(path).suffix):
        return format_spec[0], format_spec[1] | _STRICT
    return "parquet", {}


@dataclass(frozen=True)
class Tables:
    """Locates and reads a job's input tables.

    Each table is read from `<folder>/<name>.parquet`, a file or a folder of files, unless `paths`
    overrides its location.
    """

    spark: SparkSession
    folder: str
    paths: Mapping[str, str] = field(default_factory=dict)

    def path(self, name: str) -> str:
        """Return the table's path."""
        return self.paths.get(name, f"{self.folder}/{name}.parquet")

    def read(self, name: str, period: Period | None = None) -> DataFrame:
        """Read the table, optionally filtered to rows published in `period`."""
        return read_table(self.spark, name, self.path(name), period)

    def read_files(self, name: str, files: Sequence[str]) -> DataFrame:
        """Read only the given files of the table."""
        file_format, options = _infer_format(self.path(name))
        return self.spark.read.load(
            list(files), file_format, TABLE_SCHEMAS[name], **options
        )

    def texts(self, name: str, period: Period | None = None) -> DataFrame:
        """Like `read`, but repartition a small table to parallelize heavy text processing."""
        table = self.read(name, period)
        return repartition_if_small(table, key=table.columns[0])

    def payloads(self, name: str) -> DataFrame:
        """Like `texts`, but for a landing table, deduplicated on `payload_seq`."""
        table = self.read(name)
        is_parquet = _infer_format(self.path(name))[0] == "parquet"
        deduplicated = (
            deduplicate_payloads(table)
            if is_parquet
            else table.dropDuplicates(["payload_seq"])
        )
        return repartition_if_small(deduplicated, "payload_seq")

    def stream(self, name: str, **options: object) -> DataFrame:
        """Read the table as a stream, passing `options` to Spark's file source."""
        return stream_table(self.spark, name, self.path(name), **options)

    def roster(self) -> Roster:
        """Load the roster of tracked politicians."""
        return Roster.from_table(self.read("politicians"))

    def vocabulary(self) -> Vocabulary:
        """Load the sentiment scorer's lookup tables. `scorer_phrases` is optional."""
        phrases = self._if_present("scorer_phrases")
        return Vocabulary(self.read("lexicon"), self.read("modifier_words"), phrases)

    def allowlist(self) -> Allowlist:
        """Load the HTML sanitizer allowlist from `markup_allowlist`, or the default if absent."""
        rules = self._if_present("markup_allowlist")
        return Allowlist() if rules is None else Allowlist.from_table(rules)

    def _if_present(self, name: str) -> DataFrame | None:
        is_present = name in self.paths or Folder(self.spark, self.path(name)).exists()
        return self.read(name) if is_present else None
