"""Read feed documents and search responses that a collector saved as one file per payload.

A download folder contains `manifest.jsonl` and a `bodies` folder. The manifest is a file or a
folder of files with one line per payload, holding every column except the body. Under `bodies`,
the first number in a file's path is its `payload_seq`, as in `bodies/1041.xml`.
"""

from __future__ import annotations

import codecs
import logging
import re
import sys
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressgauge.execution import broadcast_if_small, stage, stage_and_count, staging
from pressgauge.files import Folder
from pressgauge.sources import mounted
from pressgauge.sources.append_table import AppendTable
from pressgauge.sources.tables import read_table

log = logging.getLogger(__name__)

MAX_NAMED_RETRIES = 10_000
FILES_PER_TASK = 4000

# Order matters: the UTF-32LE byte order mark starts with the UTF-16LE one.
_BOM_ENCODINGS = {
    codecs.BOM_UTF8: "utf-8-sig",
    codecs.BOM_UTF32_LE: "utf-32",
    codecs.BOM_UTF32_BE: "utf-32",
    codecs.BOM_UTF16_LE: "utf-16",
    codecs.BOM_UTF16_BE: "utf-16",
}
_XML_ENCODING_PATTERN = re.compile(
    rb"""\s*<\?xml[^>]*\sencoding\s*=\s*["']([\w.:-]+)"""
)

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def decode(content: bytes) -> str | None:
    """The text by its byte order mark, else its declared encoding, else UTF-8; or None."""
    bom_encoding = next(
        (name for bom, name in _BOM_ENCODINGS.items() if content.startswith(bom)), None
    )
    xml_match = _XML_ENCODING_PATTERN.match(content)
    try:
        return content.decode(
            bom_encoding or (xml_match[1].decode() if xml_match else "utf-8")
        )
    except (LookupError, UnicodeError):
        return None


@contextmanager
def unread_downloads(
    spark: SparkSession, name: str, folder: str, ledger_path: str
) -> Iterator[DataFrame]:
    """Yield the payloads not yet recorded in the ledger, as rows of the landing table `name`.

    Payloads are marked as read when the `with` block exits without an error. A missing, empty or
    undecodable file produces a null body, is logged, and is retried on the next run.
    """
    ledger = AppendTable(spark, ledger_path, "payload_seq bigint")
    manifest = read_table(spark, name, f"{folder}/manifest.jsonl").drop("body")
    with staging():
        unread, unread_count = stage_and_count(
            manifest.join(ledger.read(), "payload_seq", "anti").distinct()
        )
        num_partitions = max(
            spark.sparkContext.defaultParallelism, unread_count // FILES_PER_TASK
        )
        payloads = _with_bodies(
            unread, ledger.read(), f"{folder}/bodies", num_partitions
        )
        # Stage a flag so that identifying readable payloads doesn't scan the bodies again.
        payloads = stage(payloads.withColumn("_readable", F.isnotnull("body")))
        readable = payloads.filter("_readable").select(*manifest.columns, "body")

        failed = stage(unread.join(readable, "payload_seq", "anti"))
        for row in failed.select("payload_seq").toLocalIterator():
            log.warning(
                "payload %d in %s is unreadable; a later run tries again",
                row[0],
                folder,
            )
        yield readable.unionByName(failed, allowMissingColumns=True)
        ledger.append(readable.select("payload_seq"))


def _with_bodies(
    unread: DataFrame, processed: DataFrame, path: str, num_partitions: int
) -> DataFrame:
    """Inner join `unread` to the files under `path`, adding the decoded `body` (null on failure)."""
    spark = unread.sparkSession
    folder = Folder(spark, path)
    if (root := folder.mounted_path()) and folder.is_folder():
        files = mounted.list_files(spark, root)
        files = files.select(
            _payload_seq_from_path(F.col("path").cast("string")), "path"
        )
        unread_files = files.join(unread.hint("shuffle_hash"), "payload_seq")
        return mounted.read_files(
            unread_files.repartition(num_partitions, "path"), decode
        )

    files = (
        _read_body_files(spark, path)
        .filter(_may_be_unread(unread, processed))
        .coalesce(num_partitions)
    )
    # Use a UDF because Spark's built-in decode supports only Unicode encodings and Latin-1.
    body = F.udf(decode, "string", useArrow=True)("content").alias("body")
    return files.join(broadcast_if_small(unread), "payload_seq").select(
        *unread.columns, body
    )


def _may_be_unread(unread: DataFrame, processed: DataFrame) -> Column:
    """Build a `payload_seq` predicate that lets Spark skip processed files without opening them."""
    (high_water_mark,) = processed.agg(F.max("payload_seq")).first()
    is_new = (
        F.lit(True)
        if high_water_mark is None
        else F.col("payload_seq") > high_water_mark
    )
    retry_seqs = [
        row.payload_seq for row in unread.filter(~is_new).take(MAX_NAMED_RETRIES + 1)
    ]
    if len(retry_seqs) > MAX_NAMED_RETRIES:
        return F.lit(True)
    return is_new | F.col("payload_seq").isin(retry_seqs)


def _read_body_files(spark: SparkSession, path: str) -> DataFrame:
    """Return (payload_seq, content) for each file, skipping corrupt or missing ones."""
    options = dict(
        recursiveFileLookup=True, ignoreCorruptFiles=True, ignoreMissingFiles=True
    )
    files = spark.read.load(path, "binaryFile", **options)
    return files.select(_payload_seq_from_path(F.col("_metadata.file_path")), "content")


def _payload_seq_from_path(path: Column) -> Column:
    return (
        F.regexp_extract(path, r".*/bodies/\D*(\d+)", 1)
        .try_cast("bigint")
        .alias("payload_seq")
    )
