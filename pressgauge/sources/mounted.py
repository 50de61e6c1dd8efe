"""Distributed listing and reading of many small files on a filesystem mounted on every executor.

Spark's file sources hold the whole file index on the driver and launch a task for every few dozen
files. Here the paths are DataFrame rows, so they can be joined before any file is opened.
"""

from __future__ import annotations

import os
import sys
from collections.abc import Callable, Iterator
from contextlib import suppress
from functools import reduce
from itertools import islice

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressgauge.execution import stage_and_count

PATHS_PER_BATCH = 10_000
CHARACTERS_PER_BATCH = 1 << 22

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def list_files(spark: SparkSession, root: str) -> DataFrame:
    """Recursively list files under `root` as a binary `path`, skipping those hidden to Spark."""
    folders = spark.range(1, numPartitions=1).select(F.lit(os.fsencode(root)))
    files_by_depth = []
    while True:
        entries = folders.mapInArrow(_list_folders, "path binary, is_folder boolean")
        entries, subfolder_count = stage_and_count(entries, F.col("is_folder"))
        files_by_depth.append(entries.filter("NOT is_folder").select("path"))
        if not subfolder_count:
            return reduce(DataFrame.union, files_by_depth)
        num_partitions = min(subfolder_count, spark.sparkContext.defaultParallelism)
        folders = entries.filter("is_folder").select("path").repartition(num_partitions)


def read_files(files: DataFrame, decode: Callable[[bytes], str | None]) -> DataFrame:
    """Replace `path` with the file's decoded `body`, which is null if empty or unreadable."""

    def read_batches(batches: Iterator) -> Iterator:
        import pyarrow as pa

        for batch in batches:
            passthrough = batch.drop_columns("path")
            bodies = []
            buffered_chars = 0
            for end, path in enumerate(batch["path"].to_pylist(), start=1):
                bodies.append(
                    decode(content) if (content := _read_file_bytes(path)) else None
                )
                buffered_chars += len(bodies[-1] or "")
                if buffered_chars >= CHARACTERS_PER_BATCH or end == batch.num_rows:
                    rows = passthrough.slice(end - len(bodies), len(bodies))
                    yield rows.append_column("body", pa.array(bodies, pa.string()))
                    bodies, buffered_chars = [], 0

    output_template = files.drop("path").withColumn("body", F.lit(None).cast("string"))
    return files.mapInArrow(read_batches, output_template.schema)


def _list_folders(batches: Iterator) -> Iterator:
    import pyarrow as pa

    folders = (folder for batch in batches for folder in batch.column(0).to_pylist())
    entries = (entry for folder in folders for entry in _scan_folder(folder))
    while chunk := list(islice(entries, PATHS_PER_BATCH)):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*chunk)], ["path", "is_folder"]
        )


def _scan_folder(folder: bytes) -> Iterator[tuple[bytes, bool]]:
    with suppress(OSError), os.scandir(folder) as entries:
        for entry in entries:
            with suppress(OSError):
                if not _is_hidden(entry.name) and (entry.is_file() or entry.is_dir()):
                    yield entry.path, entry.is_dir()


def _is_hidden(name: bytes) -> bool:
    is_marker = name.startswith(b"_") and b"=" not in name
    return is_marker or name.startswith(b".") or name.endswith(b"._COPYING_")


def _read_file_bytes(path: bytes) -> bytes | None:
    try:
        with open(path, "rb", buffering=0) as file:
            return file.read()
    except OSError:
        return None
