"""Execution utilities: shared scratch storage, staged results and concurrent Spark actions."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F

from pressgauge.files import UniqueFolder

T = TypeVar("T")

MAX_TASKS_PER_SPLIT = 8
MAX_BROADCAST_ROWS = 200_000
MAX_SETTINGS_ROWS = 10_000

_staged_dirs: ContextVar[list[UniqueFolder] | None] = ContextVar("staged", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a local session without that setting falls back on a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="pressgauge-"))
    return sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return UniqueFolder(spark, get_checkpoint_dir(spark), purpose).path


def stage(rows: DataFrame) -> DataFrame:
    """Materialize `rows` as Parquet in the checkpoint directory and read them back.

    This truncates the lineage in a way that survives executor loss. Unlike a checkpoint, the
    written table supports column pruning downstream and gives Spark an accurate size for choosing
    a join strategy. The files are deleted when the enclosing `staging` block exits or, if there is
    none, when the application ends.
    """
    return stage_with_cleanup(lambda: rows)


def stage_with_cleanup(compute: Callable[[], DataFrame]) -> DataFrame:
    """Stage the result of `compute`, then delete any intermediate tables it staged."""
    return _staged(compute)[0]


class IterationCheckpointer:
    """Stages each state of an iterative algorithm, deleting it once the next has been written."""

    def __init__(self) -> None:
        self._last: UniqueFolder | None = None

    def stage(self, rows: DataFrame) -> DataFrame:
        """Stage the next state. The previous state is no longer readable afterwards."""
        previous_dir = self._last
        rows, self._last = _staged(lambda: rows)
        if previous_dir:
            previous_dir.remove()
        return rows


def _staged(compute: Callable[[], DataFrame]) -> tuple[DataFrame, UniqueFolder]:
    with staging():
        df = compute()
        spark = df.sparkSession
        stage_dir = UniqueFolder(spark, get_checkpoint_dir(spark), "stage")
        df.write.parquet(stage_dir.path)
    if (cleanup_dirs := _staged_dirs.get()) is None:
        stage_dir.remove_on_exit()
    else:
        cleanup_dirs.append(stage_dir)
    return spark.read.schema(df.schema).parquet(stage_dir.path), stage_dir


@contextmanager
def staging() -> Iterator[None]:
    """Delete tables staged in this block on exit, so that long-running jobs do not leak them."""
    cleanup_dirs: list[UniqueFolder] = []
    token = _staged_dirs.set(cleanup_dirs)
    try:
        yield
    finally:
        _staged_dirs.reset(token)
        for stage_dir in cleanup_dirs:
            stage_dir.remove()


def stage_and_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, int]:
    """Stage `rows` and count them (or only those matching `condition`) in a single pass."""
    rows, get_count = observe_count(rows, condition)
    return stage(rows), get_count()


def observe_count(
    rows: DataFrame, condition: Column | None = None
) -> tuple[DataFrame, Callable[[], int]]:
    """Return `rows` with a count observation, and a function to get the count after the write."""
    observation = Observation()
    count_expr = F.count(F.lit(1)) if condition is None else F.count_if(condition)
    return (
        rows.observe(observation, count_expr.alias("rows")),
        lambda: observation.get["rows"],
    )


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow table if it has few rows; a larger one is shuffled.

    Without the hint, Spark starts shuffling the large side of a join whenever it cannot estimate
    the size of the small side in advance.
    """
    return F.broadcast(table) if is_broadcastable(table) else table


def is_broadcastable(table: DataFrame) -> bool:
    """Return whether a narrow table has few enough rows to be broadcast."""
    return table.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS


def collect_config_rows(table: DataFrame) -> list[Row]:
    """Collect a manually maintained config table to inline in the plan. Raise if it is too big."""
    rows = table.take(MAX_SETTINGS_ROWS + 1)
    if len(rows) > MAX_SETTINGS_ROWS:
        raise ValueError(
            f"a table of settings may have at most {MAX_SETTINGS_ROWS} rows"
        )
    return rows


def repartition_if_small(df: DataFrame, key: str) -> DataFrame:
    """Repartition a small table to increase parallelism before expensive text processing.

    A scan with enough splits to keep half the cores busy is returned unchanged, so a large table
    never incurs this shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_splits = df.rdd.getNumPartitions()
    if not 0 < 2 * num_splits < num_cores:
        return df
    return df.repartition(min(num_cores, MAX_TASKS_PER_SPLIT * num_splits), key)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order."""
    targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=max(len(targets), 1)) as pool:
        return [
            future.result() for future in [pool.submit(target) for target in targets]
        ]
