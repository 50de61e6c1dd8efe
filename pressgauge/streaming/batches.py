"""Helpers for running streaming queries with exactly-once micro-batch writes."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from threading import Lock
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from pressgauge.execution import staging
from pressgauge.sources.keyed_table import KeyedTable
from pressgauge.sources.versions import BatchId

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
_query_start_lock = Lock()


class Sink(NamedTuple):
    """The output path, checkpoint location and trigger interval of a streaming query.

    With `every=None` the query processes all available data and stops. With an interval such as
    "5 minutes" it keeps running.

    Spark keeps one state store per shuffle partition and commits each in every batch, even if it is
    empty. `max_partitions` caps this query's shuffle partition count, which is fixed at first start.
    """

    path: str
    checkpoint: str
    every: str | None = None
    max_partitions: int | None = None


def start(stream: DataFrame, writer: DataStreamWriter, sink: Sink) -> StreamingQuery:
    """Start a streaming query with the sink's checkpoint, trigger and shuffle partition limit."""
    trigger = {"processingTime": sink.every} if sink.every else {"availableNow": True}
    writer = writer.option("checkpointLocation", sink.checkpoint).trigger(**trigger)
    conf = stream.sparkSession.conf
    # Shuffle partitions have no per-query option, but a query copies the session config on start.
    with _query_start_lock:
        num_partitions = int(conf.get(_SHUFFLE_PARTITIONS_KEY))
        conf.set(
            _SHUFFLE_PARTITIONS_KEY,
            min(num_partitions, sink.max_partitions or num_partitions),
        )
        try:
            return writer.start()
        finally:
            conf.set(_SHUFFLE_PARTITIONS_KEY, num_partitions)


def start_foreach_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, BatchId], None],
    sink: Sink,
    mode: str = "append",
) -> StreamingQuery:
    """Call `handler` with each micro-batch and a `BatchId` that is stable across replays."""

    def process_batch(batch_df: DataFrame, batch_number: int) -> None:
        # The query ID is stored in the checkpoint. Batch numbers alone reset with a new checkpoint.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        with staging():
            handler(batch_df, BatchId(query_id or sink.checkpoint, batch_number))

    return start(
        stream, stream.writeStream.outputMode(mode).foreachBatch(process_batch), sink
    )


def start_upserts(
    aggregated: DataFrame, keys: Sequence[str], sink: Sink
) -> StreamingQuery:
    """Upsert the updated rows of a streaming aggregation into the sink's `KeyedTable`."""
    schema = ", ".join(f"{name} {dtype}" for name, dtype in aggregated.dtypes)

    def upsert_batch(updates: DataFrame, batch: BatchId) -> None:
        table = KeyedTable(updates.sparkSession, sink.path, schema, keys)
        if table.has_applied(batch):
            # The state store commits its new version only if the batch is fully evaluated.
            updates.write.format("noop").mode("append").save()
        else:
            table.upsert(updates, batch)

    return start_foreach_batch(aggregated, upsert_batch, sink, mode="update")
