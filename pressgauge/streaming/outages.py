"""Streaming detection of feed outages and recoveries from poll results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pressgauge.execution import stage
from pressgauge.operators.ordering import compute_streaks
from pressgauge.sources.feeds import has_entry_end_tag
from pressgauge.sources.keyed_table import KeyedTable
from pressgauge.sources.versions import BatchId
from pressgauge.streaming.batches import Sink, start_foreach_batch

MIN_FAILED_POLLS = 2

# The table stores the outages plus each feed's open streak of successful or failed polls, which is
# the only state the next batch needs. Output and state are therefore updated in the same commit.
STREAKS_SCHEMA = (
    "feed_url string, first_payload_seq bigint, last_payload_seq bigint, failed boolean, "
    "polls bigint, started_at timestamp, ended_at timestamp"
)
STREAK_KEYS = ["feed_url", "first_payload_seq"]
_IS_OUTAGE = f"failed and polls >= {MIN_FAILED_POLLS}"


def start_outages(payloads: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain a table of outages per feed. Payloads must first arrive in `payload_seq` order."""

    def upsert_streaks(batch_df: DataFrame, batch: BatchId) -> None:
        table = KeyedTable(
            batch_df.sparkSession, sink.path, STREAKS_SCHEMA, STREAK_KEYS
        )
        streaks = _update_streaks(
            stage(batch_df.distinct()), table.read().filter("ended_at is null")
        )
        table.upsert(
            streaks, batch, deleted=F.col("ended_at").isNotNull() & ~F.expr(_IS_OUTAGE)
        )

    is_failed = ~has_entry_end_tag(F.col("body"))
    polls = payloads.select(
        "feed_url", "payload_seq", "fetched_at", is_failed.alias("failed")
    )
    return start_foreach_batch(polls, upsert_streaks, sink)


def read_outages(spark: SparkSession, path: str) -> DataFrame:
    """Read the outages detected by `start_outages`; `recovered_at` is null for ongoing outages."""
    streaks = KeyedTable(spark, path, STREAKS_SCHEMA, STREAK_KEYS).read()
    return streaks.filter(_IS_OUTAGE).select(
        *STREAK_KEYS,
        "started_at",
        F.col("polls").alias("failed_polls"),
        F.col("ended_at").alias("recovered_at"),
    )


def _update_streaks(polls: DataFrame, open_streaks: DataFrame) -> DataFrame:
    """Recompute streaks for the feeds with new polls, starting from each feed's open streak."""
    last_processed = open_streaks.select("feed_url", "last_payload_seq")
    is_new = F.coalesce(F.col("payload_seq") > F.col("last_payload_seq"), F.lit(True))
    new_polls = (
        polls.join(last_processed, "feed_url", "left")
        .filter(is_new)
        .drop("last_payload_seq")
    )
    # Represent each open streak as a single poll weighted by the streak's length.
    carried_over = open_streaks.join(
        new_polls.select("feed_url").distinct(), "feed_url"
    ).select(
        "feed_url",
        F.col("first_payload_seq").alias("payload_seq"),
        F.col("started_at").alias("fetched_at"),
        "failed",
        "polls",
    )
    weighted = carried_over.unionByName(new_polls.withColumn("polls", F.lit(1)))
    streaks = compute_streaks(
        weighted, "feed_url", "payload_seq", "failed", "fetched_at", F.col("polls")
    )
    return streaks.withColumnsRenamed(
        {
            "first_order": "first_payload_seq",
            "last_order": "last_payload_seq",
            "length": "polls",
            "first_seen": "started_at",
            "next_seen": "ended_at",
        }
    )
