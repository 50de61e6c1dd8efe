"""Update the labels of stored articles. An interrupted job leaves the store unchanged."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pressgauge.execution import (
    broadcast_if_small,
    observe_count,
    repartition_if_small,
    stage,
)
from pressgauge.functions.times import utc_month
from pressgauge.operators.classify import with_category
from pressgauge.operators.sentiment import Scorer, score
from pressgauge.sources.news_store import NewsStore, file_partition_key
from pressgauge.sources.tables import Tables

log = logging.getLogger(__name__)


def backfill_sentiment(tables: Tables, store_path: str, scorer: Scorer = score) -> int:
    """Score stored articles that have no sentiment yet, and return their count.

    Only unscored articles are read and rewritten; if there are none, nothing is written. They are
    scored in their input partitions. Their text is then shuffled once, to the task that writes its
    output file, where it is matched with its label.
    """
    store = NewsStore.open_or_create(tables.spark, store_path)
    if store.backlog().isEmpty():
        log.info("no article in %s is unscored", store.path)
        return 0
    backlog = store.backlog().drop("sentiment")
    labels = scorer(backlog, tables.vocabulary(), ["id", "published_at"]).drop(
        "compound"
    )
    unioned = backlog.unionByName(labels.withColumnRenamed("sentiment", "label"), True)
    unioned = unioned.withColumn("file", F.struct(*file_partition_key())).repartition(
        "file"
    )
    labelled = unioned.withColumn(
        "sentiment", F.max("label").over(Window.partitionBy("file", "id"))
    )
    scored, get_scored_count = observe_count(labelled.filter(F.isnull("label")))
    store.replace_backlog(scored)
    log.info(
        "filled the sentiment of %d articles in %s", get_scored_count(), store.path
    )
    return get_scored_count()


def reclassify(tables: Tables, store_path: str) -> DataFrame:
    """Reclassify stored articles from their text after a roster change.

    An article that mentions no politician keeps its label. Returns the articles whose computed
    category differed from their label: `id`, `old_politician`, the now stored `new_politician`,
    and `unmatched`. Only months with a changed label are rewritten.
    """
    store = NewsStore.open(tables.spark, store_path)
    classified = with_category(
        repartition_if_small(store.read(), "id"), tables.roster()
    )
    mismatches = stage(
        classified.filter(~F.col("category").eqNullSafe(F.col("politician"))).select(
            "id",
            F.col("politician").alias("old_politician"),
            "category",
            utc_month("published_at").alias("month"),
        )
    )
    changes = mismatches.dropna(subset="category")
    counts_by_month = dict(changes.groupBy("month").count().collect())
    if months := sorted(counts_by_month):
        new_labels = broadcast_if_small(changes.select("id", "category"))
        joined = store.read_months(months).join(new_labels, "id", "left")
        relabelled = joined.withColumn(
            "politician", F.coalesce("category", "politician")
        )
        store.replace_months(months, relabelled)
    log.info("relabelled %d articles in %s", sum(counts_by_month.values()), store.path)

    return mismatches.join(store.read(), "id").select(
        "id",
        "old_politician",
        F.col("politician").alias("new_politician"),
        F.col("category").isNull().alias("unmatched"),
    )
