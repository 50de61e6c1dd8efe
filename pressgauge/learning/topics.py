"""Unsupervised topic modelling of news coverage.

Articles are clustered by their words as in spherical k-means (Dhillon and Modha, "Concept
Decompositions for Large Sparse Text Data", 2001). The model is a table with one row per word that
occurs in at least two articles. Each iteration joins the articles to the model and assigns each
to its highest-scoring topic; an aggregation then produces the next model. The articles are
partitioned by id once and persisted, so no iteration has to shuffle or sort them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from pressgauge.execution import IterationCheckpointer, stage
from pressgauge.functions.mentions import remove_mentions
from pressgauge.functions.text import article_text, strip_tags, words
from pressgauge.functions.times import utc_month
from pressgauge.learning.word_sums import sum_word_vectors
from pressgauge.roster import Roster

NO_TOPIC = 0
ARTICLES_PER_TASK = 200_000
# Term frequencies and topic scores are summed as fixed-point integers, so row order has no effect.
_FIXED_POINT_SCALE = 10**6


@dataclass(frozen=True)
class TopicSettings:
    """Model size and convergence settings.

    A word's weight is `(relative document frequency + rare_share) ** -2`. This down-weights stop
    words and boilerplate in any language, so no stop list is needed. Fitting stops after
    `iterations`, or when the relative gain in topic separation is at most `tolerance`.
    """

    topics: int = 8
    rare_share: float = 0.01
    iterations: int = 12
    tolerance: float = 0.01
    top_words: int = 8


def compute_topic_shares(
    news: DataFrame, roster: Roster, settings: TopicSettings = TopicSettings()
) -> DataFrame:
    """Return the count and `share` of `articles` assigned to each `topic` by month and politician."""
    topic_counts = (
        assign_topics(news, roster, settings)
        .filter(roster.tracks())
        .groupBy(
            utc_month("published_at").alias("month"), "politician", "topic", "top_words"
        )
        .agg(F.count("*").alias("articles"))
    )
    total = F.sum("articles").over(Window.partitionBy("month", "politician"))
    return topic_counts.withColumn("share", F.col("articles") / total)


def assign_topics(
    news: DataFrame, roster: Roster, settings: TopicSettings = TopicSettings()
) -> DataFrame:
    """Return each article's dominant `topic` (1 is the largest) and that topic's `top_words`.

    Markup and politicians' names are removed first, so that topics reflect subjects rather than
    people. An article with no words in the model's vocabulary gets `NO_TOPIC`.
    """
    keys = ["id", "published_at", "politician"]
    clean_text = remove_mentions(F.lower(strip_tags(article_text())), roster)
    distinct_words = F.array_distinct(words(clean_text, min_length=3))
    terms = F.col("terms")
    doc_count = news.count()
    parallelism = news.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(doc_count / ARTICLES_PER_TASK))
    partitioned = news.select(*keys, distinct_words.alias("terms")).repartition(
        num_partitions, "id"
    )
    with _persist_on_disk(partitioned) as documents:
        clustered = documents.withColumn(
            "place", F.pmod(F.xxhash64("id"), F.lit(settings.topics))
        )
        checkpointer, prev_separation = IterationCheckpointer(), 0.0
        for _ in range(settings.iterations):
            model = _fit(clustered, doc_count, settings, checkpointer)
            scores = sum_word_vectors(
                documents, terms, ["id"], model.votes, settings.topics, model.words
            )
            best_topic = F.array_position("sums", F.array_max("sums")).cast("int") - 1
            # If rare words were shuffled, repartition the assignments to avoid shuffling articles.
            assignments = scores.select("id", best_topic.alias("place")).repartition(
                num_partitions, "id"
            )
            clustered = documents.join(assignments.hint("shuffle_hash"), "id")
            if model.separation <= prev_separation * (1 + settings.tolerance):
                break
            prev_separation = model.separation
        clustered = stage(clustered.drop("terms"))

    top_words = F.get(F.lit(_describe_topics(model.votes, settings)), F.col("place"))
    return clustered.select(
        *keys,
        F.nvl(F.col("place") + 1, F.lit(NO_TOPIC)).alias("topic"),
        F.nvl(top_words, F.lit("")).alias("top_words"),
    )


@contextmanager
def _persist_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` to executor disks. Unlike staging, this preserves their partitioning."""
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        # Spark only uses that partitioning once the cache is materialized.
        rows.count()
        yield rows
    finally:
        rows.unpersist()


class _TopicModel(NamedTuple):
    """Per-word topic score vectors (largest topic first), vocabulary size and topic separation."""

    votes: DataFrame
    words: int
    separation: float


def _fit(
    clustered: DataFrame,
    doc_count: int,
    settings: TopicSettings,
    checkpointer: IterationCheckpointer,
) -> _TopicModel:
    """Score each word per topic by how overrepresented it is there relative to the corpus."""
    topic_ids = range(settings.topics)
    term_freq = F.try_divide(F.lit(_FIXED_POINT_SCALE), F.size("terms")).cast("long")
    exploded = clustered.select(
        "place", term_freq.alias("part"), F.explode("terms").alias("word")
    )
    topic_freqs = [
        F.when(F.col("place") == k, F.col("part")).otherwise(0) for k in topic_ids
    ]
    masses = [F.sum(freq) / _FIXED_POINT_SCALE for freq in topic_freqs]
    word_stats = exploded.groupBy("word").agg(
        F.count("*").alias("articles"),
        F.array(*masses).alias("mass"),
        (F.sum("part") / _FIXED_POINT_SCALE).alias("total"),
        F.pow(F.count("*") / doc_count + settings.rare_share, -2).alias("weight"),
    )

    mass = F.col("mass")
    total = F.col("total")
    weight = F.col("weight")
    observation = Observation()
    word_stats = word_stats.filter(F.col("articles") > 1).observe(
        observation,
        F.count("*").alias("words"),
        F.sum(weight * total * total).alias("whole"),
        F.array(*[F.sum(mass[k]) for k in topic_ids]).alias("sizes"),
        F.array(*[F.sum(weight * mass[k] * mass[k]) for k in topic_ids]).alias("own"),
        F.array(*[F.sum(weight * mass[k] * total) for k in topic_ids]).alias("shared"),
    )
    word_stats = checkpointer.stage(word_stats)
    metrics = observation.get

    sizes = [size or 0 for size in metrics["sizes"]]
    scores = []
    separation = 0.0
    for k in sorted(
        (k for k in topic_ids if sizes[k]), key=lambda k: -round(sizes[k], 6)
    ):
        share = sizes[k] / sum(sizes)
        sq_norm = max(
            metrics["own"][k]
            - 2 * share * metrics["shared"][k]
            + share**2 * metrics["whole"],
            0,
        )
        scores.append(
            F.rint(
                _FIXED_POINT_SCALE
                * weight
                * (mass[k] - share * total)
                / (math.sqrt(sq_norm) or 1)
            )
        )
        separation += sq_norm / sizes[k]
    vector = F.array(*scores).cast("array<bigint>")
    return _TopicModel(
        word_stats.withColumn("vector", vector), metrics["words"], separation
    )


def _describe_topics(word_vectors: DataFrame, settings: TopicSettings) -> list[str]:
    scores = word_vectors.select(
        "word", "weight", F.posexplode("vector").alias("place", "vote")
    )
    window = Window.partitionBy("place").orderBy(
        F.desc(F.col("vote") / F.sqrt("weight")), "word"
    )
    rank = F.row_number().over(window).alias("no")
    ranked = scores.filter("vote > 0").select("place", rank, "word")
    top_rows = sorted(ranked.filter(F.col("no") <= settings.top_words).collect())
    return [
        " ".join(row.word for row in top_rows if row.place == k)
        for k in range(settings.topics)
    ]
