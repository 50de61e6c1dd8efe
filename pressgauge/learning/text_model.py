"""Naive Bayes over the distinct words of a text, implemented as an aggregation and a join.

The model is a table of counts. Training takes a single pass and is independent of partitioning,
and the result can be saved and inspected like any other table.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from pressgauge.execution import stage
from pressgauge.functions.text import words
from pressgauge.learning.word_sums import sum_word_vectors
from pressgauge.sources.versions import replace_table

log = logging.getLogger(__name__)

MIN_DOC_FREQUENCY = 2
MAX_LABELS = 1000

# This token is added to every text, so its counts equal the class sizes.
_BIAS_TOKEN = ""
# Weights are summed as fixed-point integers so that identical texts get identical scores.
_FIXED_POINT_SCALE = 10**6


def train(examples: DataFrame, text: Column, label: str) -> DataFrame:
    """Return the model: each `word` with its document frequency (`articles`) and counts `by_label`."""
    grouped = examples.select(
        label, F.explode(_extract_features(text)).alias("word")
    ).groupBy("word", label)
    model = (
        grouped.count()
        .groupBy("word")
        .agg(
            F.sum("count").alias("articles"),
            F.map_from_entries(F.collect_list(F.struct(label, "count"))).alias(
                "by_label"
            ),
        )
    )
    return model.filter(
        (F.col("articles") >= MIN_DOC_FREQUENCY) | (F.col("word") == _BIAS_TOKEN)
    )


def predict(
    articles: DataFrame, text: Column, model: DataFrame, keys: list[str]
) -> DataFrame:
    """Return each article's `keys`, `predicted` label and that label's probability (`confidence`).

    Returns no rows if the model was trained on an empty dataset.
    """
    vocab_size = model.count()
    labels, weights = _compute_log_probabilities(model, vocab_size)
    sums = sum_word_vectors(
        articles, _extract_features(text), keys, weights, len(labels), vocab_size
    )
    scores = sums.withColumn(
        "scores", F.transform("sums", lambda total: total / _FIXED_POINT_SCALE)
    )
    scores = scores if labels else scores.limit(0)

    max_score = F.array_max("scores")
    best_label = F.get(
        F.lit(labels).cast("array<string>"), F.array_position("scores", max_score) - 1
    )
    sum_exp = F.aggregate(
        "scores", F.lit(0.0), lambda acc, score: acc + F.exp(score - max_score)
    )
    return scores.select(
        *keys, best_label.alias("predicted"), (1 / sum_exp).alias("confidence")
    )


def train_and_predict(
    articles: DataFrame,
    text: Column,
    label: str,
    labelled: Column,
    training: Column,
    path: str,
) -> DataFrame:
    """Train on rows where both `labelled` and `training` are true, and predict all other rows.

    The model is published at `path`. Accuracy on the held-out labelled rows is logged.
    """
    is_training = F.coalesce(labelled & training, F.lit(False))
    model = replace_table(train(articles.filter(is_training), text, label), path)
    predictions = predict(
        articles.filter(~is_training), text, model, keys=["id", label]
    )

    metrics = Observation()
    is_correct = F.when(labelled, (F.col("predicted") == F.col(label)).cast("int"))
    predictions = stage(
        predictions.observe(
            metrics, F.count(is_correct).alias("rows"), F.sum(is_correct).alias("right")
        )
    )
    if row_count := metrics.get["rows"]:
        log.info(
            "%s: accuracy %.3f on %d held-out rows",
            label,
            metrics.get["right"] / row_count,
            row_count,
        )
    else:
        log.warning(
            "%s: no labelled rows were held out, so the accuracy is unknown", label
        )
    return predictions


def _extract_features(text: Column) -> Column:
    return F.array_union(words(text), F.array(F.lit(_BIAS_TOKEN)))


def _compute_log_probabilities(
    model: DataFrame, vocab_size: int
) -> tuple[list[str], DataFrame]:
    """Return the labels and a table with each word's `vector` of per-label log probabilities."""
    is_word = F.col("word") != _BIAS_TOKEN
    label_counts = model.select("word", F.explode("by_label").alias("label", "count"))
    class_totals = (
        label_counts.groupBy("label")
        .agg(F.sum(F.when(is_word, F.col("count")).otherwise(0)).alias("words"))
        .orderBy("label")
        .take(MAX_LABELS + 1)
    )
    if len(class_totals) > MAX_LABELS:
        raise ValueError(f"a text model tells at most {MAX_LABELS} labels apart")

    def compute_weight(label: str, class_word_count: int) -> Column:
        count = F.coalesce(F.try_element_at("by_label", F.lit(label)), F.lit(0))
        probability = F.when(
            is_word, (count + 1) / (class_word_count + vocab_size)
        ).otherwise(count)
        return F.rint(F.log(probability) * _FIXED_POINT_SCALE)

    weights = F.array(
        *[compute_weight(row.label, row.words) for row in class_totals]
    ).cast("array<bigint>")
    word_vectors = model.select("word", "articles", weights.alias("vector"))
    return [row.label for row in class_totals], word_vectors
