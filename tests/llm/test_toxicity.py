"""Tests for the toxicity classifier's held-out accuracy and non-negative PU risk estimator."""

from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from pressgauge.llm import queries
from pressgauge.llm.toxicity import (
    compute_risk_gradients,
    toxicity_score,
    train_toxicity,
)
from tests.compare import to_records, rows, read_table_records
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_text

# Made-up words that stand in for insults.
INSULTS = "zorgh blixt quorf wyxel".split()


def rude(seed):
    first = INSULTS[seed % 4].upper()
    second = INSULTS[seed % 3]
    return (
        f"{generate_text(40, seed)} {first}! {generate_text(30, seed + 9000)} {second}."
    )


def scores(spark, model, texts):
    docs_df = make_documents(spark, texts).withColumn("score", F.lit("clash"))
    return [row[-1] for row in rows(docs_df.withColumn("score", toxicity_score(model)))]


def test_unlabelled_toxic_texts_are_not_treated_as_negatives(spark):
    unlabelled = [
        rude(n) if n % 5 == 0 else generate_text(20 + n % 500, n)
        for n in range(1000, 1600)
    ]
    toxic_df = make_documents(
        spark, [rude(n) for n in range(60)] + [rude(0)] * 500 + [None]
    )
    model = train_toxicity(
        toxic_df, make_documents(spark, unlabelled), prior=0.2, max_unlabelled=500
    )

    long_toxic_text = generate_text(40_000, 1) + " " + " ".join(INSULTS * 2)
    assert (
        min(scores(spark, model, [long_toxic_text, *map(rude, range(2000, 2050))]))
        > 0.5
    )
    clean_scores = scores(
        spark,
        model,
        [*EDGE_CASE_TEXTS, *(generate_text(n * n, n) for n in range(1, 200, 4))],
    )
    assert (
        clean_scores[0] == clean_scores[1]
        and 0 <= min(clean_scores)
        and max(clean_scores) < 0.3
    )


def test_gradient_is_reversed_when_clean_risk_estimate_is_negative():
    is_toxic = np.array([True, False, False])
    normal_grads = compute_risk_gradients(
        np.array([0.9, 0.9, 0.1]), is_toxic, prior=0.5
    )
    overfit_grads = compute_risk_gradients(
        np.array([0.9, 0.1, 0.1]), is_toxic, prior=0.5
    )
    assert normal_grads == pytest.approx([-0.09, 0.045, 0.045])
    assert overfit_grads == pytest.approx([0.045, -0.045, -0.045])


def test_scores_equal_prior_without_training_data(spark):
    model = train_toxicity(
        make_documents(spark, []), make_documents(spark, []), prior=0.1
    )
    assert scores(spark, model, [None, "zorgh"]) == pytest.approx([0.1, 0.1])
    assert scores(spark, model, []) == []


def test_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, sample_dir, tmp_path
):
    labels_df = queries.read(spark, sample_dir, "labels")
    flipped_label = F.when(queries.is_held_out(), 1 - F.col("toxic")).otherwise(
        F.col("toxic")
    )
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    predictions = {
        row["doc_id"]: row
        for row in to_records(queries.toxicity_scores(spark, str(tmp_path)))
    }

    for id_, row in predictions.items():
        assert row["held_out"] == (crc32(str(id_).encode()) % 4 == 2)
        assert row["predicted"] == (row["score"] >= 0.3)
    joined = [
        label | predictions[label["doc_id"]]
        for label in read_table_records(sample_dir, "labels")
    ]
    held_out = [row for row in joined if row["held_out"]]
    toxic_preds, clean_preds = (
        [row["predicted"] for row in held_out if row["toxic"] == n] for n in (1, 0)
    )
    assert np.mean(toxic_preds) >= 0.5 and np.mean(clean_preds) <= 0.02
