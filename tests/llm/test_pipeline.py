"""Integration tests that run each corpus pipeline stage on the previous stage's output."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pressgauge.execution import stage
from tests.compare import to_records
from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_text


def write_corpus(spark, data_dir, docs, labels):
    n_chars = F.length("text").cast("long")
    docs_df = spark.createDataFrame(docs, DOCUMENTS_SCHEMA).withColumn(
        "n_chars", n_chars
    )
    conflicting_cols = dict.fromkeys(
        ["dropped", "kept", "plan", "size", "toxic"], F.lit("clash")
    )
    docs_df.withColumns(conflicting_cols).coalesce(2).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def test_stages_drop_toxic_boilerplate_and_duplicate_documents_and_keep_clean_ones(
    spark, tmp_path
):
    # "zorgh" is a made-up insult.
    bodies = {
        n: generate_text(100, n) + " zorgh, zorgh!" * (n % 5 == 0) for n in range(200)
    }
    bodies |= {
        200: bodies[1],
        201: bodies[2] + " more",
        202: generate_text(20_000, 202),
    }
    data = [(n, f"Home | About\n{body}", "ab"[n % 2]) for n, body in bodies.items()]
    data += [(203, "Home | About", "a"), (204, None, None), (205, "", "a"), data[3]]
    labels = [(n, int(n % 5 == 0)) for n in range(120)] + [(121, None)]
    docs_df = write_corpus(spark, tmp_path, data, labels)

    outputs = {}
    for name, transform in corpus_pipeline.STAGES:
        input_df = docs_df
        docs_df = stage(transform(spark, docs_df, str(tmp_path)))
        outputs[name] = to_records(docs_df)
        assert name == "packing" or docs_df.dtypes == input_df.dtypes
    ids = {
        name: Counter(row["doc_id"] for row in records)
        for name, records in outputs.items()
    }

    non_toxic_ids = Counter(row[0] for row in data if "zorgh" not in (row[1] or ""))
    assert ids["toxicity"] == non_toxic_ids
    assert ids["line_dedup"] == non_toxic_ids - Counter([203])
    for row in outputs["line_dedup"]:
        if body := bodies.get(row["doc_id"]):
            assert (row["text"], row["n_chars"]) == (body, len(body))
    assert ids["near_dedup"] == non_toxic_ids - Counter([3, 200, 201, 203])
    word_counts = {
        name: sum(len((r.get("text") or "").split()) for r in outputs[name])
        for name in outputs
    }
    assert (
        word_counts["near_dedup"]
        < word_counts["mixing"]
        <= 2 * word_counts["near_dedup"]
    )
    assert set(ids["mixing"]) <= set(ids["near_dedup"])
    assert (
        Counter(row["doc_id"] for row in outputs["packing"] if row["start"] == 0)
        == ids["mixing"]
    )


def test_keeps_one_intact_document_per_large_duplicate_cluster(spark, tmp_path):
    duplicated_lines = [generate_text(90, 1000), generate_text(60, 1001)]
    near_duplicate_lines = [generate_text(40, seed) for seed in range(2000, 2005)]

    def make_variant(lines, n):
        return "\n".join(
            line + f" e{n}" * (i == n % len(lines)) for i, line in enumerate(lines)
        )

    duplicates = dict.fromkeys(range(30), "\n".join(duplicated_lines))
    duplicates |= {n: make_variant(duplicated_lines, n) for n in range(30, 40)}
    duplicates |= {n: make_variant(near_duplicate_lines, n) for n in range(40, 60)}
    unique_texts = {n: generate_text(15 if n < 64 else 100, n) for n in range(60, 89)}
    footer = generate_text(30, 3000)
    texts = (
        duplicates
        | {n: f"{body}\n{footer}" for n, body in unique_texts.items()}
        | {89: footer}
    )
    docs_df = write_corpus(
        spark, tmp_path, [(n, text, "ab"[n % 2]) for n, text in texts.items()], []
    )

    cleaned_df = stage(corpus_pipeline.drop_boilerplate(spark, docs_df, str(tmp_path)))
    assert {
        row["doc_id"]: row["text"] for row in to_records(cleaned_df)
    } == duplicates | unique_texts
    deduped = to_records(
        corpus_pipeline.drop_near_duplicates(spark, cleaned_df, str(tmp_path))
    )
    assert {row["doc_id"]: row["text"] for row in deduped} == {
        0: duplicates[0],
        40: duplicates[40],
    } | unique_texts
    assert all(row["n_chars"] == len(row["text"]) for row in deduped)


@pytest.mark.parametrize(
    "docs", [[], [(7, "the only text", None)]], ids=["empty", "one"]
)
def test_runs_end_to_end_without_labels(spark, tmp_path, docs):
    write_corpus(spark, tmp_path, docs, [])
    pieces = to_records(corpus_pipeline.run(spark, str(tmp_path)))
    assert {piece["doc_id"] for piece in pieces} == {doc[0] for doc in docs}
