"""Tests for removing boilerplate lines based on their frequency within each site."""

from pyspark.sql import functions as F

from pressgauge.llm import queries, queries_sql
from pressgauge.llm.line_dedup import drop_boilerplate, host_of
from tests.compare import assert_same_rows, evaluate_expression, rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    make_documents,
    get_physical_plan,
    run_sql,
)


def test_drops_only_lines_above_max_ratio_within_their_site(spark):
    cases = [
        ("a", "menu\nfirst\n\nhalf", "first\n\nhalf", 1),
        ("a", " menu\r\nsecond\n\nhalf\nmenu", "second\n\nhalf", 2),
        ("a", "menu", "", 1),
        ("a", "menu\n\nhalf\nown\nown\nown\nown", "\nhalf\nown\nown\nown\nown", 1),
        ("a", None, None, 0),
        ("a", "", "", 0),
        ("tiny", "menu\nx", "menu\nx", 0),
        ("tiny", "menu\ny", "menu\ny", 0),
        (None, "footer\nFooter", "Footer", 1),
    ]
    data = [(n, text, site) for n, (site, text, _, _) in enumerate(cases)]
    pages_df = spark.createDataFrame(
        data + [(None, "z\nfooter", None)] * 2, DOCUMENTS_SCHEMA
    )
    conflicting_cols = dict.fromkeys(
        ["site", "cleaned", "host", "lines_dropped"], F.lit("c")
    )
    cleaned_df = drop_boilerplate(
        pages_df.withColumns(conflicting_cols), F.col("source"), max_ratio=0.5
    )

    expected = [
        (n, text, site, *"ccc", n_dropped)
        for n, (site, _, text, n_dropped) in enumerate(cases)
    ]
    assert_same_rows(rows(cleaned_df), expected + [(None, "z", None, *"ccc", 1)] * 2)


def test_drops_low_frequency_footers_on_large_site(spark, sample_dir, tmp_path):
    footers = ["advert"] * 120 + ["imprint"] * 40 + ["notice"] * 5
    last_lines = footers + ["exactly at the ratio"] * 4
    last_lines += [""] * (4000 - len(last_lines))
    texts = [f"own {n}\n{last_line}" for n, last_line in enumerate(last_lines)]
    make_documents(spark, texts).toPandas().to_parquet(tmp_path / "documents.parquet")
    (tmp_path / "embeddings.parquet").symlink_to(f"{sample_dir}/embeddings.parquet")

    expected = [(n, "site", f"own {n}", 1) for n in range(len(footers))]
    expected += [(n, "site", texts[n], 0) for n in range(len(footers), len(texts))]
    assert_same_rows(
        rows(queries.texts_without_boilerplate(spark, str(tmp_path))), expected
    )
    assert_same_rows(
        rows(run_sql(queries_sql.TEXTS_WITHOUT_BOILERPLATE, tmp_path)), expected
    )


def test_handles_long_pages_with_many_boilerplate_lines(spark):
    boilerplate = "\n".join(f"line {n}" for n in range(30_000))
    pages_df = make_documents(spark, [f"{boilerplate}\nown {n}" for n in range(3)])
    cleaned_df = drop_boilerplate(pages_df, F.col("source"))
    assert rows(cleaned_df) == [(n, f"own {n}", "site", 30_000) for n in range(3)]


def test_empty_input_returns_no_rows(spark):
    assert drop_boilerplate(make_documents(spark, []), F.col("source")).isEmpty()


def test_extracts_host_from_url(spark):
    expected = {
        "https://WWW.Example.org:8080/a?b#c": "www.example.org",
        "no url": None,
        None: None,
    }
    assert evaluate_expression(spark, host_of, expected) == expected


def test_query_matches_sql_without_python_udfs_or_hash_partitioning(spark, sample_dir):
    result_df = queries.texts_without_boilerplate(spark, sample_dir)
    assert_same_rows(
        rows(result_df),
        rows(run_sql(queries_sql.TEXTS_WITHOUT_BOILERPLATE, sample_dir)),
    )
    assert "Python" not in get_physical_plan(
        result_df
    ) and "hashpartitioning" not in get_physical_plan(result_df)
