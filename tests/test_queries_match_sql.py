"""Check that every query with a SQL equivalent returns exactly the same rows as DuckDB."""

from functools import partial

import pytest

from pressgauge.execution import run_concurrently
from pressgauge.plans import (
    collecting,
    collecting_sql,
    insights,
    insights_sql,
    live,
    live_sql,
    reporting,
    reporting_sql,
    scoring,
    scoring_sql,
    storing,
    storing_sql,
)
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    rows,
    run_sql,
    read_table_records,
    with_ranked_ids,
)

QUERY_SQL_MODULE_PAIRS = [
    (collecting, collecting_sql),
    (storing, storing_sql),
    (scoring, scoring_sql),
    (reporting, reporting_sql),
    (insights, insights_sql),
    (live, live_sql),
]
QUERY_SQL_CASES = [
    pytest.param(query, getattr(sql_module, name.upper()), id=name)
    for query_module, sql_module in QUERY_SQL_MODULE_PAIRS
    for name, query in vars(query_module).items()
    if callable(query) and hasattr(sql_module, name.upper())
]


@pytest.mark.parametrize("query, statement", QUERY_SQL_CASES)
def test_query_matches_reference_sql(
    spark, sample_dir, awkward_dir, empty_dir, query, statement
):
    def check_dataset(data_dir):
        assert_matches_sql(query(spark, data_dir), statement, data_dir)

    run_concurrently(
        spark,
        [partial(check_dataset, path) for path in (sample_dir, awkward_dir, empty_dir)],
    )


@pytest.mark.parametrize(
    "query, statement",
    [
        (storing.news_append, storing_sql.NEWS_APPEND_IN_ORDER),
        (storing.api_backfill_ingest, storing_sql.API_BACKFILL_INGEST_IN_ORDER),
    ],
    ids=["collected", "api"],
)
def test_inserted_rows_match_reference_sql_in_id_order(
    spark, data_dir, query, statement
):
    max_id = max((row["id"] for row in read_table_records(data_dir, "news")), default=0)
    inserted_rows = with_ranked_ids(query(spark, data_dir), above=max_id)
    assert_same_rows(inserted_rows, rows(run_sql(statement, data_dir)))
