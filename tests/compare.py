"""Helpers for comparing results regardless of row order."""

import math
from datetime import datetime, timezone

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from pressgauge.sources.schemas import TABLE_SCHEMAS


def to_records(table):
    """Return the rows of a DataFrame or Arrow table as dicts, with naive UTC timestamps."""
    arrow_table = table.toArrow() if hasattr(table, "toArrow") else table
    return [
        {name: _plain(value) for name, value in row.items()}
        for row in arrow_table.to_pylist()
    ]


def rows(table):
    """Return the rows of a DataFrame or Arrow table as sorted tuples."""
    return sort_rows(tuple(row.values()) for row in to_records(table))


def evaluate_expression(spark, expression, texts):
    """Evaluate a column expression on each text and return a dict of text to result."""
    df = spark.createDataFrame(pa.table({"text": pa.array(list(texts), pa.string())}))
    records = to_records(df.withColumn("result", expression(df["text"])))
    return {row["text"]: row["result"] for row in records}


def sort_rows(tuples):
    """Sort tuples with nulls first, ignoring small floating-point differences."""

    def sort_key(row):
        return [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
        ]

    return sorted(tuples, key=sort_key)


def assert_same_rows(actual, expected):
    """Assert that both collections contain the same tuples, within floating-point tolerance."""
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for left, right in zip(actual, expected):
        assert len(left) == len(right) and all(
            map(_values_equal, left, right)
        ), f"{left} != {right}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df, query, data_dir):
    """Assert that a DataFrame has the same columns and rows as the result of a DuckDB query."""
    expected = run_sql(query, data_dir)
    assert df.columns == expected.column_names
    assert_same_rows(rows(df), rows(expected))


def run_sql(query, data_dir):
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS.keys() - {"scorer_phrases", "markup_allowlist"}:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def read_table_records(data_dir, name):
    """Read the rows of an input table as dicts."""
    return to_records(pq.read_table(f"{data_dir}/{name}.parquet"))


def with_ranked_ids(df, above):
    """Assert that IDs are unique and exceed `above`; return tuples with IDs renumbered from 1."""
    records = sorted(to_records(df), key=lambda row: row["id"])
    ids = [row["id"] for row in records]
    assert len(set(ids)) == len(ids) and all(id_ > above for id_ in ids)
    return [
        tuple({**row, "id": rank}.values()) for rank, row in enumerate(records, start=1)
    ]


def _plain(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def _values_equal(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return type(left) is type(right) and left == right
