"""Read and write articles as CSV that spreadsheets and dashboards can load losslessly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pressgauge.sources.schemas import NEWS_SCHEMA, NEWS_COLUMNS

# Use RFC 4180 quoting. Spark's defaults would escape with backslashes, trim whitespace, write an
# empty string as two quotes and convert a carriage return inside a field to a line feed.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampFormat": "yyyy-MM-dd HH:mm:ss",
    "timeZone": "UTC",
}


def write_news_csv(news: DataFrame, path: str) -> None:
    """Write a new folder of CSV files with headers. Empty input produces one header-only file."""
    news.select(*NEWS_COLUMNS).write.options(**CSV_OPTIONS).csv(path)


def read_news_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV export. Empty fields become null, and malformed records raise an error."""
    return (
        spark.read.schema(NEWS_SCHEMA)
        .options(**CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        .csv(path)
    )
