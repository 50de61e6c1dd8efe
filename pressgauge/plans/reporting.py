"""Queries for individual coverage reports and end-to-end publishing runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressgauge.execution import make_scratch_path
from pressgauge.jobs.monitor import run_monitor
from pressgauge.jobs.reporting import export_csv, publish_reports, read_chart_cells
from pressgauge.operators import reports
from pressgauge.period import DEFAULT_PERIOD, Period
from pressgauge.plans.trial import create_scratch_store
from pressgauge.sources.news_csv import read_news_csv
from pressgauge.sources.news_store import NewsStore
from pressgauge.sources.tables import Tables


def daily_mentions(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count articles per day and label, the basis of the time series reports."""
    tables = Tables(spark, data_dir)
    return reports.daily_mentions(_read_coverage(tables, period), tables.roster())


def mentions_rolling(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the three-day rolling average of each politician's daily article count."""
    tables = Tables(spark, data_dir)
    return reports.mentions_rolling(_read_coverage(tables, period), tables.roster())


def mentions_stacked(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the rolling average article counts as the bands of a stacked area chart."""
    tables = Tables(spark, data_dir)
    return reports.mentions_stacked(_read_coverage(tables, period), tables.roster())


def mentions_cumulative(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute the running total of each politician's articles by day."""
    tables = Tables(spark, data_dir)
    return reports.mentions_cumulative(_read_coverage(tables, period), tables.roster())


def monthly_mentions(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count articles per politician and month."""
    tables = Tables(spark, data_dir)
    return reports.monthly_mentions(_read_coverage(tables, period), tables.roster())


def weekday_profile(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count articles per label and day of the week."""
    tables = Tables(spark, data_dir)
    return reports.weekday_profile(_read_coverage(tables, period), tables.roster())


def hourly_profile(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count articles per politician and hour of the day."""
    tables = Tables(spark, data_dir)
    return reports.hourly_profile(_read_coverage(tables, period), tables.roster())


def recent_heatmap(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Count recent articles per politician and day, with one row per heatmap cell."""
    tables = Tables(spark, data_dir)
    return reports.recent_heatmap(
        _read_coverage(tables, period.recent()), tables.roster()
    )


def sentiment_rolling(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Compute three-day rolling averages of the positive and negative article counts."""
    return reports.sentiment_rolling(_read_coverage(Tables(spark, data_dir), period))


def sentiment_share(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return each politician's sentiment distribution as counts and percentages."""
    tables = Tables(spark, data_dir)
    return reports.sentiment_share(_read_coverage(tables, period), tables.roster())


def top_sources(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the top 20 sources by article count, broken down by label."""
    tables = Tables(spark, data_dir)
    return reports.top_sources(_read_coverage(tables, period), tables.roster())


def top_sources_sentiment(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Return the top 15 sources by combined positive and negative article count."""
    return reports.top_sources_sentiment(
        _read_coverage(Tables(spark, data_dir), period)
    )


def news_csv_export(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Export the period's articles to CSV and return them as read back from the files."""
    store_path = create_scratch_store(Tables(spark, data_dir))
    return read_news_csv(
        spark, export_csv(spark, store_path, make_scratch_path(spark, "output"), period)
    )


def coverage_report_run(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Publish the CSV export and all eleven reports, and return their chart data."""
    tables = Tables(spark, data_dir)
    output_dir = make_scratch_path(spark, "output")
    publish_reports(tables, create_scratch_store(tables), output_dir, period)
    return read_chart_cells(spark, output_dir)


def news_monitor_run(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Ingest both channels, score sentiment, publish the reports and return their chart data.

    Each failed step appears as a row of the `failed_steps` report.
    """
    tables = Tables(spark, data_dir)
    output_dir = make_scratch_path(spark, "output")
    run_monitor(tables, create_scratch_store(tables), output_dir, period)
    return read_chart_cells(spark, output_dir)


def first_run_from_api(
    spark: SparkSession, data_dir: str, period: Period = DEFAULT_PERIOD
) -> DataFrame:
    """Bootstrap a store from API responses only, score and publish it, and return its rows."""
    base_dir = make_scratch_path(spark, "monitor")
    store_path = f"{base_dir}/store"
    output_dir = f"{base_dir}/output"
    failures = run_monitor(
        Tables(spark, data_dir), store_path, output_dir, period, skip=["feeds"]
    )
    stored_df = NewsStore.open(spark, store_path).read_with_origin()
    return stored_df.select(
        F.col("seq").alias("payload_seq"),
        F.col("pos").alias("item_pos"),
        *("id", "source", "url", "published_at", "politician", "sentiment"),
        (period.contains() & F.lit("reports" not in failures)).alias("exported"),
    )


def _read_coverage(tables: Tables, period: Period) -> DataFrame:
    return reports.build_coverage(tables.read("news", period), period)
