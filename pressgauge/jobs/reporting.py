"""Publish the CSV export and report tables for a period.

A run's outputs atomically replace the previous ones once all of them are written.
`current_path(spark, output_path, name)` returns the current location of the export or a report.
External consumers can find its files listed in `<output_path>/current/<name>/manifest`.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressgauge.execution import run_concurrently, stage, stage_and_count, staging
from pressgauge.operators import reports
from pressgauge.period import Period
from pressgauge.roster import Roster
from pressgauge.sources.news_csv import write_news_csv
from pressgauge.sources.news_store import NewsStore
from pressgauge.sources.schemas import empty_table
from pressgauge.sources.tables import Tables
from pressgauge.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

KIND = "report output"
CSV = "news_csv"
FAILED_STEPS = "failed_steps"
CELLS = "report string, item string, series string, amount double"


class ReportSpec(NamedTuple):
    """A report table's builder function and the mapping of its columns to a chart.

    `item` is the chart's axis column. The chart plots `amounts[0]` for each value of the `series`
    column or, if `series` is None, each column in `amounts` as a separate series.
    """

    build: Callable[[DataFrame, Roster], DataFrame] | None
    item: str
    amounts: tuple[str, ...] = ("articles",)
    series: str | None = "politician"


REPORTS = {
    "mentions_rolling": ReportSpec(reports.mentions_rolling, "day", ("mean",)),
    "mentions_stacked": ReportSpec(reports.mentions_stacked, "day", ("band_top",)),
    "sentiment_rolling": ReportSpec(
        lambda coverage, _: reports.sentiment_rolling(coverage),
        "day",
        ("positive_mean", "negative_mean"),
        series=None,
    ),
    "sentiment_share": ReportSpec(
        reports.sentiment_share, "politician", series="sentiment"
    ),
    "monthly_mentions": ReportSpec(reports.monthly_mentions, "month"),
    "mentions_cumulative": ReportSpec(
        reports.mentions_cumulative, "day", ("running_total",)
    ),
    "top_sources": ReportSpec(reports.top_sources, "source"),
    "top_sources_sentiment": ReportSpec(
        lambda coverage, _: reports.top_sources_sentiment(coverage),
        "source",
        ("positive", "negative"),
        series=None,
    ),
    "recent_heatmap": ReportSpec(reports.recent_heatmap, "day"),
    "weekday_profile": ReportSpec(reports.weekday_profile, "weekday"),
    "hourly_profile": ReportSpec(reports.hourly_profile, "hour"),
}


def export_csv(
    spark: SparkSession, store_path: str, output_path: str, period: Period
) -> str:
    """Export the period's articles, replacing any previous export, and return the CSV directory."""
    news = NewsStore.open(spark, store_path).read(period)
    output = VersionedFolder(spark, output_path, KIND)
    output.publish_outputs({**output.parts, **_write_csv(output, news)})
    return output.parts[CSV][0]


def publish_reports(
    tables: Tables,
    store_path: str,
    output_path: str,
    period: Period,
    failures: Mapping[str, Exception] | None = None,
) -> dict[str, str]:
    """Publish the CSV export and all `REPORTS`, and return the directory of each.

    The store is scanned once for the export and once, without the text columns, for all reports.
    An empty period produces a header-only export and no reports. Any upstream `failures` are
    written to the `FAILED_STEPS` table to flag that the results may be incomplete.
    """
    news = NewsStore.open(tables.spark, store_path).read(period)
    output = VersionedFolder(tables.spark, output_path, KIND)
    export_paths, report_paths = run_concurrently(
        tables.spark,
        [
            partial(_write_csv, output, news),
            partial(_write_reports, output, news, tables, period),
        ],
    )
    output.publish_outputs(
        export_paths | report_paths | _write_failures(output, failures)
    )
    log.info(
        "published the export and %d reports in %s", len(report_paths), output.path
    )
    return {name: paths[0] for name, paths in output.parts.items()}


def read_chart_cells(spark: SparkSession, output_path: str) -> DataFrame:
    """Read all published reports into one long-format table: `report`, `item`, `series`, `amount`.

    Each step that failed before publishing appears as a row of the `FAILED_STEPS` report.
    """
    output = VersionedFolder(spark, output_path, KIND)
    if not output.version:
        raise FileNotFoundError(f"nothing has been published at {output_path}")
    parts = output.parts
    readers = [
        partial(_read_report_cells, spark, name, parts[name][0])
        for name in parts
        if name != CSV
    ]
    return reduce(
        DataFrame.unionByName,
        run_concurrently(spark, readers),
        empty_table(spark, CELLS),
    )


def _write_csv(output: VersionedFolder, news: DataFrame) -> dict[str, list[str]]:
    part = output.new_part(CSV)
    write_news_csv(news, part.path)
    return {CSV: [part.path]}


def _write_failures(
    output: VersionedFolder, failures: Mapping[str, Exception] | None
) -> dict[str, list[str]]:
    if not failures:
        return {}
    errors = F.map_from_arrays(
        F.lit([*failures]), F.lit([*map(str, failures.values())])
    )
    table = output.spark.range(1, numPartitions=1).select(
        F.explode(errors).alias("step", "error")
    )
    return {
        FAILED_STEPS: output.write_part(
            FAILED_STEPS, table.withColumn("failed", F.lit(1))
        )
    }


@staging()
def _write_reports(
    output: VersionedFolder, news: DataFrame, tables: Tables, period: Period
) -> dict[str, list[str]]:
    rollups, row_count = stage_and_count(
        reports.build_rollups(reports.build_coverage(news, period))
    )
    if not row_count:
        log.warning(
            "no article was published from %s to %s", period.start, period.present
        )
        return {}
    roster = tables.roster()
    # Per-source rollups grow with the store, while most reports need only the time-based ones.
    time_rollups = stage(rollups.filter(F.col("grain") != "source"))

    def write_report(name: str) -> list[str]:
        spec, part = REPORTS[name], output.new_part(name)
        grain = spec.item if spec.item in ("hour", "source") else "day"
        input_rollups = rollups if grain == "source" else time_rollups
        table = spec.build(input_rollups.filter(F.col("grain") == grain), roster)
        table.coalesce(1).sortWithinPartitions(*table.columns[:2]).write.parquet(
            part.path
        )
        return [part.path]

    return dict(
        zip(
            REPORTS,
            run_concurrently(output.spark, [partial(write_report, n) for n in REPORTS]),
        )
    )


def _read_report_cells(spark: SparkSession, name: str, path: str) -> DataFrame:
    spec = REPORTS.get(name, ReportSpec(None, "step", ("failed",), series=None))

    def build_cell(amount_col: str) -> Column:
        series = (
            F.col(spec.series)
            if spec.series
            else F.lit(amount_col.removesuffix("_mean"))
        )
        return F.struct(
            series.alias("series"), F.col(amount_col).cast("double").alias("amount")
        )

    return spark.read.parquet(path).select(
        F.lit(name).alias("report"),
        F.col(spec.item).cast("string").alias("item"),
        F.inline(F.array(*map(build_cell, spec.amounts))),
    )
