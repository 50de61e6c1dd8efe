"""Data quality checks for the news store, whose plain files enforce no constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressgauge.functions.text import null_to_empty, strip
from pressgauge.period import Period
from pressgauge.roster import Roster
from pressgauge.sources.schemas import SENTIMENTS


def audit(news: DataFrame, roster: Roster, period: Period) -> DataFrame:
    """Return the `violations` count and violating `first_id` of every rule, even if it passes."""
    sentiment = F.col("sentiment")
    rules = {
        "missing_url": null_to_empty("url") == "",
        "missing_source": F.col("source") == "",
        "missing_text": _is_blank("title") | _is_blank("content"),
        "unknown_label": ~F.col("politician").isin(roster.categories),
        "unknown_sentiment": ~sentiment.isin(*SENTIMENTS),
        "unscored": sentiment.isNull(),
        "future_date": F.col("published_at") > F.lit(period.present),
    }
    # Count every non-null URL as a duplicate here; `_find_duplicates` subtracts one per URL.
    findings = [
        _build_finding("repeated_url", F.count("url"), F.lit(None).cast("bigint"))
    ]
    violating_ids = news.select(
        "url",
        *[
            F.when(violated, F.col("id")).alias(name)
            for name, violated in rules.items()
        ],
    )
    findings += [_build_finding(name, F.count(name), F.min(name)) for name in rules]
    row_checks = violating_ids.agg(F.array(*findings).alias("findings")).select(
        F.inline("findings")
    )
    totals = [
        F.sum("violations").alias("violations"),
        F.min("first_id").alias("first_id"),
    ]
    return (
        row_checks.unionByName(_find_duplicates(news)).groupBy("rule_name").agg(*totals)
    )


def _find_duplicates(news: DataFrame) -> DataFrame:
    # The lowest duplicate id is the second row of some URL, so each task only needs to shuffle two
    # rows per URL, even for a hot key, and no text columns.
    with_url = news.filter(F.col("url").isNotNull())
    copy_no = F.row_number().over(Window.partitionBy("url").orderBy("id"))
    first_two = with_url.select("id", copy_no.alias("copy_no")).filter(
        F.col("copy_no") <= 2
    )
    first_id = F.min(F.when(F.col("copy_no") == 2, F.col("id")))
    finding = _build_finding(
        "repeated_url", -F.count_if(F.col("copy_no") == 1), first_id
    )
    return first_two.agg(finding.alias("finding")).select("finding.*")


def _build_finding(rule: str, violations: Column, first_id: Column) -> Column:
    return F.struct(
        F.lit(rule).alias("rule_name"),
        violations.alias("violations"),
        first_id.alias("first_id"),
    )


def _is_blank(column: str) -> Column:
    return strip(null_to_empty(column)) == ""
