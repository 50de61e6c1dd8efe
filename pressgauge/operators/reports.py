"""Report tables for the coverage charts.

Every report takes a *coverage* table: article counts by day, hour, source, label and sentiment.
`build_coverage` derives one from articles without aggregating, so a single report scans only the
columns it needs. `build_rollups` pre-aggregates it in one pass for jobs that run all reports.

Windows run only over daily or hourly counts, bounded by the date range, never over articles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from pressgauge.functions.times import format_month, utc_day, utc_hour
from pressgauge.period import Period
from pressgauge.roster import MIXED, Roster
from pressgauge.sources.schemas import NEGATIVE, POSITIVE

POLAR_SENTIMENTS = (POSITIVE, NEGATIVE)
SMOOTHING_DAYS = 3
TOP_SOURCES = 20
TOP_POLAR_SOURCES = 15
WEEKDAYS = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]


def build_coverage(news: DataFrame, period: Period) -> DataFrame:
    """Project the period's articles onto the report dimensions, each with `articles` = 1."""
    return news.filter(period.contains()).select(
        utc_day("published_at").alias("day"),
        utc_hour("published_at").alias("hour"),
        period.recent().contains().alias("recent"),
        "source",
        "politician",
        "sentiment",
        F.lit(1).cast("bigint").alias("articles"),
    )


def build_rollups(coverage: DataFrame) -> DataFrame:
    """Aggregate coverage at three values of `grain`: 'day', 'hour' of day and 'source'.

    No report combines two of these dimensions, and each grain counts every article once.
    """
    grains = {"day": ["day", "recent"], "hour": ["hour"], "source": ["source"]}
    label_cols = ["politician", "sentiment"]
    grouped = coverage.groupingSets(
        [keys + label_cols for keys in grains.values()],
        "day",
        "recent",
        "hour",
        "source",
        *label_cols,
    )
    grain = F.coalesce(*[F.when(F.grouping(name) == 0, name) for name in grains])
    return grouped.agg(F.sum("articles").alias("articles"), grain.alias("grain"))


def filter_polar(df: DataFrame) -> DataFrame:
    """Keep the rows with positive or negative sentiment."""
    return df.filter(F.col("sentiment").isin(*POLAR_SENTIMENTS))


def daily_mentions(coverage: DataFrame, roster: Roster) -> DataFrame:
    """Count articles per observed day and label, zero-filled, including `Mixed` and retired labels."""
    return _densify_by_label(_counts_by_label(coverage, "day"), roster)


def mentions_rolling(
    coverage: DataFrame, roster: Roster, days: int = SMOOTHING_DAYS
) -> DataFrame:
    """Return each politician's daily count and its rolling `mean` over `days` observed days.

    A day is observed if it has an article with any label; other dates are skipped, not zero-filled.
    """
    return _compute_rolling_mentions(coverage, roster, days).drop("_place")


def mentions_stacked(
    coverage: DataFrame, roster: Roster, days: int = SMOOTHING_DAYS
) -> DataFrame:
    """Stack the means from `mentions_rolling` in roster order, as the bands of an area chart."""
    stack_window = (
        Window.partitionBy("day")
        .orderBy("_place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bottom = F.when(
        F.col("mean").isNotNull(),
        F.coalesce(F.sum("mean").over(stack_window), F.lit(0.0)),
    )
    bands = _compute_rolling_mentions(coverage, roster, days).select(
        "day", "politician", "mean", bottom.alias("band_bottom")
    )
    return bands.withColumn("band_top", F.col("band_bottom") + F.col("mean"))


def mentions_cumulative(coverage: DataFrame, roster: Roster) -> DataFrame:
    """Return each politician's `running_total` of articles for every observed day."""
    running_window = _politician_day_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return _densify_by_politician(coverage, "day", roster).select(
        "day",
        "politician",
        F.sum("articles").over(running_window).alias("running_total"),
    )


def monthly_mentions(coverage: DataFrame, roster: Roster) -> DataFrame:
    """Count articles per observed month and politician, zero-filled."""
    by_month = coverage.withColumn("month", F.trunc("day", "month"))
    return _densify_by_politician(by_month, "month", roster).select(
        format_month(F.col("month")).alias("month"), "politician", "articles"
    )


def hourly_profile(coverage: DataFrame, roster: Roster) -> DataFrame:
    """Count articles per observed UTC hour of day and politician, zero-filled."""
    return _densify_by_politician(coverage, "hour", roster).drop("_place")


def weekday_profile(coverage: DataFrame, roster: Roster) -> DataFrame:
    """Count articles per label for all seven weekdays, numbered from Monday = 1."""
    by_weekday = coverage.select(
        (F.weekday("day") + 1).alias("weekday_no"), "politician", "articles"
    )
    weekday_spine = coverage.sparkSession.range(
        1, len(WEEKDAYS) + 1, numPartitions=1
    ).select(F.col("id").cast("int"), F.lit(MIXED), F.lit(0).cast("bigint"))
    weekday_counts = _counts_by_label(by_weekday.union(weekday_spine), "weekday_no")
    return _densify_by_label(weekday_counts, roster).select(
        "weekday_no",
        "politician",
        F.element_at(F.lit(WEEKDAYS), F.col("weekday_no")).alias("weekday"),
        "articles",
    )


def recent_heatmap(coverage: DataFrame, roster: Roster) -> DataFrame:
    """Count articles per observed recent day and politician; `day_no` orders days across years."""
    return _densify_by_politician(coverage.filter("recent"), "day", roster).select(
        "day",
        "politician",
        F.substring_index(F.col("day").cast("string"), "-", -2).alias("day_label"),
        F.row_number().over(_politician_day_window()).alias("day_no"),
        "articles",
    )


def sentiment_rolling(coverage: DataFrame, days: int = SMOOTHING_DAYS) -> DataFrame:
    """Return daily positive and negative counts and rolling means, over days that have either."""
    day_window = Window.orderBy("day")
    return _count_polar_articles(coverage, "day").withColumns(
        {
            f"{sentiment}_mean": _trailing_mean(sentiment, day_window, days)
            for sentiment in POLAR_SENTIMENTS
        }
    )


def sentiment_share(coverage: DataFrame, roster: Roster) -> DataFrame:
    """Return each sentiment's share of a politician's scored articles, ranked largest first."""
    scored = coverage.filter(roster.tracks() & F.col("sentiment").isNotNull())
    counts = scored.groupBy("politician", "sentiment").agg(
        F.sum("articles").alias("articles")
    )
    window = Window.partitionBy("politician")
    total = F.sum("articles").over(window)
    # Round half up with integer arithmetic to avoid floating-point error on ties such as 6.25%.
    per_mille = F.call_function("div", 2000 * F.col("articles") + total, 2 * total)
    return counts.select(
        "*",
        (per_mille / 10).alias("share_percent"),
        F.row_number()
        .over(window.orderBy(F.desc("articles"), "sentiment"))
        .alias("slice_rank"),
    )


def top_sources(
    coverage: DataFrame, roster: Roster, limit: int = TOP_SOURCES
) -> DataFrame:
    """Return per-label counts for the sources with the most articles, breaking ties by name."""
    # A grand-total row, ranked first and dropped at the end, supplies every label in use.
    keys = ["source", "politician"]
    by_source = coverage.groupingSets([keys, ["politician"]], *keys)
    counts = by_source.agg(
        F.sum("articles").alias("articles"), F.grouping("source").alias("_all")
    )
    total = F.sum("articles").alias("_total")
    sources = counts.groupBy("_all", "source").agg(_collect_label_counts(), total)
    ranked = _rank_top_sources(sources, F.struct("_all", "_total"), limit + 1)
    densified = _densify_by_label(ranked, roster).filter(F.col("_all") == 0)
    rank = (F.col("source_rank") - 1).alias("source_rank")
    return densified.select("source", "politician", rank, "articles")


def top_sources_sentiment(
    coverage: DataFrame, limit: int = TOP_POLAR_SOURCES
) -> DataFrame:
    """Return the top sources by positive plus negative articles, breaking ties by name."""
    ranked = _rank_top_sources(
        _count_polar_articles(coverage, "source"),
        F.col(POSITIVE) + F.col(NEGATIVE),
        limit,
    )
    return ranked.select("source", "source_rank", POSITIVE, NEGATIVE)


def _sum_articles_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("articles")).otherwise(0))


def _densify_by_politician(coverage: DataFrame, key: str, roster: Roster) -> DataFrame:
    """Return a row per observed key and tracked politician. Other labels only contribute keys."""
    counts = [_sum_articles_where(F.col("politician") == name) for name in roster.names]
    wide = coverage.groupBy(key).agg(
        F.array(*counts).cast("array<bigint>").alias("_counts")
    )
    exploded = wide.select(key, F.posexplode("_counts").alias("_place", "articles"))
    name = F.get(roster.name_array(), F.col("_place"))
    return exploded.select(key, name.alias("politician"), "articles", "_place")


def _counts_by_label(coverage: DataFrame, key: str) -> DataFrame:
    """Return a row per observed key, with `_counts` mapping its labels to their article counts."""
    counts = coverage.groupBy(key, "politician").agg(
        F.sum("articles").alias("articles")
    )
    return counts.groupBy(key).agg(_collect_label_counts())


def _collect_label_counts() -> Column:
    return F.map_from_entries(F.collect_list(F.struct("politician", "articles"))).alias(
        "_counts"
    )


def _densify_by_label(counts: DataFrame, roster: Roster) -> DataFrame:
    """Explode `_counts` to a zero-filled row per roster category or other label in the report."""
    observed_labels = F.flatten(
        F.collect_set(F.map_keys("_counts")).over(Window.partitionBy())
    )
    densified = counts.withColumn(
        "_labels", F.array_union(F.lit(roster.categories), observed_labels)
    )
    densified = densified.withColumn("politician", F.explode_outer("_labels"))
    articles = F.coalesce(F.try_element_at("_counts", F.col("politician")), F.lit(0))
    return densified.withColumn("articles", articles).drop("_counts", "_labels")


def _count_polar_articles(coverage: DataFrame, key: str) -> DataFrame:
    counts = [
        _sum_articles_where(F.col("sentiment") == name).alias(name)
        for name in POLAR_SENTIMENTS
    ]
    return filter_polar(coverage).groupBy(key).agg(*counts)


def _politician_day_window() -> WindowSpec:
    return Window.partitionBy("politician").orderBy("day")


def _trailing_mean(column: str, window: WindowSpec, days: int) -> Column:
    frame = window.rowsBetween(1 - days, Window.currentRow)
    return F.when(F.count(column).over(frame) == days, F.avg(column).over(frame))


def _compute_rolling_mentions(
    coverage: DataFrame, roster: Roster, days: int
) -> DataFrame:
    daily = _densify_by_politician(coverage, "day", roster)
    return daily.withColumn(
        "mean", _trailing_mean("articles", _politician_day_window(), days)
    )


def _rank_top_sources(sources: DataFrame, sort_key: Column, limit: int) -> DataFrame:
    """Rank the top sources. Each task emits only its local top N; only the final N are ranked."""
    order = [sort_key.desc(), F.col("source")]
    top_n = sources.orderBy(*order).limit(limit)
    return top_n.withColumn("source_rank", F.row_number().over(Window.orderBy(*order)))
