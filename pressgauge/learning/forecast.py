"""Forecast daily article counts with one ridge regression per source."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressgauge.functions.times import utc_day
from pressgauge.period import Period

DAYS_PER_WEEK = 7
RIDGE_PENALTY = 1.0
FEATURES = ("yesterday", "last_week", "weekend")


def forecast_volume(
    news: DataFrame, period: Period, forecast_from: date, min_articles: int = 20
) -> DataFrame:
    """Return actual `articles` and `expected` counts per source and full day from `forecast_from`.

    The model is trained on the period's earlier days. Its features are the previous day's actual
    count, the mean of the previous seven days, and a weekend flag. Articles are aggregated first,
    so each source has one row per day regardless of volume, and the fit is solved in closed form.
    """
    daily_features = _build_daily_features(news, period, forecast_from, min_articles)
    is_training = F.col("day") < F.lit(forecast_from)
    source_window = Window.partitionBy("source")

    # Centring the features removes the intercept from the fit, so it is not penalised.
    means = {
        name: F.avg(F.when(is_training, F.col(name))).over(source_window)
        for name in FEATURES
    }
    centred = daily_features.select(
        "source",
        "day",
        "articles",
        F.avg(F.when(is_training, F.col("articles")))
        .over(source_window)
        .alias("level"),
        *[(F.col(name) - means[name]).alias(name) for name in FEATURES],
    )
    product_sums = {
        f"{row}_{column}": F.sum(F.when(is_training, F.col(row) * F.col(column))).over(
            source_window
        )
        + (RIDGE_PENALTY if row == column else 0.0)
        for row in FEATURES
        for column in (*FEATURES, "articles")
    }

    # Solve the normal equations with Cramer's rule.
    cramer_cols = {
        name: ["articles" if c == name else c for c in FEATURES] for name in FEATURES
    }
    numerator = sum(F.col(name) * _determinant(cramer_cols[name]) for name in FEATURES)
    expected = F.col("level") + numerator / _determinant(FEATURES)
    forecast_days = centred.withColumns(product_sums).filter(~is_training)
    return forecast_days.select("source", "day", "articles", expected.alias("expected"))


def _build_daily_features(
    news: DataFrame, period: Period, forecast_from: date, min_articles: int
) -> DataFrame:
    """Compute `FEATURES` for each eligible source and each day with a full week of history."""
    first_day = period.start.date()
    last_day = period.present.date() - timedelta(days=1)
    if not first_day + timedelta(days=DAYS_PER_WEEK) < forecast_from <= last_day:
        raise ValueError(
            "the forecast must start over a week into the period and before its end"
        )
    grouped = news.filter(period.contains()).groupBy(
        "source", utc_day("published_at").alias("day")
    )
    source_counts = (
        grouped.count()
        .groupBy("source")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("day", "count"))).alias(
                "counts"
            ),
            F.sum(F.when(F.col("day") < F.lit(forecast_from), F.col("count"))).alias(
                "history"
            ),
        )
    )
    date_spine = source_counts.filter(F.col("history") >= min_articles).withColumn(
        "day", F.explode(F.sequence(F.lit(first_day), F.lit(last_day)))
    )
    daily_counts = date_spine.select(
        "source",
        "day",
        F.coalesce(F.try_element_at("counts", "day"), F.lit(0)).alias("articles"),
    )
    window = Window.partitionBy("source").orderBy("day")
    return daily_counts.withColumns(
        {
            "yesterday": F.lag("articles").over(window),
            "last_week": F.avg("articles").over(window.rowsBetween(-DAYS_PER_WEEK, -1)),
            "weekend": (F.weekday("day") >= 5).cast("int"),
        }
    ).filter(F.col("day") >= F.lit(first_day + timedelta(days=DAYS_PER_WEEK)))


def _determinant(columns: Sequence[str]) -> Column:
    """Return the determinant of the 3x3 matrix of product sums of `FEATURES` and `columns`."""
    (a, b, c), (d, e, f), (g, h, i) = (
        [F.col(f"{r}_{c}") for c in columns] for r in FEATURES
    )
    return a * (e * i - f * h) - b * (d * i - f * g) + c * (d * h - e * g)
