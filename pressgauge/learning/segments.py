"""Cluster news sources by politician coverage and sentiment."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressgauge.execution import run_concurrently, stage
from pressgauge.roster import Roster
from pressgauge.sources.schemas import NEGATIVE, POSITIVE


def build_source_profiles(
    news: DataFrame, roster: Roster, min_articles: int = 5
) -> DataFrame:
    """Build a `profile` vector per source: each politician's article share and net sentiment."""
    polarity = F.when(F.col("sentiment") == POSITIVE, 1).when(
        F.col("sentiment") == NEGATIVE, -1
    )
    features = [
        F.avg(F.when(F.col("politician") == name, value).otherwise(0))
        for name in roster.names
        for value in (F.lit(1), polarity.otherwise(0))
    ]
    by_source = news.filter(roster.tracks()).groupBy("source")
    profiles = by_source.agg(
        F.count("*").alias("articles"),
        F.array(*features).cast("array<double>").alias("profile"),
    )
    return profiles.filter(F.col("articles") >= min_articles)


def cluster_sources(
    news: DataFrame, roster: Roster, num_clusters: int = 4, num_runs: int = 3
) -> DataFrame:
    """Return each source's 1-based k-means `segment` and its `distance` to the segment centroid.

    K-means is fitted `num_runs` times with different seeds, and the lowest-cost model is used.
    """
    profiles = stage(build_source_profiles(news, roster))
    clustered = profiles.withColumn("segment", F.lit(0))
    # Spark's k-means fails with fewer than two distinct points.
    if profiles.agg(F.min("profile") != F.max("profile")).first()[0]:
        points = profiles.withColumn("features", array_to_vector("profile"))
        estimators = [
            KMeans(k=num_clusters, seed=seed, predictionCol="segment")
            for seed in range(num_runs)
        ]
        models = run_concurrently(
            news.sparkSession, [partial(kmeans.fit, points) for kmeans in estimators]
        )
        clustered = min(models, key=lambda model: model.summary.trainingCost).transform(
            points
        )

    means = [F.avg(F.get("profile", i)) for i in range(2 * len(roster.names))]
    centroids = clustered.groupBy("segment").agg(
        F.array(*means).cast("array<double>").alias("centre")
    )
    squared_diffs = F.zip_with(
        "profile", "centre", lambda x, mean: (x - mean) * (x - mean)
    )
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    return clustered.join(F.broadcast(centroids), "segment").select(
        "source",
        "articles",
        (F.col("segment") + 1).alias("segment"),
        distance.alias("distance"),
    )
