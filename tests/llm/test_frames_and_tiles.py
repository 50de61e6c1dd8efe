"""Tests that hot keys and large groups are split without changing the results."""

from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from pressgauge.llm import frames
from pressgauge.llm.tiles import assign_tiles
from tests.compare import to_records, rows


def test_sample_is_bounded_distinct_and_independent_of_partitioning(spark):
    skewed_df = spark.range(9000).select(F.least("id", F.lit(3000)).alias("draw"))
    dfs = skewed_df, skewed_df.repartition(3)
    first, second = (rows(frames.sample_distinct(df, "draw", 100)) for df in dfs)
    assert first == second and len(set(first)) == len(first) == 100


def test_each_candidate_pair_is_assigned_to_exactly_one_small_tile(spark):
    data = [(n, "large", n % 3 > 0) for n in range(150)]
    data += [(n, "small", n % 2 > 0) for n in range(200, 206)]
    members_df = spark.createDataFrame(data, "id long, group string, resident boolean")
    tiles = defaultdict(list)
    for row in to_records(assign_tiles(members_df, "id", share=F.lit(0.1))):
        tiles[row["group"], *row["tile"]].append(row)

    pair_counts = Counter(
        frozenset((a["id"], b["id"]))
        for tile in tiles.values()
        for a, b in combinations(tile, 2)
        if (a["left"] and b["right"]) or (b["left"] and a["right"])
    )
    expected_pairs = [
        (a, b) for a, b in combinations(data, 2) if a[1] == b[1] and (a[2] or b[2])
    ]
    assert pair_counts == Counter(frozenset((a[0], b[0])) for a, b in expected_pairs)
    assert max(map(len, tiles.values())) < 40
