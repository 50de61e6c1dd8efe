"""DuckDB SQL equivalents of the queries in `reporting`."""

from pressgauge.plans.common_sql import COVERED_CTE, RECENT_START

_NAMES = "SELECT politician FROM politicians"
_LABELS = f"{_NAMES} UNION SELECT 'Mixed' UNION SELECT politician FROM covered"
_POLAR_COUNTS = """
    count(*) FILTER (sentiment = 'positive') AS positive,
    count(*) FILTER (sentiment = 'negative') AS negative
    FROM covered WHERE sentiment IN ('positive', 'negative') GROUP BY ALL"""


def _build_grid_ctes(
    item_expr: str, labels_sql: str, rows: str = "covered", items: str = ""
) -> str:
    """Build CTEs ending in `grid`, the zero-filled article count for every item and label.

    `items` defaults to the distinct values of `item_expr` in `rows`.
    """
    return f"""{COVERED_CTE},
itemised AS (SELECT id, politician, {item_expr} AS item FROM {rows}),
grid AS (
    SELECT item, politician, count(id) AS articles
    FROM (
        SELECT item, unnest((SELECT list(politician) FROM ({labels_sql}))) AS politician
        FROM ({items or "SELECT DISTINCT item FROM itemised"})
    ) LEFT JOIN itemised USING (item, politician)
    GROUP BY ALL
)"""


DAILY_MENTIONS = f"WITH {_build_grid_ctes('day', _LABELS)} SELECT item AS day, politician, articles FROM grid"

MENTIONS_ROLLING = f"""
WITH {_build_grid_ctes("day", _NAMES)}
SELECT item AS day, politician, articles,
       (articles + lag(articles, 1) OVER timeline + lag(articles, 2) OVER timeline) / 3 AS mean
FROM grid WINDOW timeline AS (PARTITION BY politician ORDER BY item)
"""

MENTIONS_STACKED = f"""
SELECT day, politician, mean, sum(mean) OVER pile - mean AS band_bottom,
       sum(mean) OVER pile AS band_top
FROM ({MENTIONS_ROLLING}) JOIN politicians USING (politician)
WINDOW pile AS (PARTITION BY day ORDER BY entity_seq)
"""

MENTIONS_CUMULATIVE = f"""
WITH {_build_grid_ctes("day", _NAMES)}
SELECT item AS day, politician,
       sum(articles) OVER (PARTITION BY politician ORDER BY item)::BIGINT AS running_total
FROM grid
"""

MONTHLY_MENTIONS = f"""
WITH {_build_grid_ctes("month", _NAMES)} SELECT item AS month, politician, articles FROM grid
"""

WEEKDAY_PROFILE = f"""
WITH {_build_grid_ctes("isodow(day)", _LABELS, items="SELECT unnest(range(1, 8)) AS item")}
SELECT item::INT AS weekday_no, politician, dayname(DATE '2024-09-01' + item::INT) AS weekday,
       articles
FROM grid
"""

HOURLY_PROFILE = f"""
WITH {_build_grid_ctes("hour(published_at)", _NAMES)} SELECT item::INT AS hour, politician, articles FROM grid
"""

RECENT_HEATMAP = f"""
WITH {_build_grid_ctes("day", _NAMES, rows=f"covered WHERE published_at >= {RECENT_START}")}
SELECT item AS day, politician, strftime(item, '%m-%d') AS day_label,
       dense_rank() OVER (ORDER BY item)::INT AS day_no, articles
FROM grid
"""

SENTIMENT_ROLLING = f"""
WITH {COVERED_CTE}, days AS (SELECT day, {_POLAR_COUNTS})
SELECT *,
    (positive + lag(positive, 1) OVER line + lag(positive, 2) OVER line) / 3 AS positive_mean,
    (negative + lag(negative, 1) OVER line + lag(negative, 2) OVER line) / 3 AS negative_mean
FROM days WINDOW line AS (ORDER BY day)
"""

SENTIMENT_SHARE = f"""
WITH {COVERED_CTE},
slices AS (
    SELECT politician, sentiment, count(*) AS articles
    FROM covered JOIN politicians USING (politician) WHERE sentiment IS NOT NULL GROUP BY ALL
)
SELECT *, floor(1000 * articles / sum(articles) OVER pie + 0.5) / 10 AS share_percent,
       row_number() OVER (pie ORDER BY articles DESC, sentiment)::INT AS slice_rank
FROM slices WINDOW pie AS (PARTITION BY politician)
"""

TOP_SOURCES = f"""
WITH {_build_grid_ctes("source", _LABELS)},
ranked AS (
    SELECT source, row_number() OVER (ORDER BY count(*) DESC, source)::INT AS source_rank
    FROM covered GROUP BY source
)
SELECT source, politician, source_rank, articles
FROM ranked JOIN grid ON item = source WHERE source_rank <= 20
"""

TOP_SOURCES_SENTIMENT = f"""
WITH {COVERED_CTE}, outlets AS (SELECT source, {_POLAR_COUNTS})
SELECT source, row_number() OVER (ORDER BY positive + negative DESC, source)::INT AS source_rank,
       positive, negative
FROM outlets QUALIFY source_rank <= 15
"""

NEWS_CSV_EXPORT = f"""
WITH {COVERED_CTE}
SELECT id, nullif(source, '') AS source, nullif(title, '') AS title, nullif(url, '') AS url,
       date_trunc('second', published_at) AS published_at, nullif(content, '') AS content,
       nullif(politician, '') AS politician, nullif(sentiment, '') AS sentiment
FROM covered
"""

_CELLS = [
    ("mentions_rolling", MENTIONS_ROLLING, "day", "politician", "mean"),
    ("mentions_stacked", MENTIONS_STACKED, "day", "politician", "band_top"),
    ("sentiment_rolling", SENTIMENT_ROLLING, "day", "'positive'", "positive_mean"),
    ("sentiment_rolling", SENTIMENT_ROLLING, "day", "'negative'", "negative_mean"),
    ("sentiment_share", SENTIMENT_SHARE, "politician", "sentiment", "articles"),
    ("monthly_mentions", MONTHLY_MENTIONS, "month", "politician", "articles"),
    ("mentions_cumulative", MENTIONS_CUMULATIVE, "day", "politician", "running_total"),
    ("top_sources", TOP_SOURCES, "source", "politician", "articles"),
    (
        "top_sources_sentiment",
        TOP_SOURCES_SENTIMENT,
        "source",
        "'positive'",
        "positive",
    ),
    (
        "top_sources_sentiment",
        TOP_SOURCES_SENTIMENT,
        "source",
        "'negative'",
        "negative",
    ),
    ("recent_heatmap", RECENT_HEATMAP, "day", "politician", "articles"),
    ("weekday_profile", WEEKDAY_PROFILE, "weekday", "politician", "articles"),
    ("hourly_profile", HOURLY_PROFILE, "hour", "politician", "articles"),
]

_ALL_CELLS = "\nUNION ALL\n".join(
    f"SELECT '{report}' AS report, {item}::VARCHAR AS item, {series} AS series, "
    f"{amount}::DOUBLE AS amount FROM ({query})"
    for report, query, item, series, amount in _CELLS
)

COVERAGE_REPORT_RUN = f"""
SELECT * FROM ({_ALL_CELLS}) WHERE EXISTS (WITH {COVERED_CTE} SELECT 1 FROM covered)
"""
