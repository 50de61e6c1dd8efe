"""DuckDB SQL equivalents of the queries in `storing`.

Generated IDs may have gaps, so SQL cannot reproduce them. The `*_IN_ORDER` queries instead number
the inserted rows consecutively from 1, so their `id` equals the rank of the actual ID.
"""

from pressgauge.plans.collecting_sql import API_ARTICLES
from pressgauge.plans.common_sql import (
    COLLECTED_CTE,
    PERIOD_END,
    RECENT_START,
    PERIOD_START,
    STORED_CTE,
    ARTICLE_TEXT,
    classify_articles,
    parse_published_time,
    strip_whitespace,
    to_utc,
)

_IS_STORED = "EXISTS (SELECT 1 FROM news WHERE news.url = judged.url)"

_FATES = f"""{COLLECTED_CTE},
judged AS ({classify_articles("collected")}),
fates AS (
    SELECT *,
        CASE WHEN category IS NULL THEN 'unmatched'
             WHEN {_IS_STORED} THEN 'already_stored'
             WHEN url IS NOT NULL AND row_number() OVER (
                 PARTITION BY url, category IS NULL ORDER BY run_seq, category_rank, seq
             ) > 1 THEN 'repeated'
             ELSE 'inserted' END AS fate
    FROM judged
),
inserted AS (
    SELECT * REPLACE (coalesce(politician, category) AS politician)
    FROM fates WHERE fate = 'inserted'
)"""

CLASSIFY_ARTICLES = f"""
SELECT seq, array_to_string(mentions, ',') AS mentions, category,
       coalesce(politician, category) AS politician
FROM ({classify_articles("raw_articles")}) WHERE category IS NOT NULL
"""

LABEL_BY_QUERY = f"""
WITH {API_ARTICLES}
SELECT payload_seq, item_pos, politician, category
FROM ({classify_articles("api_articles")}) WHERE category IS NOT NULL
"""

DETECT_MENTIONS = (
    f"SELECT id, unnest(mentions) AS politician FROM ({classify_articles('news')})"
)

MENTION_NEAR_MISSES = rf"""
WITH words AS (
    SELECT seq, mentions, unnest(regexp_extract_all(lower({ARTICLE_TEXT}), '[\pL\pN_]+')) AS word
    FROM ({classify_articles("raw_articles")})
),
keywords AS (
    SELECT politician, unnest(regexp_extract_all(lower(keywords), '[^" ]+')) AS keyword
    FROM politicians
)
SELECT politician, word, count(DISTINCT seq) AS articles,
       count(DISTINCT seq) FILTER (mentions IS NULL) AS dropped, min(seq) AS example_seq
FROM words JOIN keywords ON contains(word, keyword)
WHERE NOT list_contains(coalesce(mentions, []), politician) GROUP BY ALL
"""

DEDUP_BY_URL = f"""
SELECT seq, url, title, category,
       CASE WHEN url IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY url) END AS copies
FROM ({classify_articles("raw_articles")}) WHERE category IS NOT NULL
QUALIFY url IS NULL OR row_number() OVER (PARTITION BY url ORDER BY run_seq, category_rank, seq) = 1
"""

UNSEEN_ARTICLES = """
SELECT seq, channel, source, title, url FROM raw_articles ANTI JOIN news USING (url)
"""

INSERTED_COUNTS = f"""
WITH {_FATES} SELECT run_seq, category, count(*) AS inserted FROM inserted GROUP BY ALL
"""

INGEST_FUNNEL = f"""
WITH {_FATES}
SELECT channel, source, count(*) AS collected, count(*) FILTER (fate = 'unmatched') AS unmatched,
       count(*) FILTER (fate = 'already_stored') AS already_stored,
       count(*) FILTER (fate = 'repeated') AS repeated,
       count(*) FILTER (fate = 'inserted') AS inserted
FROM fates GROUP BY ALL
"""

NEWS_APPEND_IN_ORDER = f"""
WITH {_FATES}
SELECT seq, row_number() OVER (ORDER BY run_seq, category_rank, seq) AS id, source, title, url,
       published_at, content, politician, NULL::VARCHAR AS sentiment
FROM inserted
"""

API_BACKFILL_INGEST_IN_ORDER = f"""
WITH {API_ARTICLES}, judged AS ({classify_articles("api_articles")}),
inserted AS (
    SELECT *, [run_seq, category_rank, payload_seq, item_pos] AS place
    FROM judged WHERE category IS NOT NULL AND NOT {_IS_STORED}
    QUALIFY url IS NULL OR row_number() OVER (PARTITION BY url ORDER BY place) = 1
)
SELECT payload_seq, item_pos, row_number() OVER (ORDER BY place) AS id, source, title, url,
       coalesce({parse_published_time("published_raw")}, date_trunc('second', {to_utc("fetched_at")}))
           AS published_at,
       content, politician, NULL::VARCHAR AS sentiment
FROM inserted
"""

RECLASSIFY_STORE = f"""
SELECT id, politician AS old_politician, coalesce(category, politician) AS new_politician,
       category IS NULL AS unmatched
FROM ({classify_articles("news")}) WHERE category IS DISTINCT FROM politician
"""

DAILY_COUNTS_MERGE = f"""
WITH {STORED_CTE}, {_FATES},
after_append AS (
    SELECT published_at, politician, false AS is_new FROM stored
    UNION ALL SELECT published_at, politician, true FROM inserted
)
SELECT published_at::DATE AS day, politician, count(*) AS articles,
       count(*) FILTER (is_new) AS added
FROM after_append GROUP BY ALL
"""

NEWS_SCAN = f"WITH {STORED_CTE} SELECT * FROM stored"

DATE_RANGE_FILTER = (
    f"{NEWS_SCAN} WHERE published_at BETWEEN {PERIOD_START} AND {PERIOD_END}"
)

RECENT_FILTER = f"{DATE_RANGE_FILTER} AND published_at >= {RECENT_START}"

POLAR_FILTER = f"{DATE_RANGE_FILTER} AND sentiment IN ('positive', 'negative')"

UNSCORED_FILTER = f"SELECT id, title, content, {ARTICLE_TEXT} AS text FROM news WHERE sentiment IS NULL"

STORE_AUDIT = f"""
WITH {STORED_CTE},
checked AS (
    SELECT id, [
        url IS NOT NULL AND id > min(id) OVER (PARTITION BY url),
        coalesce(url, '') = '',
        source = '',
        coalesce({strip_whitespace("title")}, '') = '' OR coalesce({strip_whitespace("content")}, '') = '',
        politician <> 'Mixed' AND politician NOT IN (SELECT politician FROM politicians),
        sentiment NOT IN ('positive', 'neutral', 'negative'),
        sentiment IS NULL,
        published_at > {PERIOD_END}
    ] AS broken
    FROM stored
),
rules(place, rule_name) AS (
    VALUES (1, 'repeated_url'), (2, 'missing_url'), (3, 'missing_source'), (4, 'missing_text'),
           (5, 'unknown_label'), (6, 'unknown_sentiment'), (7, 'unscored'), (8, 'future_date')
)
SELECT rule_name, count(id) AS violations, min(id) AS first_id
FROM rules LEFT JOIN checked ON broken[place] GROUP BY rule_name
"""
