"""DuckDB reference SQL for the queries in `collecting`."""

from pressgauge.plans.common_sql import (
    COLLECTED_CTE,
    has_words,
    strip_whitespace,
    to_utc,
)

_DATED_ENTRIES = rf"""
zones(zone, hours) AS (
    VALUES ('', 0), ('UT', 0), ('UTC', 0), ('GMT', 0), ('Z', 0), ('EST', -5), ('EDT', -4),
           ('CST', -6), ('CDT', -5), ('MST', -7), ('MDT', -6), ('PST', -8), ('PDT', -7)
),
date_parts AS (
    SELECT *,
        regexp_extract({strip_whitespace("published")},
            '^(?:\w+, *)?(\d\d? \w\w\w \d{{4}} \d\d?:\d\d)(:\d\d)? ([+-]\d\d:?\d\d|[A-Z]+)$',
            ['minute', 'second', 'zone']) AS rfc,
        regexp_extract({strip_whitespace("published")},
            '^(\d{{4}}-\d\d-\d\dT\d\d:\d\d)(?:(:\d\d)(?:\.\d+)?)?(Z|[+-]\d\d:?\d\d)?$',
            ['minute', 'second', 'zone']) AS iso
    FROM feed_entries
),
clocks AS (
    SELECT *, replace(concat(rfc.zone, iso.zone), ':', '') AS zone,
        try_strptime(concat(rfc.minute, rfc.second, iso.minute, iso.second),
            ['%d %b %Y %H:%M:%S', '%d %b %Y %H:%M', '%Y-%m-%dT%H:%M:%S', '%Y-%m-%dT%H:%M']) AS clock
    FROM date_parts
),
dated_entries AS (
    SELECT *, clock - to_minutes(coalesce(
        60 * hours, try_cast(zone AS INT) // 100 * 60 + try_cast(zone AS INT) % 100
    )) AS published_at
    FROM clocks LEFT JOIN zones USING (zone)
)"""

_FEED_ARTICLES = f"""{_DATED_ENTRIES},
feed_articles AS (
    SELECT seq, feed_seq, run_seq, source, {strip_whitespace("coalesce(title, '')")} AS title,
           {strip_whitespace("coalesce(link, '')")} AS url, published_at,
           {strip_whitespace("coalesce(nullif(content[1].value, ''), summary, '')")} AS content
    FROM dated_entries JOIN feed_catalog USING (feed_url)
    WHERE published_at IS NOT NULL
)"""

_RESPONSES = """
responses AS (
    SELECT *, CASE WHEN status = 200 AND json_valid(body) THEN
        CASE WHEN json_type(body, '$.data') = 'ARRAY' THEN json_extract(body, '$.data[*]') END
    END AS items
    FROM (SELECT DISTINCT * FROM api_responses)
)"""

API_ARTICLES = f"""{_RESPONSES},
api_items AS (
    SELECT payload_seq, run_seq, fetched_at, politician, item_pos, item ->> 'source' AS source,
           item ->> 'title' AS title, item ->> 'url' AS url,
           item ->> 'published_at' AS published_at, item ->> 'description' AS description
    FROM (
        SELECT *, unnest(items) AS item, unnest(range(len(items)))::INT AS item_pos FROM responses
    )
),
api_articles AS (
    SELECT payload_seq, item_pos, politician, coalesce(source, '') AS source,
           coalesce(title, '') AS title, url, published_at AS published_raw,
           coalesce(description, '') AS content, run_seq, fetched_at
    FROM api_items
)"""

_REQUESTS = """
requests AS (
    SELECT *, unnest(generate_series(DATE '2024-09-01', DATE '2025-01-01', INTERVAL 1 MONTH))::DATE
           AS month_start
    FROM politicians
)"""

_PHRASE = r"""replace(regexp_escape(lower(replace(keywords, '"', ''))), '\ ', '\s+')"""
_MATCHES = f"""{_REQUESTS},
archive AS (
    SELECT DISTINCT * REPLACE ({to_utc("published_at")} AS published_at),
           coalesce(title, '') || ' ' || coalesce(description, '') AS text
    FROM provider_archive WHERE lang IN ('en', 'ru')
),
matches AS (
    SELECT politician, month_start,
           row_number() OVER (
               PARTITION BY politician, month_start ORDER BY published_at DESC, seq
           )::INT AS result_rank,
           seq, source, title, url, published_at
    FROM archive JOIN requests ON date_trunc('month', published_at) = month_start
    WHERE {has_words("text", _PHRASE)}
)"""

FEED_TIMESTAMP = f"""
WITH {_DATED_ENTRIES}
SELECT seq, published, strftime(published_at, '%Y-%m-%dT%H:%M:%SZ') AS utc FROM dated_entries
"""

DROP_UNDATED = f"""
WITH {_DATED_ENTRIES}
SELECT seq, feed_url, title, link, published_at FROM dated_entries WHERE published_at IS NOT NULL
"""

FEED_SOURCE_LOOKUP = """
SELECT seq, feed_seq, source, feed_url FROM feed_entries JOIN feed_catalog USING (feed_url)
"""

FEED_ARTICLES_NORMALIZE = (
    f"WITH {_FEED_ARTICLES} SELECT * EXCLUDE (run_seq) FROM feed_articles"
)

API_RESPONSE_SCAN = f"""
WITH {API_ARTICLES} SELECT * EXCLUDE (run_seq, fetched_at, politician) FROM api_items
"""

API_ARTICLES_SCAN = (
    f"WITH {API_ARTICLES} SELECT * EXCLUDE (run_seq, fetched_at) FROM api_articles"
)

UNION_CHANNELS = f"""
WITH {_FEED_ARTICLES}, {API_ARTICLES},
both_channels AS (
    SELECT run_seq, 'feed' AS channel, source, title, url,
           strftime(published_at, '%Y-%m-%dT%H:%M:%SZ') AS published_raw, content,
           NULL::VARCHAR AS politician, [0, feed_seq, seq] AS place
    FROM feed_articles
    UNION ALL
    SELECT run_seq, 'api', source, title, url, published_raw, content, politician,
           [1, payload_seq, item_pos]
    FROM api_articles
)
SELECT row_number() OVER (ORDER BY run_seq, place) AS arrival_no, * EXCLUDE (place)
FROM both_channels
"""

PUBLISH_TIME_NORMALIZE = f"""
WITH {COLLECTED_CTE} SELECT seq, published_at, stated IS NULL AS used_clock FROM collected
"""

API_REQUEST_PLAN = f"""
WITH {_REQUESTS}
SELECT politician, month_start, last_day(month_start) AS month_end,
       row_number() OVER (ORDER BY entity_seq, month_start)::INT AS request_no, keywords,
       month_start || ',' || month_end AS date_range, 'en,ru' AS languages,
       'published_desc' AS sort_order, 100 AS row_limit
FROM requests
"""

API_BACKFILL_COUNTS = f"""
WITH {_REQUESTS}, {_RESPONSES}
SELECT politician, month_start, count(payload_seq) AS responses,
       count(payload_seq) - count(items) AS failed, coalesce(sum(len(items)), 0)::BIGINT AS articles
FROM requests LEFT JOIN responses USING (politician, month_start)
GROUP BY ALL
"""

API_BACKFILL_GAPS = f"""
WITH {_RESPONSES},
runs AS (SELECT run_seq, {to_utc("min(fetched_at)")} AS began FROM responses GROUP BY run_seq),
months AS (
    SELECT run_seq, unnest(generate_series(TIMESTAMP '2024-09-01', began, INTERVAL 1 MONTH))::DATE
           AS month_start
    FROM runs
),
owed AS (SELECT *, unnest((SELECT list(politician) FROM politicians)) AS politician FROM months),
deciding AS (
    SELECT * FROM responses
    QUALIFY payload_seq = max(payload_seq) OVER (PARTITION BY run_seq, politician, month_start)
)
SELECT run_seq, politician, month_start,
       CASE WHEN payload_seq IS NULL THEN 'missing' WHEN items IS NULL THEN 'failed'
            WHEN len(items) >= 100 THEN 'full' END AS reason,
       payload_seq
FROM owed LEFT JOIN deciding USING (run_seq, politician, month_start)
WHERE reason IS NOT NULL
"""

ARCHIVE_KEYWORD_SEARCH = (
    f"WITH {_MATCHES} SELECT * FROM matches WHERE result_rank <= 100"
)

ARCHIVE_RECALL = f"""
WITH {_MATCHES},
flagged AS (
    SELECT *, EXISTS (SELECT 1 FROM news WHERE news.url = matches.url AND news.url <> '') AS held
    FROM matches
)
SELECT politician, month_start, count(seq) AS matches, count(seq) FILTER (held) AS "stored",
       count(seq) FILTER (NOT held AND result_rank > 100) AS missed_beyond_limit,
       count(seq) FILTER (held) / nullif(count(seq), 0) AS recall
FROM requests LEFT JOIN flagged USING (politician, month_start)
GROUP BY ALL
"""

DATE_CLEANING_AUDIT = rf"""
WITH {COLLECTED_CTE}
SELECT source,
       CASE WHEN coalesce(published_raw, '') = '' THEN 'missing'
            WHEN stated IS NULL THEN 'unreadable'
            WHEN regexp_matches(regexp_extract(published_raw, '[+-]\d\d:?\d\d$'), '[1-9]')
                THEN 'offset_lost'
            WHEN stated > fetched_at THEN 'future' ELSE 'clean' END AS outcome,
       count(*) AS articles, min(seq) AS example_seq
FROM collected GROUP BY ALL
"""

URL_REVISIONS = f"""
WITH {COLLECTED_CTE},
sightings AS (
    SELECT url, seq, fetched_at, {strip_whitespace("title")} AS title FROM collected WHERE url <> ''
),
islands AS (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY seq)
              - row_number() OVER (PARTITION BY url, title ORDER BY seq) AS island
    FROM sightings
),
versions AS (
    SELECT url, title, min(seq) AS seq, count(*) AS sightings,
           arg_min(fetched_at, seq) AS first_seen, arg_max(fetched_at, seq) AS last_seen
    FROM islands GROUP BY url, title, island
)
SELECT url, (row_number() OVER history)::INT AS version_no, title, sightings, first_seen, last_seen,
       lead(first_seen) OVER history AS replaced_at
FROM versions
WINDOW history AS (PARTITION BY url ORDER BY seq)
QUALIFY count(*) OVER (PARTITION BY url) > 1
"""

URL_VARIANTS = rf"""
WITH parts AS (
    SELECT seq, url, regexp_extract(lower({strip_whitespace("url")}),
        '^(?:[a-z]+://(?:www\.)?)?([^?#]*)\??([^#]*)', ['path', 'query']) AS part
    FROM raw_articles WHERE url <> ''
)
SELECT concat_ws('?', rtrim(part.path, '/'), nullif(array_to_string([
           p FOR p IN string_split(part.query, '&')
           IF NOT regexp_matches(p, '^(utm_[a-z]+|ref|fbclid|gclid)=')
       ], '&'), '')) AS page,
       count(DISTINCT url) AS variants, count(*) AS articles, min(seq) AS first_seq
FROM parts GROUP BY page HAVING variants > 1
"""

CHANNEL_OVERLAP = """
WITH urls AS (
    SELECT arg_min(source, seq) AS source, min(fetched_at) FILTER (channel = 'feed') AS feed,
           min(fetched_at) FILTER (channel = 'api') AS api
    FROM raw_articles WHERE url <> '' AND channel IN ('feed', 'api') GROUP BY url
)
SELECT source, count(*) - count(api) AS feed_only, count(*) - count(feed) AS api_only,
       count(feed) + count(api) - count(*) AS both_channels,
       count(*) FILTER (api < feed) AS api_first
FROM urls GROUP BY source
"""
