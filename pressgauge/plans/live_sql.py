"""DuckDB SQL equivalents of the final results of the streaming queries in `live`."""

from pressgauge.plans.common_sql import (
    COLLECTED_CTE,
    COVERED_CTE,
    classify_articles,
    to_utc,
)
from pressgauge.plans.scoring_sql import scores

STREAM_NEW_URLS = f"""
WITH {COLLECTED_CTE}
SELECT seq, fetched_at, channel, source, title, url FROM collected ANTI JOIN news USING (url)
QUALIFY url IS NULL OR seq = min(seq) OVER (PARTITION BY url)
"""

STREAM_SENTIMENT_LABELS = f"""
WITH {COLLECTED_CTE},
named AS (SELECT * FROM ({classify_articles("collected")}) WHERE category IS NOT NULL),
{scores("named", "seq")}
SELECT seq, coalesce(politician, category) AS politician, published_at, compound, sentiment
FROM named JOIN scores ON id = seq
"""

STREAM_CHANNEL_MATCH = f"""
WITH {COLLECTED_CTE}
SELECT f.seq AS feed_row_seq, a.seq AS api_row_seq, url,
       date_sub('second', f.fetched_at, a.fetched_at) AS lag_seconds,
       f.title = a.title AS same_title
FROM collected f JOIN collected a USING (url)
WHERE f.channel = 'feed' AND a.channel = 'api' AND url <> ''
  AND a.fetched_at BETWEEN f.fetched_at - INTERVAL 48 HOUR AND f.fetched_at + INTERVAL 48 HOUR
"""

STREAM_DAILY_MENTIONS = f"""
WITH {COVERED_CTE}
SELECT day, politician, count(*) AS articles, count(*) FILTER (sentiment = 'positive') AS positive,
       count(*) FILTER (sentiment = 'negative') AS negative
FROM covered GROUP BY ALL
"""

STREAM_SLIDING_TONE = f"""
WITH {COVERED_CTE},
placed AS (
    SELECT politician, sentiment,
           time_bucket(INTERVAL 6 HOUR, published_at) - to_hours(unnest([0, 6, 12, 18]))
               AS window_start
    FROM covered JOIN politicians USING (politician) WHERE sentiment IS NOT NULL
)
SELECT window_start, politician, count(*) AS articles,
       count(*) FILTER (sentiment = 'negative') AS negative,
       articles >= 5 AND 2 * negative > articles AS alert
FROM placed GROUP BY window_start, politician
"""

STREAM_COVERAGE_BURSTS = f"""
WITH {COVERED_CTE},
marked AS (
    SELECT *, published_at - INTERVAL 6 HOUR
              > lag(published_at) OVER (PARTITION BY source, politician ORDER BY published_at)
              AS after_gap
    FROM covered
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap)
              OVER (PARTITION BY source, politician ORDER BY published_at) AS burst
    FROM marked
)
SELECT source, politician, min(published_at) AS burst_start, max(published_at) AS burst_end,
       count(*) AS articles
FROM numbered GROUP BY source, politician, burst
"""

STREAM_FEED_OUTAGES = f"""
WITH polls AS (
    SELECT DISTINCT feed_url, payload_seq, {to_utc("fetched_at")} AS fetched_at,
           coalesce(body LIKE '%</item>%' OR body LIKE '%</entry>%', false) AS good
    FROM feed_payloads
),
numbered AS (
    SELECT *, count(*) FILTER (good) OVER history AS good_so_far,
           lead(fetched_at) OVER history AS next_poll
    FROM polls WINDOW history AS (PARTITION BY feed_url ORDER BY payload_seq)
)
SELECT feed_url, min(payload_seq) AS first_payload_seq,
       first(fetched_at ORDER BY payload_seq) AS started_at, count(*) AS failed_polls,
       last(next_poll ORDER BY payload_seq) AS recovered_at
FROM numbered WHERE NOT good GROUP BY feed_url, good_so_far HAVING count(*) >= 2
"""
