"""DuckDB reference SQL for the queries in `insights`."""

from pressgauge.plans.common_sql import (
    COVERED_CTE,
    NORMALIZED_HEADLINE,
    NET_TONE,
    RECENT_START,
    classify_articles,
)

_MENTIONS = f"""{COVERED_CTE},
mentions AS (
    SELECT id, source, sentiment, day, month, unnest(mentions) AS politician
    FROM ({classify_articles("covered")})
)"""

_LINKS = """
links AS (
    SELECT id, source, published_at, unnest(urls) AS url, unnest(range(len(urls))) AS pos
    FROM (SELECT *, regexp_extract_all(content, 'href="([^"]+)"', 1) AS urls FROM news)
)"""

CO_MENTIONS = f"""
WITH {_MENTIONS},
named AS (SELECT * FROM mentions JOIN politicians USING (politician)),
pairs AS (
    SELECT a.month, a.politician AS politician_a, b.politician AS politician_b,
           count(*) AS articles, count(*) FILTER (a.sentiment = 'positive') AS positive,
           count(*) FILTER (a.sentiment = 'negative') AS negative
    FROM named a JOIN named b ON a.id = b.id AND a.entity_seq < b.entity_seq GROUP BY ALL
)
SELECT *, articles / (
    SELECT count(DISTINCT id) FROM mentions
    WHERE mentions.month = pairs.month AND politician IN (politician_a, politician_b)
) AS jaccard
FROM pairs
"""

WEEKLY_SHARE_OF_VOICE = f"""
WITH {_MENTIONS},
weeks AS (
    SELECT *, unnest((SELECT list(politician) FROM politicians)) AS politician
    FROM (SELECT DISTINCT date_trunc('week', day)::DATE AS week_start FROM covered)
),
counts AS (
    SELECT week_start, weeks.politician, count(id) AS articles, count(DISTINCT source) AS sources
    FROM weeks LEFT JOIN mentions
        ON weeks.politician = mentions.politician AND week_start = date_trunc('week', day)
    GROUP BY ALL
),
shares AS (
    SELECT *, articles / nullif(sum(articles) OVER (PARTITION BY week_start), 0) AS share
    FROM counts
)
SELECT shares.*, earlier.share AS previous_share
FROM shares LEFT JOIN shares earlier
    ON earlier.politician = shares.politician AND earlier.week_start = shares.week_start - 7
"""

SOURCE_TONE_BIAS = f"""
WITH {COVERED_CTE},
outlets AS (
    SELECT source, politician, count(*) AS articles, {NET_TONE} AS net
    FROM covered JOIN politicians USING (politician) WHERE sentiment IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT *, nullif(sum(articles) OVER press - articles, 0) AS rest,
           sum(net) OVER press - net AS rest_net
    FROM outlets WINDOW press AS (PARTITION BY politician)
)
SELECT source, politician, articles, net / articles AS tone, rest_net / rest AS others_tone,
       ['harsher', 'same', 'kinder'][sign(net * rest - rest_net * articles) + 2] AS lean
FROM compared WHERE articles >= 5
"""

REGIONAL_COVERAGE = f"""
WITH {COVERED_CTE},
cells AS (
    SELECT coalesce(region, 'unknown') AS region, politician, count(*) AS articles,
           count(DISTINCT source) AS sources, ({NET_TONE}) / nullif(count(sentiment), 0) AS tone
    FROM covered LEFT JOIN feed_catalog USING (source) GROUP BY ALL
)
SELECT region, politician, articles, sources,
       articles / sum(articles) OVER (PARTITION BY region) AS share, tone
FROM cells
"""

COVERAGE_CUBE = f"""
WITH {COVERED_CTE}
SELECT grouping(c.month, c.source, c.politician)::INT AS grain, coalesce(c.month, 'all') AS month,
       coalesce(c.source, 'all') AS source, coalesce(c.politician, 'all') AS politician,
       count(*) AS articles, count(*) FILTER (sentiment = 'positive') AS positive,
       count(*) FILTER (sentiment = 'neutral') AS neutral,
       count(*) FILTER (sentiment = 'negative') AS negative, count(*) - count(sentiment) AS unscored
FROM covered c GROUP BY CUBE (c.month, c.source, c.politician) HAVING count(*) > 0
"""

COVERAGE_SPIKES = f"""
WITH {COVERED_CTE},
outlets AS (
    SELECT day, politician, source, count(*) AS n
    FROM covered JOIN politicians USING (politician) GROUP BY ALL
),
days AS (
    SELECT day, politician, sum(n)::BIGINT AS articles,
           first(source ORDER BY n DESC, source) AS top_source
    FROM outlets GROUP BY ALL
)
SELECT d.day, d.politician, d.articles, coalesce(sum(e.articles), 0) / 14 AS baseline, d.top_source
FROM days d LEFT JOIN days e
    ON e.politician = d.politician AND e.day BETWEEN d.day - 14 AND d.day - 1
WHERE d.day >= DATE '2024-09-15' AND d.articles >= 3
GROUP BY ALL HAVING 7 * d.articles >= coalesce(sum(e.articles), 0)
"""

RISING_HEADLINE_TERMS = rf"""
WITH {COVERED_CTE},
tracked AS (
    SELECT *, published_at >= {RECENT_START} AS is_recent FROM covered JOIN politicians USING (politician)
),
totals AS (
    SELECT politician, count(*) FILTER (is_recent) AS r, count(*) FILTER (NOT is_recent) AS e
    FROM tracked GROUP BY ALL
),
terms AS (
    SELECT politician, term, count(DISTINCT id) FILTER (is_recent) AS recent,
           count(DISTINCT id) FILTER (NOT is_recent) AS earlier
    FROM (SELECT *, unnest(regexp_extract_all(lower(title), '\pL{{4,}}')) AS term FROM tracked)
    GROUP BY ALL
)
SELECT politician, term,
       row_number() OVER (
           PARTITION BY politician ORDER BY (recent + 1) / (earlier + 1) DESC, recent DESC, term
       )::INT AS term_rank,
       recent, earlier, ((recent + 1) / (r + 1)) / ((earlier + 1) / (e + 1)) AS lift
FROM terms JOIN totals USING (politician) WHERE recent >= 2 QUALIFY term_rank <= 20
"""

SYNDICATED_HEADLINES = f"""
WITH {COVERED_CTE}
SELECT {NORMALIZED_HEADLINE} AS headline, count(*) AS articles, count(DISTINCT source) AS sources,
       first(source ORDER BY published_at, id) AS first_source,
       min(published_at) AS first_published,
       date_sub('second', min(published_at), max(published_at)) AS spread_seconds
FROM covered WHERE source <> '' AND headline IS NOT NULL GROUP BY headline HAVING sources >= 2
"""

CITATION_ORIGINS = f"""
WITH RECURSIVE {_LINKS},
parents AS (
    SELECT links.id, first(news.id ORDER BY pos, news.id) AS parent_id
    FROM links JOIN news ON news.url = links.url AND news.published_at < links.published_at
    GROUP BY links.id
),
chains AS (
    SELECT id, NULL::BIGINT AS parent_id, id AS origin_id, source AS origin_source, 0 AS hops
    FROM news ANTI JOIN parents USING (id)
    UNION ALL
    SELECT parents.id, parents.parent_id, origin_id, origin_source, hops + 1
    FROM chains JOIN parents ON parents.parent_id = chains.id
)
SELECT * FROM chains
"""

SOURCE_INFLUENCE_RANK = f"""
WITH RECURSIVE {_LINKS},
outlets AS (SELECT source, count(*) OVER () AS n FROM news WHERE source <> '' GROUP BY source),
edges AS (
    SELECT links.source AS origin, news.source AS target,
           count(DISTINCT (links.id, news.id)) AS weight
    FROM links JOIN news USING (url)
    WHERE links.source NOT IN ('', news.source) AND news.source <> '' GROUP BY ALL
),
shares AS (SELECT *, weight / sum(weight) OVER (PARTITION BY origin) AS share FROM edges),
ranks AS (
    SELECT 0 AS step, source, n, 1 / n AS influence FROM outlets
    UNION ALL
    SELECT step + 1, source, n, 0.15 / n + 0.85 * (coalesce(received, 0) + (
        SELECT coalesce(sum(influence), 0) FROM ranks ANTI JOIN edges ON origin = source
    ) / n)
    FROM ranks LEFT JOIN (
        SELECT target, sum(influence * share) AS received
        FROM ranks JOIN shares ON origin = source GROUP BY target
    ) ON target = source
    WHERE step < 20
)
SELECT source, coalesce(sum(weight), 0)::BIGINT AS citations, influence
FROM ranks LEFT JOIN edges ON target = source WHERE step = 20 GROUP BY ALL
"""
