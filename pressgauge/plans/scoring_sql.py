"""DuckDB SQL equivalents of the queries in `scoring`."""

from pressgauge.plans.common_sql import (
    COVERED_CTE,
    SPACE,
    ARTICLE_TEXT,
    classify_articles,
)


def _tokens(articles: str, key: str) -> str:
    return f"""
texts AS (
    SELECT {key} AS id, {ARTICLE_TEXT} AS text,
           [token FOR token IN [
               regexp_replace(piece, '^[[:punct:]]+|[[:punct:]]+$', '', 'g')
               FOR piece IN regexp_split_to_array({ARTICLE_TEXT}, '{SPACE}+')
           ] IF length(token) > 1] AS pieces
    FROM {articles}
),
tokens AS (
    SELECT id, pos, lower(token) AS token,
           regexp_matches(token, '\\p{{Lu}}') AND NOT regexp_matches(token, '\\p{{Ll}}') AS capitals
    FROM (SELECT id, unnest(pieces) AS token, unnest(range(len(pieces))) AS pos FROM texts)
)"""


def _apply_modifier_sql(input_cte: str, distance: int, decay_factor: str) -> str:
    return f"""
    SELECT * REPLACE ((CASE kind_{distance}
        WHEN 'booster' THEN value + sign(value) * 0.293 * {decay_factor}
        WHEN 'dampener' THEN value - sign(value) * 0.293 * {decay_factor}
        WHEN 'negator' THEN value * -0.74 ELSE value END)::DECIMAL(24, 10) AS value)
    FROM {input_cte}"""


def scores(articles: str, key: str) -> str:
    """Build CTEs that score the `articles` table, ending in `scores` (id, compound, sentiment)."""
    return f"""{_tokens(articles, key)},
in_context AS (
    SELECT *, lag(kind, 1) OVER along AS kind_1, lag(kind, 2) OVER along AS kind_2,
           lag(kind, 3) OVER along AS kind_3, bool_and(capitals) OVER whole AS all_capitals,
           min(pos) FILTER (token = 'but') OVER whole AS but
    FROM tokens LEFT JOIN modifier_words USING (token)
    WINDOW whole AS (PARTITION BY id), along AS (PARTITION BY id ORDER BY pos)
),
stressed AS (
    SELECT *, valence + sign(valence) * if(capitals AND NOT all_capitals, 0.733, 0) AS value
    FROM in_context JOIN lexicon USING (token)
),
one_back AS ({_apply_modifier_sql("stressed", 1, "1")}),
two_back AS ({_apply_modifier_sql("one_back", 2, "0.95")}),
three_back AS ({_apply_modifier_sql("two_back", 3, "0.9")}),
sums AS (
    SELECT id, sum(value * CASE WHEN pos < but THEN 0.5 WHEN pos > but THEN 1.5 ELSE 1.0 END) AS s
    FROM three_back GROUP BY id
),
totals AS (
    SELECT id, len(regexp_extract_all(text, '[?]')) AS questions,
           coalesce(s + sign(s) * (
               0.292 * least(len(regexp_extract_all(text, '!')), 4)
               + CASE WHEN questions > 3 THEN 0.96 WHEN questions > 1 THEN 0.18 * questions
                      ELSE 0 END
           ), 0)::DOUBLE AS total
    FROM texts LEFT JOIN sums USING (id)
),
scores AS (
    SELECT id, round(total / sqrt(total * total + 15), 4) AS compound,
           CASE WHEN compound > 0.2 THEN 'positive' WHEN compound < -0.2 THEN 'negative'
                ELSE 'neutral' END AS sentiment
    FROM totals
)"""


SENTIMENT_SCORE = f"WITH {scores('news', 'id')} SELECT * FROM scores"

SENTIMENT_BACKFILL = f"""
WITH {scores("news", "id")}
SELECT id, coalesce(news.sentiment, scores.sentiment) AS sentiment, news.sentiment IS NULL AS filled
FROM news JOIN scores USING (id)
"""

RESCORE_IMPACT = f"""
WITH {scores("news", "id")},
moves AS (
    SELECT politician, coalesce(news.sentiment, 'unscored') AS old_sentiment,
           scores.sentiment AS new_sentiment, count(*) AS articles
    FROM news JOIN scores USING (id) GROUP BY ALL
)
SELECT *, articles / sum(articles) OVER (PARTITION BY politician, old_sentiment) AS share FROM moves
"""

_ABBREVIATION = (
    r"((?:^|[^\pL\pN])(?:\p{Lu}|Mrs?|Ms|Dr|Prof|Sen|Rep|Gov|Gen|Col|Lt|St|Jr|Sr|vs)\.)"
)

MENTION_TONE = rf"""
WITH {COVERED_CTE},
marked AS (
    SELECT id, month, title, regexp_replace(
        regexp_replace(coalesce(content, ''), '<[^<>]*>', ' ', 'g'),
        '([.!?]["''”’)]?)[\t\v\f\r\x85\pZ]', '\1' || chr(1) || ' ', 'g'
    ) AS text
    FROM covered
),
split AS (
    SELECT id, month, [title] || string_split_regex(
        regexp_replace(text, '{_ABBREVIATION}\x01', '\1', 'g'), '\n|\x01 '
    ) AS found
    FROM marked
),
passages AS (
    SELECT id || '/' || unnest(range(len(found))) AS passage, month, '' AS title,
           unnest(found) AS content
    FROM split
),
naming AS (SELECT * FROM ({classify_articles("passages")}) WHERE mentions IS NOT NULL),
{scores("naming", "passage")}
SELECT month, politician, count(*) AS sentences,
       count(*) FILTER (sentiment = 'positive') AS positive,
       count(*) FILTER (sentiment = 'negative') AS negative, avg(compound) AS mean_compound
FROM (SELECT *, unnest(mentions) AS politician FROM naming) JOIN scores ON id = passage
GROUP BY ALL
"""

WEIGHTIEST_WORDS = f"""
WITH {COVERED_CTE}, {_tokens("covered", "id")},
words AS (
    SELECT politician, token, if(valence > 0, 'positive', 'negative') AS polarity,
           count(*) AS occurrences, count(DISTINCT id) AS articles, sum(valence) AS total
    FROM tokens JOIN covered USING (id) JOIN politicians USING (politician)
    JOIN lexicon USING (token)
    WHERE valence <> 0 GROUP BY ALL
)
SELECT politician, token, polarity,
       row_number() OVER (PARTITION BY politician, polarity ORDER BY abs(total) DESC, token)::INT
           AS word_rank,
       occurrences, articles, total::DOUBLE AS weight
FROM words QUALIFY word_rank <= 10
"""
