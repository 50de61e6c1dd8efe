"""Pieces shared by the DuckDB statements of the queries, for the default period.

The statements are written for clarity, not for scale, and share no code with the queries.
"""

SPACE = r"[\s\x0B\x{85}\pZ]"
PERIOD_START = "TIMESTAMP '2024-09-01 00:00:00'"
RECENT_START = "TIMESTAMP '2024-12-16 12:00:00'"
PERIOD_END = "TIMESTAMP '2025-01-15 12:00:00'"
ARTICLE_TEXT = "coalesce(title, '') || ' ' || coalesce(content, '')"
NET_TONE = "count(*) FILTER (sentiment = 'positive') - count(*) FILTER (sentiment = 'negative')"


def to_utc(column: str) -> str:
    """A timestamp column as UTC clock time."""
    return f"make_timestamp(epoch_us({column}))"


def strip_whitespace(text: str) -> str:
    """A text without leading and trailing white space."""
    return f"regexp_replace({text}, '^{SPACE}+|{SPACE}+$', '', 'g')"


def has_words(text: str, pattern: str) -> str:
    """Whether a pattern occurs in the lower-cased text as whole words."""
    # DuckDB compiles such a pattern for every row. A class of just the separators that the text
    # holds compiles far faster than one of all that Unicode has.
    separators = (
        rf"regexp_escape(regexp_replace(lower({text}), '[\pL\pN_ ]+', '', 'g'))"
    )
    edge = f"'[ ' || {separators} || ']'"
    unicode_pattern = rf"replace({pattern}, '\s', '{SPACE}')"
    whole = f"'(^|' || {edge} || ')(?:' || {unicode_pattern} || ')($|' || {edge} || ')'"
    return f"regexp_matches(lower({text}), {whole})"


def parse_published_time(raw: str) -> str:
    """The time that a collected article states, or null if it is unreadable."""
    cut = f"split_part(split_part(rtrim({raw}, 'Z'), '+', 1), '.', 1)"
    shape = r"\d{4}-\d\d?-\d\d?[Tt]([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d"
    return (
        f"CASE WHEN regexp_full_match({cut}, '{shape}') AND {raw} NOT LIKE '0000%' "
        f"THEN try_strptime(upper({cut}), '%Y-%m-%dT%H:%M:%S') END"
    )


def classify_articles(articles: str) -> str:
    """The rows of a table with `mentions`, `category` and `category_rank`; null for nobody."""
    return f"""
    SELECT a.*, m.mentions,
           CASE WHEN len(m.mentions) > 1 THEN 'Mixed' ELSE m.mentions[1] END AS category,
           CASE WHEN len(m.mentions) > 1 THEN 9223372036854775807 ELSE m.place END AS category_rank
    FROM {articles} a
    LEFT JOIN (
        SELECT text, list(politician ORDER BY entity_seq) AS mentions, min(entity_seq) AS place
        FROM (SELECT DISTINCT {ARTICLE_TEXT} AS text FROM {articles})
        JOIN politicians ON {has_words("text", "name_pattern")}
        GROUP BY text
    ) m ON m.text = {ARTICLE_TEXT}"""


NORMALIZED_HEADLINE = (
    f"nullif(trim(regexp_replace(lower(title), '{SPACE}+', ' ', 'g')), '')"
)

STORED_CTE = (
    f"stored AS (SELECT * REPLACE ({to_utc('published_at')} AS published_at) FROM news)"
)

COVERED_CTE = f"""{STORED_CTE},
covered AS (
    SELECT *, published_at::DATE AS day, strftime(published_at, '%Y-%m') AS month
    FROM stored WHERE published_at BETWEEN {PERIOD_START} AND {PERIOD_END}
)"""

COLLECTED_CTE = f"""
collected AS (
    SELECT * REPLACE ({to_utc("fetched_at")} AS fetched_at), {parse_published_time("published_raw")} AS stated,
           coalesce(stated, date_trunc('second', {to_utc("fetched_at")})) AS published_at
    FROM raw_articles
)"""
