"""Monthly backfill from the search API: request planning, response counts and gap detection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressgauge.execution import stage
from pressgauge.functions.mentions import find_keyword_matches
from pressgauge.functions.text import article_text
from pressgauge.functions.times import utc_month_start
from pressgauge.operators.dedup import find_stored_urls, exclude_stored_urls
from pressgauge.operators.tally import count_rows_by_key
from pressgauge.period import Period
from pressgauge.roster import Roster
from pressgauge.sources.search_api import item_count

# Parameters shared by all search requests.
LANGUAGES = ("en", "ru")
SORT_ORDER = "published_desc"
ROW_LIMIT = 100

REQUEST_KEYS = ["politician", "month_start"]


def build_request_plan(politicians: DataFrame, period: Period) -> DataFrame:
    """Build one search request per politician and calendar month, numbered in send order."""
    months = period.months()
    # The unpartitioned window is safe because it only covers the small politicians table.
    politician_index = F.row_number().over(Window.orderBy("entity_seq")) - 1
    requests = politicians.withColumn("_place", politician_index).select(
        "*", F.posexplode(_month_array(period)).alias("_month", "month_start")
    )
    month_end = F.last_day("month_start")
    return requests.select(
        *REQUEST_KEYS,
        month_end.alias("month_end"),
        (F.col("_place") * len(months) + F.col("_month") + 1).alias("request_no"),
        "keywords",
        F.concat_ws(",", "month_start", month_end).alias("date_range"),
        F.lit(",".join(LANGUAGES)).alias("languages"),
        F.lit(SORT_ORDER).alias("sort_order"),
        F.lit(ROW_LIMIT).alias("row_limit"),
    )


def response_counts(responses: DataFrame) -> DataFrame:
    """Count `responses`, `failed` responses and `articles` per searched politician and month."""
    num_items = F.array_size("items") if "items" in responses.columns else item_count()
    outcomes = responses.select(
        "payload_seq", *REQUEST_KEYS, num_items.alias("items")
    ).distinct()
    return outcomes.groupBy(*REQUEST_KEYS).agg(
        F.count("*").alias("responses"),
        F.count_if(F.col("items").isNull()).alias("failed"),
        F.coalesce(F.sum("items"), F.lit(0)).alias("articles"),
    )


def backfill_counts(responses: DataFrame, plan: DataFrame) -> DataFrame:
    """Return `response_counts` for the planned requests only, with zeros for unanswered ones."""
    return (
        plan.select(REQUEST_KEYS)
        .join(response_counts(responses), REQUEST_KEYS, "left")
        .fillna(0)
    )


def find_backfill_gaps(
    responses: DataFrame, roster: Roster, period: Period
) -> DataFrame:
    """Find each run's requests that must be retried (`missing`, `failed`) or split (`full`).

    A run is expected to send one request per politician and month, up to the month in which it
    started. If a request was sent more than once, the latest response is used.
    """
    by_request = responses.withColumn("items", item_count()).groupBy(
        "run_seq", *REQUEST_KEYS
    )
    latest_responses = by_request.agg(
        F.max("payload_seq").alias("payload_seq"),
        F.max_by("items", "payload_seq").alias("items"),
    )

    first_month = F.lit(period.start.date().replace(day=1))
    runs = responses.groupBy("run_seq").agg(
        utc_month_start(F.min("fetched_at")).alias("began")
    )
    months = F.sequence(first_month, "began", F.expr("interval 1 month"))
    expected_requests = (
        runs.filter(F.col("began") >= first_month)
        .withColumn("month_start", F.explode(months))
        .withColumn("politician", F.explode(roster.name_array()))
    )

    reason = (
        F.when(F.col("payload_seq").isNull(), "missing")
        .when(F.col("items").isNull(), "failed")
        .when(F.col("items") >= ROW_LIMIT, "full")
    )
    return (
        expected_requests.join(latest_responses, ["run_seq", *REQUEST_KEYS], "left")
        .select("run_seq", *REQUEST_KEYS, reason.alias("reason"), "payload_seq")
        .filter(F.col("reason").isNotNull())
    )


def find_archive_matches(
    archive: DataFrame,
    roster: Roster,
    period: Period,
    languages: Sequence[str] = LANGUAGES,
) -> DataFrame:
    """Return one row per archived article and search request that it matches."""
    searchable = archive.filter(
        F.col("lang").isin(*languages) & period.whole_months().contains()
    )
    with_text = searchable.withColumn(
        "_text", F.lower(article_text("title", "description"))
    )
    return with_text.select(
        F.explode(find_keyword_matches(F.col("_text"), roster)).alias("politician"),
        utc_month_start("published_at").alias("month_start"),
        "seq",
        "source",
        "title",
        "url",
        "published_at",
        "description",
    )


def rank_search_results(matches: DataFrame, limit: int = ROW_LIMIT) -> DataFrame:
    """Return the latest `limit` rows of `find_archive_matches` per request, with `result_rank`.

    Each task applies the limit before the shuffle, so no task receives a whole month. Duplicate
    archive rows share a rank, so they can be deduplicated afterwards.
    """
    return _newest(matches.drop("description"), limit).distinct()


def archive_recall(
    matches: DataFrame, news: DataFrame, plan: DataFrame, limit: int = ROW_LIMIT
) -> DataFrame:
    """Per planned request, count the archive matches stored and those missed beyond the limit."""
    unique_matches = stage(
        matches.select(*REQUEST_KEYS, "seq", "url", "published_at").distinct()
    )
    stored_urls = find_stored_urls(unique_matches, news.filter(F.col("url") != ""))
    counts = count_rows_by_key(
        REQUEST_KEYS,
        planned=plan,
        matches=unique_matches,
        missed=exclude_stored_urls(unique_matches, stored_urls),
        missed_in_reach=exclude_stored_urls(
            _newest(unique_matches, limit), stored_urls
        ),
    )
    stored_count = F.col("matches") - F.col("missed")
    return counts.filter(F.col("planned") > 0).select(
        *REQUEST_KEYS,
        "matches",
        stored_count.alias("stored"),
        (F.col("missed") - F.col("missed_in_reach")).alias("missed_beyond_limit"),
        F.try_divide(stored_count, F.col("matches")).alias("recall"),
    )


def _month_array(period: Period) -> Column:
    return F.lit(period.months()).cast("array<date>")


def _newest(matches: DataFrame, limit: int) -> DataFrame:
    newest_first = Window.partitionBy(*REQUEST_KEYS).orderBy(
        F.desc("published_at"), "seq"
    )
    ranked = matches.withColumn("result_rank", F.dense_rank().over(newest_first))
    return ranked.filter(F.col("result_rank") <= limit)
