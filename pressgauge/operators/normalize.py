"""Normalize feed entries and search results to a common article schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressgauge.execution import broadcast_if_small, stage
from pressgauge.functions.markup import Allowlist, sanitize_link, sanitize_html
from pressgauge.functions.text import null_to_empty, empty_to_null, strip
from pressgauge.functions.times import (
    feed_time,
    format_iso_timestamp,
    parse_publish_time,
)
from pressgauge.operators.ordering import with_row_numbers
from pressgauge.sources.feeds import parse_feeds
from pressgauge.sources.schemas import API, FEED
from pressgauge.sources.search_api import parse_responses

# Sort key for arrival order. Within a run, feeds (`turn` 0, in catalog order) precede searches
# (`turn` 1). `seq` identifies the landed payload or row, and `pos` is the position in a payload.
ARRIVAL_ORDER = ("run_seq", "turn", "feed_seq", "seq", "pos")
ARTICLE_COLUMNS = (
    *ARRIVAL_ORDER,
    "channel",
    "source",
    "title",
    "url",
    "published_raw",
    "published_at",
    "content",
    "politician",
)


def join_feed_catalog(feed_rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Add `feed_seq` and `source` from each matching catalog row, dropping uncatalogued feeds."""
    feed_lookup = broadcast_if_small(catalog.select("feed_url", "feed_seq", "source"))
    return feed_rows.join(feed_lookup, "feed_url")


def filter_dated_entries(entries: DataFrame) -> DataFrame:
    """Add `published_at`, dropping the entries whose `published` is not a valid date."""
    # Using a generator parses the date once; a filter on the new column would parse it again.
    valid_dates = F.array_compact(F.array(feed_time("published")))
    return entries.withColumn("published_at", F.explode(valid_dates))


def sanitize_entries(
    entries: DataFrame, columns: Sequence[str], allowlist: Allowlist
) -> DataFrame:
    """Sanitize the HTML in the given columns and resolve `link` to a safe, absolute URL.

    An unsafe link becomes null. Relative links in the HTML are resolved against the entry's own
    link, or against the feed URL if the entry has no link with a host.
    """
    link = sanitize_link(F.col("feed_url"), empty_to_null(strip("link")), allowlist)
    with_link = entries.withColumn("link", link)
    base_url = F.when(F.col("link").contains("://"), F.col("link")).otherwise(
        F.col("feed_url")
    )
    return with_link.withColumns(
        {c: sanitize_html(F.col(c), base_url, allowlist) for c in columns}
    )


def explode_entry_texts(entries: DataFrame) -> DataFrame:
    """Explode a `feed_entries` table into one row per summary and per content version.

    Adds `part` ('summary' or 'content'), `version_no` (1-based within the part) and `html`.
    """
    versions = F.coalesce(F.col("content.value"), F.array().cast("array<string>"))
    texts = F.posexplode(F.concat(F.array("summary"), versions)).alias("_place", "html")
    return entries.select("*", texts).withColumns(
        {
            "part": F.when(F.col("_place") == 0, "summary").otherwise("content"),
            "version_no": F.greatest("_place", F.lit(1)),
        }
    )


def articles_from_entries(entries: DataFrame, catalog: DataFrame) -> DataFrame:
    """Convert a `feed_entries` table to articles, using each entry's first content version."""
    flattened = entries.withColumns(
        {"content": F.get("content", 0)["value"], "pos": F.lit(None).cast("int")}
    )
    return _to_feed_articles(join_feed_catalog(flattened, catalog))


def articles_from_feeds(
    payloads: DataFrame, catalog: DataFrame, allowlist: Allowlist | None = None
) -> DataFrame:
    """Parse landed feed payloads into articles. Uncatalogued feeds are dropped before parsing.

    Markup is left unchanged unless an `allowlist` is given for `sanitize_entries` to apply.
    """
    entries = parse_feeds(join_feed_catalog(payloads, catalog))
    if allowlist:
        entries = sanitize_entries(entries, ["summary", "content"], allowlist)
    return _to_feed_articles(
        entries.withColumnsRenamed({"payload_seq": "seq", "entry_pos": "pos"})
    )


def articles_from_responses(responses: DataFrame) -> DataFrame:
    """Parse landed search responses into articles, untrimmed and labelled by the searched name."""
    items = parse_responses(responses).withColumnsRenamed(
        {"payload_seq": "seq", "item_pos": "pos", "published_at": "published_raw"}
    )
    return items.withColumns(
        {
            "turn": F.lit(1),
            "feed_seq": F.lit(0).cast("bigint"),
            "channel": F.lit(API),
            "source": null_to_empty("source"),
            "title": null_to_empty("title"),
            "published_at": parse_publish_time(),
            "content": null_to_empty("description"),
        }
    ).select(*ARTICLE_COLUMNS)


def articles_from_collected(raw_articles: DataFrame) -> DataFrame:
    """Convert a `raw_articles` table to articles, for which `seq` alone defines a run's order."""
    return raw_articles.withColumns(
        {
            "turn": F.lit(0),
            "feed_seq": F.lit(0).cast("bigint"),
            "pos": F.lit(None).cast("int"),
            "published_at": parse_publish_time(),
        }
    ).select(*ARTICLE_COLUMNS)


def union_in_arrival_order(
    feed_articles: DataFrame, api_articles: DataFrame
) -> DataFrame:
    """Union both channels into one batch, keeping duplicates, and add a 1-based `arrival_no`."""
    batch = feed_articles.unionByName(api_articles).drop("published_at")
    # Stage first: the sort samples its input, which would otherwise parse every payload twice.
    return with_row_numbers(stage(batch), ARRIVAL_ORDER, "arrival_no")


def _to_feed_articles(entries: DataFrame) -> DataFrame:
    articles = filter_dated_entries(entries).withColumns(
        {
            "turn": F.lit(0),
            "channel": F.lit(FEED),
            "title": strip(null_to_empty("title")),
            "url": strip(null_to_empty("link")),
            "published_raw": format_iso_timestamp("published_at"),
            "content": strip(
                F.coalesce(empty_to_null("content"), "summary", F.lit(""))
            ),
            "politician": F.lit(None).cast("string"),
        }
    )
    return articles.select(*ARTICLE_COLUMNS)
