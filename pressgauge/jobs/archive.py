"""Backfill articles missed due to failed searches or the row limit from the provider's archive."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressgauge.execution import stage, staging
from pressgauge.functions.mentions import category_rank
from pressgauge.functions.text import null_to_empty
from pressgauge.functions.times import utc_month_start, truncate_to_seconds
from pressgauge.jobs.ingest import SaveResult, save_articles
from pressgauge.operators.backfill import (
    REQUEST_KEYS,
    find_archive_matches,
    build_request_plan,
)
from pressgauge.operators.tally import count_rows_by_key
from pressgauge.period import Period
from pressgauge.roster import Roster
from pressgauge.sources.news_store import NewsStore
from pressgauge.sources.schemas import ARCHIVE
from pressgauge.sources.tables import Tables
from pressgauge.sources.versions import replace_table

log = logging.getLogger(__name__)

# Subdirectory of the store that holds the latest archive match report.
ARCHIVE_REPORT = "archive_matches"
# Sort by category, then in the order the searches would return results: by name, month and rank.
_INSERTION_ORDER = ("category_rank", "pos", "month_start", "age", "seq")


@staging()
def fill_gaps(tables: Tables, store_path: str, period: Period) -> SaveResult:
    """Save every `provider_archive` article that matches a search over the period's months.

    Each article is labeled with the searched name, and the store is created if it does not exist.
    The `matches` and `inserted` counts per politician and month are logged and published as the
    `ARCHIVE_REPORT` table in the store's directory. Reruns do not insert duplicates.
    """
    roster = tables.roster()
    store = NewsStore.open_or_create(tables.spark, store_path)
    matches_df = stage(
        find_archive_matches(tables.texts("provider_archive"), roster, period)
    )
    articles_df = _matches_to_articles(matches_df, roster)
    save_result = save_articles(
        store, articles_df, roster, once=True, order=_INSERTION_ORDER
    )

    counts_df = count_rows_by_key(
        REQUEST_KEYS,
        planned=build_request_plan(tables.read("politicians"), period),
        matches=matches_df.select(*REQUEST_KEYS, "seq").distinct(),
        inserted=save_result.rows.withColumn(
            "month_start", utc_month_start("published_at")
        ),
    )
    report_df = replace_table(
        counts_df.drop("planned"), f"{store_path}/{ARCHIVE_REPORT}"
    )
    for row in report_df.sortWithinPartitions(*REQUEST_KEYS).toLocalIterator():
        log.info("%s %.7s: %d matches, %d inserted", *row)
    return save_result


def _matches_to_articles(matches_df: DataFrame, roster: Roster) -> DataFrame:
    """Convert archive matches to the article schema.

    An archive row can match several names, so `pos` is the matched name's position in the roster.
    """
    return matches_df.withColumns(
        {
            "channel": F.lit(ARCHIVE),
            "run_seq": F.lit(None).cast("bigint"),
            "pos": category_rank(F.col("politician"), roster),
            "age": -F.unix_micros("published_at"),
            "published_at": truncate_to_seconds("published_at"),
            "source": null_to_empty("source"),
            "title": null_to_empty("title"),
            "content": null_to_empty("description"),
        }
    ).drop("description")
