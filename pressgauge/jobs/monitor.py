"""Run the end-to-end monitoring pipeline: ingestion, sentiment scoring and reporting."""

from __future__ import annotations

import logging
from collections.abc import Collection
from functools import partial

from pressgauge.jobs.ingest import ingest_feeds, ingest_responses
from pressgauge.jobs.labels import backfill_sentiment
from pressgauge.jobs.reporting import publish_reports
from pressgauge.operators.sentiment import Scorer, score
from pressgauge.period import Period
from pressgauge.sources.news_store import NewsStore
from pressgauge.sources.tables import Tables

log = logging.getLogger(__name__)

STEPS = ("api", "feeds", "sentiment", "reports")


def run_monitor(
    tables: Tables,
    store_path: str,
    output_path: str,
    period: Period,
    skip: Collection[str] = (),
    sanitize: bool = False,
    scorer: Scorer = score,
    downloads: str | None = None,
) -> dict[str, Exception]:
    """Run `STEPS` in order, except those in `skip`, and return the exception of each failed step.

    The store is created if it does not exist. Each step updates it atomically, so after a failure
    the remaining steps still run on the existing data, and failed steps are listed in the
    `failed_steps` output table. See `ingest_feeds` for `sanitize` and `downloads`.
    """
    if unknown_steps := set(skip) - set(STEPS):
        raise ValueError(f"no such steps: {sorted(unknown_steps)}")
    NewsStore.open_or_create(tables.spark, store_path)
    failures: dict[str, Exception] = {}
    actions = (
        partial(ingest_responses, tables, store_path, downloads),
        partial(ingest_feeds, tables, store_path, sanitize, downloads),
        partial(backfill_sentiment, tables, store_path, scorer),
        partial(publish_reports, tables, store_path, output_path, period, failures),
    )
    for step, action in zip(STEPS, actions):
        if step in skip:
            continue
        try:
            action()
        except Exception as error:
            log.exception("the %s step failed; going on with the next", step)
            failures[step] = error
    return failures
