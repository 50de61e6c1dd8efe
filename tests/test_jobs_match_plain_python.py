"""Test feed jobs and end-to-end runs against a row-by-row Python reference implementation."""

import pytest

from pressgauge.plans import (
    collecting,
    live,
    reporting,
    reporting_sql,
    scoring_sql,
    storing,
)
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    to_records,
    rows,
    run_sql,
    read_table_records,
    with_ranked_ids,
)
from tests.plain import ReferenceMonitor, entries, parse_feed_time
from tests.samples import CONFIG_TABLES, PERIOD_END, PERIOD_START, write_tables


@pytest.fixture
def monitor(data_dir):
    return ReferenceMonitor(data_dir)


def write_tables_with_news(data_dir, output_dir, news):
    config_tables = {name: read_table_records(data_dir, name) for name in CONFIG_TABLES}
    return write_tables(output_dir, news=news, **config_tables)


def add_sentiment_scores(data_dir, output_dir, news):
    labels = to_records(
        run_sql(
            scoring_sql.SENTIMENT_BACKFILL,
            write_tables_with_news(data_dir, output_dir, news),
        )
    )
    sentiment_by_id = {row["id"]: row["sentiment"] for row in labels}
    return [row | {"sentiment": sentiment_by_id[row["id"]]} for row in news]


def assert_inserted_rows_match(result_df, monitor):
    inserted = with_ranked_ids(result_df, above=monitor.last_id)
    assert_same_rows(inserted, monitor.inserted_rows(result_df.columns))


def test_feed_entries(spark, data_dir, monitor):
    expected = [
        (payload["payload_seq"], pos, payload["feed_url"], *entry.values())
        for payload in monitor.payloads
        for pos, entry in enumerate(entries(payload["body"]))
    ]
    assert_same_rows(rows(collecting.feed_entries_scan(spark, data_dir)), expected)


def test_feed_health(spark, data_dir, monitor):
    expected = []
    for url in {row["feed_url"] for row in monitor.catalog + monitor.payloads}:
        source = next(
            (row["source"] for row in monitor.catalog if row["feed_url"] == url), None
        )
        polls = [payload for payload in monitor.payloads if payload["feed_url"] == url]
        success_times = [poll["fetched_at"] for poll in polls if entries(poll["body"])]
        entry_times = [
            parse_feed_time(entry["published"])
            for poll in polls
            for entry in entries(poll["body"])
        ]
        counts = (
            len(polls),
            len(polls) - len(success_times),
            len(entry_times),
            entry_times.count(None),
        )
        latest_times = (
            max(success_times, default=None),
            max(filter(None, entry_times), default=None),
        )
        expected.append((url, source, *counts, *latest_times))
    assert_same_rows(rows(collecting.feed_health(spark, data_dir)), expected)


def test_feed_ingest(spark, data_dir, monitor):
    assert_inserted_rows_match(
        storing.feed_ingest(spark, data_dir), monitor.save(monitor.feed_articles())
    )


def test_daily_ingest_stream(spark, data_dir, monitor):
    monitor.save([*monitor.feed_articles(), *monitor.api_articles()])
    assert_inserted_rows_match(live.daily_ingest_stream(spark, data_dir), monitor)


def test_first_run_from_api(spark, data_dir, tmp_path):
    monitor = ReferenceMonitor(data_dir, with_news=False)
    monitor.save(monitor.api_articles())
    monitor.inserted = [
        row | {"exported": PERIOD_START <= row["published_at"] <= PERIOD_END}
        for row in add_sentiment_scores(data_dir, tmp_path, monitor.inserted)
    ]
    assert_inserted_rows_match(reporting.first_run_from_api(spark, data_dir), monitor)


def test_news_monitor_run(spark, data_dir, monitor, tmp_path):
    monitor.save(monitor.api_articles()).save(monitor.feed_articles())
    news = add_sentiment_scores(data_dir, tmp_path / "ingested", monitor.whole_store())
    scored_dir = write_tables_with_news(data_dir, tmp_path / "scored", news)
    report_df = reporting.news_monitor_run(spark, data_dir)
    assert_matches_sql(report_df, reporting_sql.COVERAGE_REPORT_RUN, scored_dir)
