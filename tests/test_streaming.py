"""Check that streaming results are unaffected by batch boundaries, restarts and replays."""

import json
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from pressgauge import DEFAULT_PERIOD
from pressgauge.cli import main
from pressgauge.jobs import cycles
from pressgauge.plans import live_sql
from pressgauge.sources.news_store import NewsStore
from pressgauge.sources.tables import Tables
from pressgauge.sources.versions import VersionedFolder
from pressgauge.streaming import articles, coverage, ingest, outages
from pressgauge.streaming.batches import Sink
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    rows,
    read_table_records,
    with_ranked_ids,
)
from tests.plain import ReferenceMonitor
from tests.samples import (
    ROSTER,
    make_arrow_table,
    make_df,
    item,
    land,
    make_response_body,
    make_rss,
)


class LandingZone:
    """Initially empty landing directories for streamed tables; other tables come from `data_dir`."""

    def __init__(self, spark, data_dir, base_dir):
        streamed_tables = ("news", "raw_articles", "feed_payloads", "api_responses")
        self.tables = Tables(
            spark, data_dir, {name: str(base_dir / name) for name in streamed_tables}
        )
        self.path = str(base_dir / "table")
        self.checkpoint = str(base_dir / "checkpoint")
        self.sink = Sink(self.path, self.checkpoint)

    def land(self, table_name, records):
        land(self.tables.path(table_name), table_name, records)

    def in_three_parts(self, table_name, records, run_stream):
        """Land and process three batches; the second crashes after publishing and is replayed."""
        batch_size = len(records) // 3
        self.land(table_name, records[:batch_size])
        run_stream()
        self.land(table_name, records[batch_size : 2 * batch_size])
        simulate_crash_after_publish(run_stream)
        self.land(table_name, records[2 * batch_size :])
        run_stream()


def simulate_crash_after_publish(run_stream):
    original_publish = VersionedFolder.publish

    def publish_then_raise(*args, **kwargs):
        original_publish(*args, **kwargs)
        raise OSError("the machine went down")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(VersionedFolder, "publish", publish_then_raise)
        run_stream()


@pytest.fixture
def landing(spark, awkward_dir, tmp_path):
    return LandingZone(spark, awkward_dir, tmp_path)


def read_in_arrival_order(data_dir, table_name, sort_key):
    return sorted(
        read_table_records(data_dir, table_name), key=lambda row: row[sort_key]
    )


@pytest.mark.parametrize(
    "start, read, statement",
    [
        (
            coverage.start_daily_mentions,
            coverage.read_daily_mentions,
            live_sql.STREAM_DAILY_MENTIONS,
        ),
        (
            lambda news_stream, sink: coverage.start_sliding_tone(
                news_stream, ROSTER, sink
            ),
            coverage.read_sliding_tone,
            live_sql.STREAM_SLIDING_TONE,
        ),
        (coverage.start_bursts, coverage.read_bursts, live_sql.STREAM_COVERAGE_BURSTS),
    ],
    ids=["daily mentions", "sliding tone", "bursts"],
)
def test_coverage_views_handle_out_of_order_articles(
    spark, awkward_dir, landing, start, read, statement
):
    def run_stream():
        news_stream = landing.tables.stream("news").filter(DEFAULT_PERIOD.contains())
        start(news_stream, landing.sink).awaitTermination()

    landing.in_three_parts("news", read_table_records(awkward_dir, "news"), run_stream)
    assert_matches_sql(read(spark, landing.path), statement, awkward_dir)


def test_max_partitions_caps_state_stores_and_preserves_session_config(spark, landing):
    landing.land("news", [{}])
    sink = landing.sink._replace(max_partitions=2)
    query = coverage.start_daily_mentions(landing.tables.stream("news"), sink)
    query.awaitTermination()
    assert query.lastProgress["stateOperators"][0]["numStateStoreInstances"] == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_late_article_merges_two_bursts(spark, landing):
    def process_batch(*hours):
        landing.land(
            "news", [{"published_at": datetime(2024, 9, 5, hour)} for hour in hours]
        )
        coverage.start_bursts(
            landing.tables.stream("news"), landing.sink
        ).awaitTermination()
        bursts = rows(coverage.read_bursts(spark, landing.path))
        return [(start.hour, end.hour, count) for _, _, start, end, count in bursts]

    assert process_batch(2, 14, 14, 23) == [(2, 2, 1), (14, 14, 2), (23, 23, 1)]
    assert process_batch(8, 2) == [(2, 14, 5), (23, 23, 1)]
    assert process_batch(0) == [(0, 14, 6), (23, 23, 1)]


def test_new_urls_stream_matches_reference_sql(spark, awkward_dir, landing):
    news_df = Tables(spark, awkward_dir).read("news")

    def run_stream():
        stream = landing.tables.stream("raw_articles")
        articles.start_new_urls(stream, news_df, landing.sink).awaitTermination()

    records = read_in_arrival_order(awkward_dir, "raw_articles", "seq")
    landing.in_three_parts("raw_articles", records, run_stream)
    new_urls_df = articles.read_new_urls(spark, landing.path)
    assert_matches_sql(new_urls_df, live_sql.STREAM_NEW_URLS, awkward_dir)


def test_sentiment_labels_stream_matches_reference_sql(spark, awkward_dir, landing):
    def run_stream():
        stream = landing.tables.stream("raw_articles")
        vocabulary = landing.tables.vocabulary()
        query = articles.start_sentiment_labels(
            stream, ROSTER, vocabulary, landing.sink
        )
        query.awaitTermination()

    landing.in_three_parts(
        "raw_articles", read_table_records(awkward_dir, "raw_articles"), run_stream
    )
    labelled_df = articles.read_sentiment_labels(spark, landing.path)
    assert_matches_sql(labelled_df, live_sql.STREAM_SENTIMENT_LABELS, awkward_dir)


def test_channel_join_matches_across_batches_and_evicts_old_state(
    spark, awkward_dir, landing
):
    records = read_in_arrival_order(awkward_dir, "raw_articles", "seq")
    for offset in range(0, len(records), 101):
        landing.land("raw_articles", records[offset : offset + 101])
        stream = landing.tables.stream("raw_articles")
        feed_stream, api_stream = (
            stream.filter(stream.channel == name) for name in ("feed", "api")
        )
        query = articles.start_channel_matches(feed_stream, api_stream, landing.sink)
        query.awaitTermination()
    matches_df = articles.read_channel_matches(spark, landing.path)
    assert_matches_sql(matches_df, live_sql.STREAM_CHANNEL_MATCH, awkward_dir)
    assert query.lastProgress["stateOperators"][0]["numRowsTotal"] < len(records) / 5


def test_channel_join_spreads_skewed_url_across_partitions(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = make_df(spark, "raw_articles", [{"url": "live"}] * 40)
    partition_ids = rows(
        articles.join_channels(skewed_df, skewed_df).select(F.spark_partition_id())
    )
    assert len(partition_ids) == 40 * 40 and len(set(partition_ids)) > 1


def test_long_titles_do_not_inflate_channel_join_state(spark, landing):
    title = "Orm " * 25_000
    records = [
        {"url": "a", "title": title, "channel": name} for name in ("feed", "api")
    ]
    landing.land("raw_articles", records)
    stream = landing.tables.stream("raw_articles")
    feed_stream, api_stream = (
        stream.filter(stream.channel == name) for name in ("feed", "api")
    )
    query = articles.start_channel_matches(feed_stream, api_stream, landing.sink)
    query.awaitTermination()
    assert rows(articles.read_channel_matches(spark, landing.path)) == [
        (1, 2, "a", 0, True)
    ]
    assert query.lastProgress["stateOperators"][0]["memoryUsedBytes"] < len(title)


def test_channel_join_distinguishes_edge_case_titles_and_preserves_duplicates(spark):
    titles = [
        None,
        "",
        " ",
        "Orm",
        "orm",
        "Orm ",
        "é",
        "e\u0301",
        "x" * 500,
        "x" * 500 + "y",
    ]
    records = [{"url": "a", "title": title} for title in titles]
    raw_df = make_df(spark, "raw_articles", [*records, {"url": None}, {"url": ""}])
    expected = [
        (
            feed_seq,
            api_seq,
            "a",
            0,
            None if None in (feed_title, api_title) else feed_title == api_title,
        )
        for feed_seq, feed_title in enumerate(titles, start=1)
        for api_seq, api_title in enumerate(titles, start=1)
    ]
    assert_same_rows(
        rows(articles.join_channels(raw_df, raw_df.union(raw_df))), 2 * expected
    )


def test_outages_ignore_redelivered_payloads(spark, awkward_dir, landing):
    def run_stream():
        payload_stream = landing.tables.stream("feed_payloads")
        outages.start_outages(payload_stream, landing.sink).awaitTermination()

    records = read_in_arrival_order(awkward_dir, "feed_payloads", "payload_seq")
    landing.in_three_parts("feed_payloads", records + records[10:40], run_stream)
    outages_df = outages.read_outages(spark, landing.path)
    assert_matches_sql(outages_df, live_sql.STREAM_FEED_OUTAGES, awkward_dir)


def test_outage_is_updated_incrementally_until_recovery(spark, landing):
    def poll(seq, body):
        fetched_at = datetime(2024, 9, seq)
        landing.land(
            "feed_payloads",
            [{"payload_seq": seq, "fetched_at": fetched_at, "body": body}],
        )
        payload_stream = landing.tables.stream("feed_payloads")
        outages.start_outages(payload_stream, landing.sink).awaitTermination()
        return [row[1:] for row in rows(outages.read_outages(spark, landing.path))]

    outage_start = (1, datetime(2024, 9, 1))
    assert poll(1, None) == []
    assert poll(2, make_rss()) == [(*outage_start, 2, None)]
    assert poll(2, make_rss()) == [(*outage_start, 2, None)]
    assert poll(3, "") == [(*outage_start, 3, None)]
    assert poll(4, make_rss(item())) == [(*outage_start, 3, datetime(2024, 9, 4))]


def test_cli_watch_streams_json_lines(spark, empty_dir, tmp_path, capsys):
    landing_dir = tmp_path / "news.jsonl"
    landing_dir.mkdir()
    article = {"id": 1, "politician": "Orm", "published_at": "2031-05-06T23:59:00"}
    (landing_dir / "first").write_text(json.dumps(article))
    sink_args = [
        "--output",
        str(tmp_path / "out"),
        "--checkpoint",
        str(tmp_path / "checkpoint"),
    ]
    source_args = ["--data", empty_dir, "--table", f"news={landing_dir}"]
    assert main(["watch", "daily_mentions", *source_args, *sink_args]) == 0
    assert "2031-05-06" in capsys.readouterr().out


def test_daily_ingest_is_independent_of_cycle_boundaries(spark, awkward_dir, landing):
    def land_runs(*run_seqs):
        for table_name in ("feed_payloads", "api_responses"):
            records = read_table_records(awkward_dir, table_name)
            landing.land(
                table_name, [row for row in records if row["run_seq"] in run_seqs]
            )

    def run_stream():
        ingest.ingest_landed(landing.tables, landing.path, landing.checkpoint)

    land_runs(0, 1)
    run_stream()
    land_runs(2, 3)
    simulate_crash_after_publish(run_stream)
    land_runs(4, 5, 6, 1)
    run_stream()

    reference = ReferenceMonitor(awkward_dir, with_news=False)
    reference.save([*reference.feed_articles(), *reference.api_articles()])
    stored_df = NewsStore.open(spark, landing.path).read()
    assert_same_rows(
        with_ranked_ids(stored_df, above=0), reference.inserted_rows(stored_df.columns)
    )


def read_stored_titles(spark, landing):
    stored_df = NewsStore.open(spark, landing.path).read()
    return [title for _, title in rows(stored_df.select("id", "title"))]


def test_ingest_loop_continues_after_failed_cycle(spark, landing, monkeypatch, caplog):
    landing.land(
        "api_responses",
        [{"body": make_response_body({"title": "Orm"})}, {"status": 502}],
    )
    monkeypatch.setattr(ingest, "save_articles", lambda *_, **__: 1 / 0)

    def fake_sleep(_):
        monkeypatch.undo()
        landing.land(
            "feed_payloads", [{"run_seq": 2, "body": make_rss(item("Balik", "b"))}]
        )

    monkeypatch.setattr(cycles, "time", SimpleNamespace(sleep=fake_sleep))
    ingest.run_ingest_loop(landing.tables, landing.path, landing.checkpoint, cycles=2)

    assert read_stored_titles(spark, landing) == ["Orm", "Balik"]
    assert caplog.text.count("the cycle failed") == 1
    assert "1 payloads failed" in caplog.text


def test_partial_files_are_ingested_exactly_once_after_completion(
    spark, landing, caplog
):
    def run_two_cycles():
        for _ in range(2):
            ingest.ingest_landed(landing.tables, landing.path, landing.checkpoint)
        return read_stored_titles(spark, landing)

    landing.land("api_responses", [{"body": make_response_body({"title": "Orm"})}])
    truncated_file, empty_file = (
        Path(landing.tables.path("api_responses"), name) for name in ("torn", "empty")
    )
    # Write deliberately unreadable files to simulate in-progress uploads.
    truncated_file.write_text("PAR1 and no more")
    empty_file.touch()
    assert run_two_cycles() == ["Orm"]
    assert caplog.text.count("torn cannot be read") == 2

    for seq, (path, title) in enumerate(
        [(truncated_file, "Balik"), (empty_file, "Yu Ta")], start=2
    ):
        late_record = {"payload_seq": seq, "body": make_response_body({"title": title})}
        pq.write_table(make_arrow_table("api_responses", [late_record]), path)
    assert run_two_cycles() == ["Orm", "Balik", "Yu Ta"]
