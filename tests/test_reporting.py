"""Tests for reports on handcrafted articles, the CSV export, and end-to-end CLI runs."""

import csv
import re
from datetime import date, datetime
from pathlib import Path

import pytest

from pressgauge import DEFAULT_PERIOD, Period, Roster
from pressgauge.cli import main
from pressgauge.jobs import reporting
from pressgauge.jobs.ingest import ingest_collected
from pressgauge.jobs.labels import backfill_sentiment
from pressgauge.jobs.monitor import run_monitor
from pressgauge.operators import reports
from pressgauge.plans.trial import create_scratch_store
from pressgauge.sources.news_csv import read_news_csv
from pressgauge.sources.news_store import NewsStore
from pressgauge.sources.schemas import NEWS_COLUMNS
from pressgauge.sources.tables import Tables
from pressgauge.sources.versions import current_path
from tests.compare import rows
from tests.samples import (
    ROSTER,
    make_df,
    item,
    make_response_body,
    make_rss,
    write_tables,
)

EMPTY_PERIOD = Period(datetime(2001, 1, 1), datetime(2001, 2, 1))


def build_coverage_report(spark, articles):
    return reports.build_coverage(make_df(spark, "news", articles), DEFAULT_PERIOD)


def read_csv_files(directory):
    rows_per_file = []
    for path in sorted(Path(directory.removeprefix("file:")).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as csv_file:
            rows_per_file.append(list(csv.reader(csv_file)))
    return rows_per_file


def test_rolling_mean_counts_only_observed_days(spark):
    mentions = [(1, "Orm")] * 3 + [(2, "Mixed")] + [(5, "Orm")] * 6 + [(6, "Balik")] * 3
    news = [
        {"published_at": datetime(2024, 9, day), "politician": label}
        for day, label in mentions
    ]
    rolling_df = reports.mentions_rolling(
        build_coverage_report(spark, news), ROSTER
    ).filter("politician = 'Orm'")
    assert rows(rolling_df.select("day", "mean")) == [
        (date(2024, 9, day), mean)
        for day, mean in [(1, None), (2, None), (5, 3.0), (6, 2.0)]
    ]


def test_shares_are_rounded_half_up(spark):
    news = [
        {"sentiment": label} for label in ["positive"] + ["negative"] * 15 + [None] * 4
    ]
    assert rows(
        reports.sentiment_share(build_coverage_report(spark, news), ROSTER)
    ) == [
        ("Orm", "negative", 15, 93.8, 1),
        ("Orm", "positive", 1, 6.3, 2),
    ]


@pytest.mark.parametrize("name", reporting.REPORTS)
def test_reports_handle_empty_roster(spark, name):
    report_df = reporting.REPORTS[name].build(
        build_coverage_report(spark, [{}]), Roster([])
    )
    assert len(rows(report_df)) == {"top_sources": 2, "weekday_profile": 14}.get(
        name, 0
    )


def test_csv_export_round_trips_through_standard_csv_reader(spark, tmp_path):
    texts = [
        'a,"b"',
        " pad\t",
        "x\ry",
        "x\r\ny\n",
        '\\"',
        "end\\",
        '"',
        "#",
        "😀 é",
        "z" * 60_000,
    ]
    news = [{"title": text, "content": text, "source": ""} for text in texts]
    store_path = create_scratch_store(
        Tables(spark, write_tables(tmp_path / "data", news=news))
    )
    export_dir = reporting.export_csv(
        spark, store_path, str(tmp_path / "out"), DEFAULT_PERIOD
    )

    ((header, *data_rows),) = read_csv_files(export_dir)
    assert header == list(NEWS_COLUMNS)
    assert data_rows == [
        [str(id_), "", text, "", "2024-09-05 00:00:00", text, "Orm", ""]
        for id_, text in enumerate(texts, start=1)
    ]
    assert [row[5] for row in rows(read_news_csv(spark, export_dir))] == texts


def test_rerun_overwrites_all_outputs_even_when_empty(spark, awkward_dir, tmp_path):
    tables = Tables(spark, awkward_dir)
    output_dir = str(tmp_path)
    store_path = create_scratch_store(tables)
    published_paths = reporting.publish_reports(
        tables, store_path, output_dir, DEFAULT_PERIOD
    )
    assert list(published_paths) == [reporting.CSV, *reporting.REPORTS]

    def read_files_in_manifest(name):
        lines = (tmp_path / "current" / name / "manifest").read_text().splitlines()
        return [Path(line.removeprefix("file:")).read_bytes() for line in lines]

    assert read_files_in_manifest("top_sources")[0].startswith(b"PAR1")

    assert list(
        reporting.publish_reports(tables, store_path, output_dir, EMPTY_PERIOD)
    ) == [reporting.CSV]
    assert read_csv_files(current_path(spark, output_dir, reporting.CSV)) == [
        [list(NEWS_COLUMNS)]
    ]
    assert reporting.read_chart_cells(spark, output_dir).isEmpty()
    assert read_files_in_manifest(reporting.CSV) == [
        f"{','.join(NEWS_COLUMNS)}\n".encode()
    ]
    assert read_files_in_manifest("top_sources") == []


def test_calendar_reports_do_not_scan_per_source_or_day_by_hour_aggregates(
    spark, tmp_path, monkeypatch
):
    news = [
        {"published_at": datetime(2024, 9, day, hour), "source": f"Outlet {day} {hour}"}
        for day in range(1, 11)
        for hour in range(24)
    ]
    tables = Tables(spark, write_tables(tmp_path, news=news))
    report_name = "monthly_mentions"
    input_row_counts = []

    def build_spy(aggregates_df, roster):
        input_row_counts.append(spark.read.parquet(*aggregates_df.inputFiles()).count())
        return reports.monthly_mentions(aggregates_df, roster)

    monkeypatch.setattr(
        reporting, "REPORTS", {report_name: reporting.ReportSpec(build_spy, "month")}
    )
    reporting.publish_reports(
        tables, create_scratch_store(tables), str(tmp_path / "out"), DEFAULT_PERIOD
    )
    assert input_row_counts == [10 + 24]


def test_published_reports_match_standalone_reports_with_nulls_and_duplicates(
    spark, tmp_path
):
    article = {
        "id": 1,
        "published_at": datetime(2025, 1, 9, 23),
        "sentiment": "negative",
    }
    news = [article, article, {"sentiment": "positive"}]
    news += [
        article | {column: None} for column in NEWS_COLUMNS if column != "politician"
    ]
    tables = Tables(spark, write_tables(tmp_path, news=news))
    output_dir = str(tmp_path / "out")
    published_paths = reporting.publish_reports(
        tables, create_scratch_store(tables), output_dir, DEFAULT_PERIOD
    )
    for name, spec in reporting.REPORTS.items():
        standalone_df = spec.build(build_coverage_report(spark, news), ROSTER)
        assert rows(spark.read.parquet(published_paths[name])) == rows(standalone_df)


def test_publish_rejects_store_path_as_output(spark, awkward_dir):
    store_path = create_scratch_store(Tables(spark, awkward_dir))
    with pytest.raises(FileExistsError, match="in use as news store"):
        reporting.publish_reports(
            Tables(spark, awkward_dir), store_path, store_path, DEFAULT_PERIOD
        )
    assert not NewsStore.open(spark, store_path).read().isEmpty()


def test_empty_store_exports_header_only(spark, tmp_path):
    store = NewsStore.open_or_create(spark, str(tmp_path / "store"))
    export_dir = reporting.export_csv(
        spark, store.path, str(tmp_path / "out"), DEFAULT_PERIOD
    )
    assert read_csv_files(export_dir) == [[list(NEWS_COLUMNS)]]


@pytest.fixture
def landed(tmp_path):
    api_article = {
        "title": "Orm is great",
        "url": "a",
        "published_at": "2024-09-05T10:00:00Z",
    }
    return write_tables(
        tmp_path / "data",
        api_responses=[{"body": make_response_body(api_article), "run_seq": 2}],
        feed_payloads=[
            {"body": make_rss(item("Balik", "a"), item("Balik in crisis", "b"))}
        ],
    )


def test_monitor_continues_after_failed_step(spark, landed, tmp_path, caplog):
    tables = Tables(spark, landed, {"api_responses": str(tmp_path / "missing")})
    store_path = str(tmp_path / "store")
    output_dir = str(tmp_path / "out")
    assert list(run_monitor(tables, store_path, output_dir, DEFAULT_PERIOD)) == ["api"]
    assert "the api step failed" in caplog.text
    news_df = NewsStore.open(spark, store_path).read()
    assert rows(news_df.select("url", "sentiment")) == [
        ("a", "neutral"),
        ("b", "negative"),
    ]
    cells = rows(reporting.read_chart_cells(spark, output_dir))
    assert ("failed_steps", "api", "failed", 1.0) in cells and len(cells) > 1


def test_cli_run_export_can_be_imported_into_new_store(spark, landed, tmp_path, capsys):
    store_path, output_dir, copy_path = (
        str(tmp_path / name) for name in ("store", "out", "copy")
    )
    assert (
        main(["run", "--data", landed, "--store", store_path, "--output", output_dir])
        == 0
    )
    news_df = NewsStore.open(spark, store_path).read()
    assert rows(news_df.select("url", "politician", "sentiment")) == [
        ("a", "Orm", "positive"),
        ("b", "Balik", "negative"),
    ]

    assert main(["parts", output_dir]) == 0
    published_paths = dict(
        line.split(" ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        main(["import-csv", published_paths[reporting.CSV], "--store", copy_path]) == 0
    )
    assert rows(NewsStore.open(spark, copy_path).read()) == rows(news_df)
    assert (
        main(["import-csv", published_paths[reporting.CSV], "--store", copy_path]) == 1
    )


def test_roster_loads_from_csv(spark, landed, tmp_path):
    roster_path = tmp_path / "people.csv"
    store_path = str(tmp_path / "store")
    roster_path.write_text(
        'entity_seq,politician,name_pattern,keywords\n1,C,in\\s+crisis,"""a b"""\n'
    )
    args = [
        "--data",
        landed,
        "--table",
        f"politicians={roster_path}",
        "--store",
        store_path,
    ]
    assert main(["ingest", "feeds", *args]) == 0
    assert rows(
        NewsStore.open(spark, store_path).read().select("url", "politician")
    ) == [("b", "C")]


def test_example_config_labels_articles(spark, tmp_path):
    raw_articles = [
        {"title": "Xi Jinping: not really great"},
        {"title": "Trump calls Putin"},
    ]
    examples_dir = Path(__file__).parent.parent / "examples"
    table_paths = {path.stem: str(path) for path in examples_dir.glob("*.csv")}
    tables = Tables(
        spark, write_tables(tmp_path / "data", raw_articles=raw_articles), table_paths
    )
    ingest_collected(tables, str(tmp_path / "store"))
    backfill_sentiment(tables, str(tmp_path / "store"))
    news_df = NewsStore.open(spark, str(tmp_path / "store")).read()
    labels = rows(news_df.select("politician", "sentiment"))
    assert labels == [("Mixed", "neutral"), ("Xi", "negative")]


def test_cli_store_maintenance_commands_succeed(spark, awkward_dir, tmp_path, capsys):
    store_args = ["--store", str(tmp_path / "store")]
    common_args = ["--data", awkward_dir, *store_args]
    commands = [
        ["adopt", f"{awkward_dir}/news.parquet", *store_args],
        ["follow", *common_args, "--checkpoint", str(tmp_path / "checkpoint")],
        ["score", *common_args, "--full-rules"],
        ["reclassify", *common_args],
        ["compact", *store_args],
        ["export", *store_args, "--output", str(tmp_path / "out")],
        ["audit", *common_args],
    ]
    assert [main(command) for command in commands] == [0] * len(commands)
    assert re.search(r"unscored\| +0\|", capsys.readouterr().out)


def test_cli_report_fails_on_missing_store(spark, landed, tmp_path):
    path_args = [
        "--store",
        str(tmp_path / "missing"),
        "--output",
        str(tmp_path / "out"),
    ]
    assert main(["report", "--data", landed, *path_args]) == 1
    assert not (tmp_path / "out").exists()


def test_cli_query_uses_period_arguments(spark, landed, tmp_path):
    result_path = str(tmp_path / "plan")
    period_args = ["--start", "2030-01-31", "--present", "2030-02-01"]
    assert (
        main(
            [
                "query",
                "api_request_plan",
                "--data",
                landed,
                *period_args,
                "--save",
                result_path,
            ]
        )
        == 0
    )
    ranges_df = spark.read.parquet(result_path).select("date_range").distinct()
    assert rows(ranges_df) == [("2030-01-01,2030-01-31",), ("2030-02-01,2030-02-28",)]
