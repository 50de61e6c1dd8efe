"""Test the pipeline on raw downloaded files. The corrupt files are synthetic test data."""

import json

import pytest

from pressgauge.cli import main
from pressgauge.sources import mounted
from pressgauge.sources.downloads import decode, unread_downloads
from pressgauge.sources.news_store import NewsStore
from tests.compare import rows
from tests.samples import FEED_URL, item, make_response_body, make_rss

XML_DECLARATION_TEMPLATE = '<?xml version="1.0" encoding="{}"?>'


@pytest.mark.parametrize(
    "text, encoding",
    [
        ("план", "utf-8"),
        (XML_DECLARATION_TEMPLATE.format("windows-1251") + "план", "cp1251"),
        (XML_DECLARATION_TEMPLATE.format("GB2312") + "新闻", "gb2312"),
        (XML_DECLARATION_TEMPLATE.format("windows-1251") + "план", "utf-8-sig"),
        ("план", "utf-16"),
        ("план", "utf-32"),
    ],
)
def test_decode_uses_bom_then_xml_declaration(text, encoding):
    assert decode(text.encode(encoding)) == text


def test_decode_returns_none_for_invalid_bytes_or_unknown_encoding():
    assert (
        decode(b"caf\xe9") is None
        and decode(XML_DECLARATION_TEMPLATE.format("unheard-of").encode()) is None
    )


def test_run_ingests_new_files_and_retries_unreadable_files(
    spark, empty_dir, tmp_path, caplog
):
    def write_payload(table_name, payload_seq, content):
        manifest_entry = {
            "payload_seq": payload_seq,
            "run_seq": 1,
            "fetched_at": "2024-09-06T00:00:00Z",
        }
        manifest_entry |= {
            "politician": "Orm",
            "month_start": "2024-09-01",
            "status": 200,
        }
        manifest_entry |= {"feed_url": FEED_URL}
        for subdir, data in ("manifest.jsonl", json.dumps(manifest_entry).encode()), (
            "bodies",
            content,
        ):
            (tmp_path / "in" / table_name / subdir).mkdir(parents=True, exist_ok=True)
            (tmp_path / "in" / table_name / subdir / f"{payload_seq}.txt").write_bytes(
                data
            )

    def run_pipeline():
        paths = {"data": empty_dir, "downloads": tmp_path / "in"}
        paths |= {"store": tmp_path / "store", "output": tmp_path / "out"}
        options = [f"--{name}={path}" for name, path in paths.items()]
        assert (
            main(["run", *options, "--sanitize", "--full-rules", "--skip=reports"]) == 0
        )
        news_df = NewsStore.open(spark, str(paths["store"])).read()
        return rows(news_df.select("id", "title", "content", "sentiment"))

    unsafe_item = item("Balik план", "b", summary="<script>x</script>:-)")
    koi8_feed = XML_DECLARATION_TEMPLATE.format("KOI8-R") + make_rss(unsafe_item)
    response_body = make_response_body({"title": "Orm", "description": "<blink>"})
    write_payload("api_responses", 1, response_body.encode("utf-16"))
    write_payload("feed_payloads", 7, b"<rss>\xff")
    write_payload("feed_payloads", 8, koi8_feed.encode("koi8-r"))
    first_run_rows = [
        (1, "Orm", "<blink>", "neutral"),
        (2, "Balik план", ":-)", "positive"),
    ]
    assert run_pipeline() == first_run_rows
    assert "payload 7 in" in caplog.text

    write_payload("feed_payloads", 7, make_rss(item("Yu Ta", "c")).encode())
    write_payload(
        "feed_payloads",
        8,
        make_rss(item("Orm, in a file that was read before", "d")).encode(),
    )
    assert run_pipeline() == [*first_run_rows, (3, "Yu Ta", "", "neutral")]


def write_downloads(downloads_dir, payload_seqs, files):
    for name, content in files.items():
        (downloads_dir / "bodies" / name).parent.mkdir(parents=True, exist_ok=True)
        (downloads_dir / "bodies" / name).write_bytes(content)
    lines = [json.dumps({"payload_seq": seq}) for seq in payload_seqs]
    (downloads_dir / "manifest.jsonl").write_text("\n".join(lines))


def read_unprocessed_bodies(spark, downloads_dir, ledger_path):
    with unread_downloads(
        spark, "feed_payloads", str(downloads_dir), str(ledger_path)
    ) as payloads_df:
        return rows(payloads_df.select("payload_seq", "body"))


def test_many_small_files_add_few_tasks(spark, tmp_path):
    sc = spark.sparkContext
    tracker = spark.sparkContext.statusTracker()

    def count_tasks(num_files):
        downloads_dir = tmp_path / str(num_files)
        payload_seqs = range(num_files)
        write_downloads(
            downloads_dir,
            payload_seqs,
            {f"{n}/feed.xml": b"<rss>%d" % n for n in payload_seqs},
        )
        sc.setLocalProperty("spark.jobGroup.id", str(downloads_dir))
        try:
            actual = read_unprocessed_bodies(
                spark, downloads_dir, downloads_dir / "ledger"
            )
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)
        assert actual == [(n, f"<rss>{n}") for n in payload_seqs]
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(downloads_dir)))
        stages = map(
            tracker.getStageInfo,
            {stage_id for job in jobs for stage_id in job.stageIds},
        )
        return sum(stage.numCompletedTasks for stage in stages if stage)

    assert count_tasks(1200) < count_tasks(200) + 20


@pytest.mark.parametrize("is_mounted", [True, False])
def test_payloads_match_across_file_systems(spark, tmp_path, monkeypatch, is_mounted):
    monkeypatch.setattr(mounted, "CHARACTERS_PER_BATCH", 8)
    valid_bodies = {seq: f"план {seq}" for seq in range(10, 60)}
    files = {
        f"old/feeds/{seq}.xml": text.encode("utf-16")
        for seq, text in valid_bodies.items()
    }
    files |= {
        "1.xml": b"flat",
        "_seq=2/part-0": b"nested",
        "3.xml": b"",
        "4.xml": b"\xff",
    }
    files |= dict.fromkeys(
        [".5.xml", "_drafts/5.xml", "5.xml._COPYING_", "7.xml", "notes"], b"x"
    )
    write_downloads(tmp_path / "in", [*range(1, 7), *valid_bodies], files)
    mount_key = "fs.viewfs.mounttable.downloads.link./disk"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    downloads_dir = tmp_path / "in" if is_mounted else "viewfs://downloads/disk/in"

    unreadable_rows = [(seq, None) for seq in range(3, 7)]
    expected = [(1, "flat"), (2, "nested"), *unreadable_rows, *valid_bodies.items()]
    assert (
        read_unprocessed_bodies(spark, downloads_dir, tmp_path / "ledger") == expected
    )
    assert (
        read_unprocessed_bodies(spark, downloads_dir, tmp_path / "ledger")
        == unreadable_rows
    )
