"""Test parsing of feed documents and search responses. The malformed payloads are synthetic."""

import random
from xml.parsers.expat import ExpatError

import pytest

from pressgauge.sources import tables
from pressgauge.sources.feeds import ENTRY_FIELDS, parse_feeds
from pressgauge.sources.search_api import item_count, parse_responses
from tests import plain
from tests.compare import to_records
from tests.samples import make_df, item, land, make_rss

A, B = item("a"), item("b")
LONG_TEXT = "<p>word ] - &</p> " * 20_000 + "end"

DOCUMENT_TITLE_CASES = {
    "none": (None, []),
    "empty": ("", []),
    "error page": ("<html><item><title>no feed</title></item></html>", []),
    "byte order mark": ("﻿" + make_rss(A, B), ["a", "b"]),
    "rss 1.0": (
        '<rdf:RDF><items/><item rdf:about="x"><title>a</title></item></rdf:RDF>',
        ["a"],
    ),
    "cut off": (make_rss(A, B)[:-20], ["a"]),
    "cut inside cdata": (f"<rss>{A}<item><title><![CDATA[x</item>", ["a"]),
    "never closed": (make_rss("<item><title>x</title>", B), ["b"]),
    "malformed entry": (
        make_rss(A, "<item><title>x<br></title></item>", B),
        ["a", None, "b"],
    ),
    "empty entries": (make_rss("<item/>", "<item></item>", B), [None, None, "b"]),
    "attributes": (
        make_rss('<item a="/"/>', '<item a="x&y"><title>a</title></item >'),
        [None, "a"],
    ),
    "entry in a comment": (make_rss(f"<!-- {A} -->", B), ["b"]),
}
ENTRY_TITLE_CASES = {
    "stray ampersands": (
        "<title>R&D&nbsp;&amp; &#x2019;&#233; &</title>",
        "R&D&nbsp;& ’é &",
    ),
    "decoded once": ("<title>&amp;lt;b&amp;gt; &lt;i&gt;</title>", "&lt;b&gt; <i>"),
    "cdata as written": (
        "<title>& <![CDATA[&amp; & </item>]]></title>",
        "& &amp; & </item>",
    ),
    "carriage returns": ("<title\r\n>a\r\nb<![CDATA[\rc]]></title>\r\n", "a\r\nb\rc"),
    "first child": ("<title>one</title><title>two</title>", "one"),
    "first child is empty": ("<title>  </title><title>two</title>", None),
    "exact name": ("<media:title>x</media:title><Title>y</Title><title>z</title>", "z"),
    "no grandchildren": ("<source><title>x</title></source><title>z</title>", "z"),
    "markup stays": ('<title type="xhtml">a <b>bold</b> c</title>', "a <b>bold</b> c"),
    "field names inside": (
        "<title><Title>b</Title><title/></title>",
        "<Title>b</Title><title/>",
    ),
    "tags as written": (
        "<title><p a='>'><br/>&amp;lt;</p ></title>",
        "<p a='>'><br/>&lt;</p >",
    ),
    "much markup": (f"<title>{'<b>a</b>' * 20_000}</title>", "<b>a</b>" * 20_000),
    "comment": ("<title>a<!-- & </item> -->b</title>", "ab"),
    "brackets in cdata": ("<title><![CDATA[a[1]]]> &amp; b</title>", "a[1] & b"),
    "long tidy text": (f"<title>{'a &amp; b' * 30_000}</title>", "a & b" * 30_000),
    "long text": (f"<title><![CDATA[{LONG_TEXT}]]></title>", LONG_TEXT),
}
FEED_CASES = DOCUMENT_TITLE_CASES | {
    case: (make_rss(f"<item>{children}</item>"), [title])
    for case, (children, title) in ENTRY_TITLE_CASES.items()
}

RESPONSE_TITLE_CASES = {
    '{"data": []}': [],
    '\n{\n "x": {"data": 1},\n "data": [{"title": " \\u00e9\\/\\n"}]\n}\n': [" é/\n"],
    '{"data": [null, {}, {"title": "a"}]}': [None, None, "a"],
    '{"data": [7, "text", {"title": "a"}]}': [None, None, "a"],
    '{"data": [{"title": "a"}]': None,
    '{"data": [{"title": "a"}], "x": [': None,
    '{"data": [{"title": "a"}]}}': None,
    '{"data": [{"title": "a"}]} trailing': None,
    '{"data":[{"title":"a"}]},"x":1': None,
    '{"data":[{"title":"a"}]},{"seal":"1"}': None,
    '{"data":[{"title":"a"}]},{"seal":"1"}]}': None,
    '{"seal": [1], "data": [{"title": "a"}]}': ["a"],
    "{'data': []}": None,
    '[{"data": []}]': None,
    '{"data": {"title": "a"}}': None,
    '{"data": ""}': None,
    '{"data": null}': None,
    "null": None,
    "": None,
    None: None,
}


def parse_feed_entries(spark, bodies):
    payloads_df = make_df(spark, "feed_payloads", [{"body": body} for body in bodies])
    return to_records(parse_feeds(payloads_df).orderBy("payload_seq", "entry_pos"))


@pytest.fixture(scope="module")
def titles(spark):
    entries = parse_feed_entries(spark, [body for body, _ in FEED_CASES.values()])
    return {
        case: [
            entry["title"] for entry in entries if entry["payload_seq"] == payload_seq
        ]
        for payload_seq, case in enumerate(FEED_CASES, start=1)
    }


@pytest.mark.parametrize("case", FEED_CASES)
def test_feed_titles(titles, case):
    assert titles[case] == FEED_CASES[case][1]


def test_random_entries_match_stdlib_parser(spark):
    fragments = [
        *(
            "<title>",
            "</title>",
            "<title>a</title>",
            '<title a="1" a="2">z</title>',
            "<Title/>",
        ),
        *(
            "<link>u</link>",
            '<link href="h"/>',
            '<link rel="x" href="g">t</link>',
            "<link/>",
        ),
        *(
            "<pubDate>p</pubDate>",
            "<summary>s &amp; t</summary>",
            "<b>",
            "</b>",
            "<![CDATA[c]]>",
        ),
        *(
            "&",
            "&#0;",
            "&#x1F600;",
            "\x01",
            "<?pi x?>",
            "<!DOCTYPE x>",
            "]]>",
            "<",
            ">",
            "\n",
        ),
    ]
    rng = random.Random(1)
    bodies = [
        make_rss(
            f"<{tag}>{''.join(rng.choices(fragments, k=rng.randint(1, 4)))}</{tag}>"
        )
        for tag in ["item", "entry"] * 4000
    ]
    for body, entry in zip(bodies, parse_feed_entries(spark, bodies), strict=True):
        actual = {field: entry[field] for field in ENTRY_FIELDS}
        try:
            (expected,) = plain.entries(body)
        except ExpatError:
            assert actual == dict.fromkeys(ENTRY_FIELDS), body
        else:
            assert actual == expected, body


def test_atom_and_rss_fields_map_to_same_schema(spark):
    atom_body = """<feed><entry><link rel="enclosure" href="x"/><link href="a?b=1&c=2"/>
        <link rel="alternate" href="y"/><updated>u</updated><published>p</published>
        <summary>s</summary><content type="html">&lt;p&gt;c</content></entry></feed>"""
    rss_body = make_rss(
        """<item><atom:link href="x"/><link> a?b=1&amp;<![CDATA[c=2]]></link><dc:date>u</dc:date>
        <pubDate>p</pubDate><description>s</description>
        <content:encoded><![CDATA[<p>c]]></content:encoded></item>"""
    )
    expected = {
        "link": "a?b=1&c=2",
        "published": "p",
        "summary": "s",
        "content": "<p>c",
    }
    entries = parse_feed_entries(spark, [atom_body, rss_body])
    assert [{name: entry[name] for name in expected} for entry in entries] == [
        expected
    ] * 2


def test_preserves_markup_inside_link(spark):
    (entry,) = parse_feed_entries(
        spark, [make_rss("<item><link>http://a/<b>x</b>y</link></item>")]
    )
    assert entry["link"] == "http://a/<b>x</b>y"


@pytest.mark.parametrize("limit", [0, tables.MAX_BROADCAST_PAYLOADS])
def test_deduplicates_redelivered_payloads(spark, monkeypatch, tmp_path, limit):
    monkeypatch.setattr(tables, "MAX_BROADCAST_PAYLOADS", limit)
    for payload_seqs in [2, 1, 3, 2], [2] + [4] * 50:
        land(
            tmp_path,
            "feed_payloads",
            [{"payload_seq": n, "body": str(n)} for n in payload_seqs],
        )
    deduplicated_df = tables.Tables(
        spark, "", {"feed_payloads": str(tmp_path)}
    ).payloads("feed_payloads")
    assert sorted(row["body"] for row in to_records(deduplicated_df)) == [
        "1",
        "2",
        "3",
        "4",
    ]


def test_parses_items_only_from_valid_json_with_data_array(spark):
    records = [{"body": body} for body in RESPONSE_TITLE_CASES]
    responses_df = make_df(
        spark, "api_responses", [*records, {"body": '{"data": [{}]}', "status": 503}]
    )
    expected = [*RESPONSE_TITLE_CASES.values(), None]

    counts_df = responses_df.orderBy("payload_seq").select(item_count().alias("count"))
    assert [row["count"] for row in to_records(counts_df)] == [
        None if titles is None else len(titles) for titles in expected
    ]
    items = to_records(parse_responses(responses_df).orderBy("payload_seq", "item_pos"))
    assert [row["title"] for row in items] == [
        t for titles in expected for t in titles or []
    ]
