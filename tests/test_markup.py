"""Test HTML sanitization. The attack payloads and malformed tags are synthetic."""

import random
from html.parser import HTMLParser
from urllib.parse import urljoin, urlsplit

from pyspark.sql import functions as F

from pressgauge.functions import markup
from pressgauge.functions.urls import resolve_url
from pressgauge.jobs.ingest import ingest_feeds
from pressgauge.plans.collecting import feed_markup_sanitize
from pressgauge.sources.tables import Tables
from tests.compare import evaluate_expression, rows, read_table_records
from tests.samples import item, make_rss, write_tables

BASE_URL = "https://news.example/world/2024/story?page=1"


class ParsedPage(HTMLParser):
    """Tags, attributes and text extracted by a parser independent of the sanitizer."""

    def __init__(self, html):
        super().__init__()
        self.tags, self.attributes, self.text = [], [], ""
        self.feed(html or "")
        self.close()

    def handle_starttag(self, tag, attrs):
        self.tags.append(tag)
        self.attributes += attrs

    def handle_data(self, data):
        self.text += data


def clean(column):
    return markup.sanitize_html(column, F.lit(BASE_URL))


def assert_sanitized(html, allowlist):
    page = ParsedPage(html)
    assert set(page.tags) <= set(allowlist.tags), html
    for name, value in page.attributes:
        assert name in allowlist.attributes, html
        if name in ("href", "src", "cite"):
            assert urlsplit(value).scheme in allowlist.schemes, html


def test_resolve_url_matches_urljoin(spark):
    links = "g ./g g/ /g //g //g/a ?y g?y #s g#s . ./ .. ../ ../g ../.. ../../../g /./g /../g g."
    extra_links = [
        "",
        "..g",
        "./../g",
        "g/./h",
        "g/../h",
        "g?y/../x",
        "g#s/../x",
        "mailto:a@b.example",
    ]
    cases = {link: urljoin(BASE_URL, link) for link in [*links.split(), *extra_links]}
    assert (
        evaluate_expression(
            spark, lambda link: resolve_url(F.lit(BASE_URL), link), cases
        )
        == cases
    )


def test_resolve_url_leaves_link_unchanged_without_absolute_base(spark):
    cases = {
        None: "a/b",
        "": "a/b",
        "/x": "a/b",
        "https://h.example": "https://h.example/a/b",
    }
    assert (
        evaluate_expression(spark, lambda base: resolve_url(base, F.lit("a/b")), cases)
        == cases
    )


def test_removes_unsafe_markup_and_preserves_safe_content(spark):
    cases = {
        None: None,
        "": "",
        "1 < 2 &amp; R&D > 0": "1 &lt; 2 &amp; R&D > 0",
        "<P CLASS=lead onclick='x()' style=\"a:b\">Hi</P >": '<p class="lead">Hi</p>',
        "a<script>if (1<2) x('</p>')</SCRIPT>b<style>p{}</style><!-- c -->": "ab",
        '<p>a</p><iframe src="x"/><p>rest of article</p>': "<p>a</p><p>rest of article</p>",
        '<script title="/>">x()</script>b': "b",
        '<a href="javascript:x()" HREF="/a" alt=1 alt=2>t</a>': '<a alt="1">t</a>',
        "a<script>never closed": "a",
        "<form><input name=q>text</form><br/>": "text<br>",
        '<a href="../tag?a=1&amp;b" title=\'"x" > y\'>t</a>': (
            '<a href="https://news.example/world/tag?a=1&amp;b" title="&quot;x&quot; &gt; y">t</a>'
        ),
        '<a href=" JaVaScRiPt:x()">t</a>': "<a>t</a>",
        '<a href="java\tscript:x()">t</a>': "<a>t</a>",
        '<a href="javascript&colon;x()">t</a>': "<a>t</a>",
        '<img src="data:text/html,x" alt=a onerror=x()>': '<img alt="a">',
        'cut <a href="https://news.exa': "cut ",
    }
    assert evaluate_expression(spark, clean, cases) == cases


def test_sanitizer_is_safe_and_idempotent_on_random_markup(spark):
    fragments = [
        *(
            "<",
            ">",
            "</",
            "/>",
            '"',
            "'",
            "=",
            " ",
            "\n",
            "<!--",
            "-->",
            "&#106;",
            "x",
            "<a ",
        ),
        *(
            "<img ",
            "<script",
            "<svg/",
            "script>",
            "href=",
            "src=",
            "onload=",
            "javascript:",
            "../",
        ),
        "<p",
    ]
    rng = random.Random(3)
    texts = {"".join(rng.choices(fragments, k=14)) for _ in range(3000)}
    sanitized = set(evaluate_expression(spark, clean, texts).values())
    for html in sanitized:
        assert_sanitized(html, markup.Allowlist())
    assert evaluate_expression(spark, clean, sanitized) == {
        html: html for html in sanitized
    }


def test_ingest_feeds_sanitizes_when_enabled(spark, tmp_path):
    body = make_rss(item("Orm", link="/2024/a", summary="<a href=b onclick=x>more</a>"))
    tables = Tables(
        spark, write_tables(tmp_path / "data", feed_payloads=[{"body": body}])
    )
    result = ingest_feeds(tables, str(tmp_path / "store"), sanitize=True)
    assert rows(result.rows.select("url", "content")) == [
        (
            "https://feeds.example/2024/a",
            '<a href="https://feeds.example/2024/b">more</a>',
        )
    ]


def test_unsafe_link_is_nulled_and_not_used_as_base_url(spark, tmp_path):
    links = ["javascript:alert(1)", " &#106;avascript:x()", "file:///etc/a"]
    entries = [{"link": link, "summary": "<a href=b>t</a>"} for link in links]
    sanitized_df = feed_markup_sanitize(
        spark, write_tables(tmp_path, feed_entries=entries)
    )
    expected = None, '<a href="https://feeds.example/b">t</a>'
    assert [row[3:] for row in rows(sanitized_df)] == [expected] * 3


def test_untrusted_entries_keep_only_allowlisted_markup(spark, sample_dir):
    allowlist = Tables(spark, sample_dir).allowlist()
    assert "font" in allowlist.tags and "tel" not in allowlist.schemes
    for *_, link, html in rows(
        feed_markup_sanitize(spark, sample_dir, "untrusted_entries")
    ):
        assert link is None or urlsplit(link).scheme in allowlist.schemes
        assert_sanitized(html, allowlist)


def test_safe_entries_keep_text_and_get_absolute_links(spark, data_dir):
    sanitized_by_key = {
        row[:3]: row[-1] for row in rows(feed_markup_sanitize(spark, data_dir))
    }
    for entry in read_table_records(data_dir, "feed_entries"):
        base_url = urljoin(entry["feed_url"], (entry["link"] or "").strip())
        texts = {("summary", 1): entry["summary"]}
        for position, version in enumerate(entry["content"] or [], start=1):
            texts["content", position] = version and version["value"]
        for key, html in texts.items():
            before, after = ParsedPage(html), ParsedPage(
                sanitized_by_key.pop((entry["seq"], *key))
            )
            assert (after.tags, after.text) == (before.tags, before.text)
            assert after.attributes == [
                (name, urljoin(base_url, value) if name == "href" else value)
                for name, value in before.attributes
            ]
    assert not sanitized_by_key
