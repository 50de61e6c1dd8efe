"""Row-by-row Python reference implementations of the jobs that cannot be expressed in SQL."""

import json
import re
from datetime import datetime, timezone
from email.utils import parsedate_to_datetime
from xml.etree.ElementTree import TreeBuilder
from xml.parsers import expat

from tests.compare import read_table_records


class ReferenceMonitor:
    """Loads the tables in a data directory and inserts articles one by one into an in-memory store."""

    def __init__(self, data_dir, with_news=True):
        def load_table(name, key):
            rows_by_key = {row[key]: row for row in read_table_records(data_dir, name)}
            return [rows_by_key[value] for value in sorted(rows_by_key)]

        self.politicians = load_table("politicians", "entity_seq")
        self.catalog = load_table("feed_catalog", "feed_seq")
        self.payloads = load_table("feed_payloads", "payload_seq")
        self.responses = load_table("api_responses", "payload_seq")
        self.news = load_table("news", "id") if with_news else []
        self.last_id = max((row["id"] for row in self.news), default=0)
        self.inserted = []

    def feed_articles(self):
        for feed in self.catalog:
            for payload in self.payloads:
                if payload["feed_url"] != feed["feed_url"]:
                    continue
                for pos, entry in enumerate(entries(payload["body"])):
                    if published_at := parse_feed_time(entry["published"]):
                        yield payload | {
                            "channel": "feed",
                            "pos": pos,
                            "source": feed["source"],
                            "title": entry["title"] or "",
                            "url": entry["link"] or "",
                            "published_at": published_at,
                            "content": entry["content"] or entry["summary"] or "",
                        }

    def api_articles(self):
        for response in self.responses:
            for pos, item in enumerate(_parse_items(response)):
                fetched_at = response["fetched_at"].replace(microsecond=0)
                yield response | {
                    "channel": "api",
                    "pos": pos,
                    "source": item.get("source") or "",
                    "title": item.get("title") or "",
                    "url": item.get("url"),
                    "published_at": _parse_published_time(item.get("published_at"))
                    or fetched_at,
                    "content": item.get("description") or "",
                }

    def save(self, articles):
        """Insert articles that mention a politician, deduplicating on non-null URL.

        `articles` must be in arrival order. Inserted rows get a sequential `id` starting at 1.
        """
        categories = [row["politician"] for row in self.politicians] + ["Mixed"]
        pending = []
        for article in articles:
            if names := self.mentions(article):
                category = names[0] if len(names) == 1 else "Mixed"
                sort_key = (
                    article["run_seq"],
                    article["channel"] == "api",
                    categories.index(category),
                )
                pending.append(
                    (sort_key, {"politician": category, "sentiment": None} | article)
                )
        seen_urls = {row["url"] for row in self.news + self.inserted}
        for _, article in sorted(pending, key=lambda item: item[0]):
            if article["url"] is None or article["url"] not in seen_urls:
                seen_urls.add(article["url"])
                self.inserted.append(article | {"id": len(self.inserted) + 1})
        return self

    def mentions(self, article):
        text = f"{article['title']} {article['content']}".lower()
        return [
            row["politician"]
            for row in self.politicians
            if re.search(rf"(?<!\w)(?:{row['name_pattern']})(?!\w)", text)
        ]

    def inserted_rows(self, columns):
        aliases = {"item_pos": "pos"}
        return [tuple(row[aliases.get(c, c)] for c in columns) for row in self.inserted]

    def whole_store(self):
        return self.news + [
            row | {"id": row["id"] + self.last_id} for row in self.inserted
        ]


def entries(body):
    """Return the parsed fields of each complete entry in an RSS or Atom document."""
    matches = re.finditer(r"(?s)<(item|entry)[\s>].*?</\1>", body or "")
    return [_parse_entry(match.group()) for match in matches]


def parse_feed_time(text):
    """Parse a feed timestamp into a naive UTC datetime using the standard library."""
    try:
        if re.match(r"\d{4}-\d\d-\d\dT", text or ""):
            parsed = datetime.fromisoformat(text)
            parsed = parsed.replace(tzinfo=parsed.tzinfo or timezone.utc)
        else:
            parsed = parsedate_to_datetime((text or "").replace("-0000", "+0000"))
    except ValueError:
        return None
    return parsed.tzinfo and parsed.astimezone(timezone.utc).replace(
        tzinfo=None, microsecond=0
    )


def _parse_entry(xml):
    def escape_ampersand(match):
        return "&amp;" if match.group() == "&" else match.group()

    cdata_or_ampersand = r"(?s)<!\[CDATA\[.*?]]>|&(?:(?:amp|lt|gt|quot|apos|#\w+);)?"
    source = re.sub(cdata_or_ampersand, escape_ampersand, xml).encode()
    builder = TreeBuilder()
    parser = expat.ParserCreate()
    open_tags = []

    # Tags nested inside a child of the entry are kept verbatim as part of that child's text.
    def handle_start(name, attributes):
        open_tags.append(
            source[parser.CurrentByteIndex :].partition(b">")[0].decode() + ">"
        )
        (
            builder.data(open_tags[-1])
            if len(open_tags) > 2
            else builder.start(name, attributes)
        )

    def handle_end(name):
        closing_tag = "" if open_tags.pop().endswith("/>") else f"</{name}>"
        builder.data(closing_tag) if len(open_tags) > 1 else builder.end(name)

    parser.StartElementHandler, parser.EndElementHandler = handle_start, handle_end
    parser.CharacterDataHandler = builder.data
    parser.Parse(source)
    element = builder.close()

    def find_text(*tags):
        return next((child.text for child in element if child.tag in tags), None)

    alternate_links = [
        link
        for link in element.iter("link")
        if link.get("rel", "alternate") == "alternate"
    ]
    fields = {
        "title": find_text("title"),
        "link": (
            find_text("link")
            if element.tag == "item"
            else alternate_links and alternate_links[0].get("href")
        ),
        "published": find_text("pubDate", "published"),
        "summary": find_text("description", "summary"),
        "content": find_text("content:encoded", "content"),
    }
    return {name: (value or "").strip() or None for name, value in fields.items()}


def _parse_items(response):
    try:
        data = json.loads(response["body"])["data"]
    except (TypeError, ValueError, KeyError):
        return []
    is_valid = response["status"] == 200 and isinstance(data, list)
    return [item or {} for item in data] if is_valid else []


def _parse_published_time(raw):
    pattern = r"(\d{4})-(\d\d?)-(\d\d?)[Tt](\d\d?):(\d\d?):(\d\d?)(?:Z*|[+.].*)"
    match = re.fullmatch(pattern, raw or "")
    try:
        return match and datetime(*map(int, match.groups()))
    except ValueError:
        return None
