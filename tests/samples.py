"""Helpers for building input tables. All names, URLs and text are synthetic test data."""

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from uuid import uuid4
from xml.sax.saxutils import escape, quoteattr

import pyarrow as pa
import pyarrow.parquet as pq

from pressgauge import Politician, Roster

PERIOD_START = datetime(2024, 9, 1)
RECENT_START = datetime(2024, 12, 16, 12)
PERIOD_END = datetime(2025, 1, 15, 12)
SECOND = timedelta(seconds=1)
FEED_URL = "https://feeds.example/daily.xml"

ROSTER = Roster(
    [
        Politician("Orm", "orm", "Orm"),
        Politician("Balik", "balik", "Balik"),
        Politician("Yu", r"yu\s+t(?:a|aren)", '"Yu Taren"'),
    ]
)
VALENCES = {
    **{
        "great": "3",
        "success": "2.5",
        "good": "2",
        "fine": "0.2",
        "okay": "0",
        "kind": "2.4",
    },
    **{
        "bad": "-2",
        "terrible": "-2.5",
        "crisis": "-3",
        "naïve": "-1.1",
        "death": "-2.9",
    },
    **{"bomb": "-2.2", "well-run": "1.7", ":-)": "2.2"},
}
MODIFIERS = {"very": "booster", "so": "booster", "barely": "dampener"} | dict.fromkeys(
    ["not", "never", "isn't"], "negator"
)
CONFIG_TABLES = {
    "politicians": [
        {
            "entity_seq": 10 * index,
            "politician": name,
            "name_pattern": pattern,
            "keywords": keywords,
        }
        for index, (name, pattern, keywords) in reversed(list(enumerate(ROSTER)))
    ],
    "feed_catalog": [
        {"feed_seq": 5, "source": "Daily", "feed_url": FEED_URL, "region": "North"},
        {
            "feed_seq": 2,
            "source": "Wire",
            "feed_url": "https://feeds.example/w",
            "region": "South",
        },
        {
            "feed_seq": 3,
            "source": "Écho",
            "feed_url": "https://feeds.example/w",
            "region": None,
        },
        {
            "feed_seq": 4,
            "source": "Idle",
            "feed_url": "https://feeds.example/i",
            "region": "North",
        },
    ],
    "lexicon": [
        {"token": token, "valence": Decimal(value)} for token, value in VALENCES.items()
    ],
    "modifier_words": [
        {"token": token, "kind": kind} for token, kind in MODIFIERS.items()
    ],
}

_COLUMNS = {
    "news": "id source title url published_at content politician sentiment",
    "feed_payloads": "payload_seq run_seq fetched_at feed_url body",
    "feed_entries": "seq run_seq fetched_at feed_url title link published summary content",
    "api_responses": "payload_seq run_seq fetched_at politician month_start status body",
    "raw_articles": (
        "seq run_seq fetched_at channel source title url published_raw content politician"
    ),
    "provider_archive": "seq source title url published_at description lang",
    "politicians": "entity_seq politician name_pattern keywords",
    "feed_catalog": "feed_seq source feed_url region",
    "lexicon": "token valence",
    "modifier_words": "token kind",
}
_TYPES = {
    **dict.fromkeys(
        ["id", "seq", "payload_seq", "run_seq", "entity_seq", "feed_seq"], pa.int64()
    ),
    **dict.fromkeys(["published_at", "fetched_at"], pa.timestamp("us", "UTC")),
    "month_start": pa.date32(),
    "status": pa.int32(),
    "valence": pa.decimal128(4, 2),
    "feed_entries.content": pa.list_(
        pa.struct({"mime": pa.string(), "value": pa.string()})
    ),
}
_DEFAULTS = {
    **{
        "run_seq": 1,
        "fetched_at": datetime(2024, 9, 6),
        "published_at": datetime(2024, 9, 5),
    },
    **{
        "source": "Daily",
        "title": "",
        "feed_url": FEED_URL,
        "channel": "feed",
        "status": 200,
    },
    **{"month_start": date(2024, 9, 1), "raw_articles.content": "", "lang": "en"},
    **{"news.politician": "Orm", "api_responses.politician": "Orm"},
}


def make_arrow_table(table_name, rows):
    """Build an Arrow table from partial rows. The first column defaults to a 1-based row number."""
    columns = _COLUMNS[table_name].split()

    def lookup(mapping, column, default=None):
        return mapping.get(f"{table_name}.{column}", mapping.get(column, default))

    defaults = {column: lookup(_DEFAULTS, column) for column in columns}
    schema = pa.schema(
        {column: lookup(_TYPES, column, pa.string()) for column in columns}
    )
    records = [
        {**defaults, columns[0]: row_number, **row}
        for row_number, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(records, schema)


def make_df(spark, table_name, rows):
    """Build a DataFrame from partial rows using `make_arrow_table`."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_tables(data_dir, **tables):
    """Write all input tables. Omitted tables use the sample config rows or are left empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for table_name in _COLUMNS:
        rows = tables.get(table_name, CONFIG_TABLES.get(table_name, []))
        pq.write_table(
            make_arrow_table(table_name, rows), f"{data_dir}/{table_name}.parquet"
        )
    return str(data_dir)


def land(landing_dir, table_name, rows):
    """Write the rows to a new Parquet file in a landing directory."""
    Path(landing_dir).mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows), f"{landing_dir}/{uuid4().hex}.parquet"
    )


def item(title="", link="", published="Thu, 05 Sep 2024 10:00:00 GMT", summary=""):
    """Build an RSS item, omitting empty fields."""
    fields = {
        "title": title,
        "link": link,
        "pubDate": published,
        "description": summary,
    }
    children = [
        f"<{tag}>{escape(text)}</{tag}>" for tag, text in fields.items() if text
    ]
    return f"<item>{''.join(children)}</item>"


def make_rss(*items):
    """Build an RSS 2.0 document."""
    return f'<rss version="2.0"><channel><title>Feed</title>{"".join(items)}</channel></rss>'


def make_response_body(*items):
    """Build the JSON body of a search API response."""
    return json.dumps({"pagination": {"count": len(items)}, "data": list(items)})


def write_edge_case_tables(data_dir, seed=7):
    """Write random low-cardinality tables so that ties, duplicates and nulls are common."""
    return write_tables(data_dir, **EdgeCaseGenerator(seed).tables())


class EdgeCaseGenerator:
    """Generates rows for `write_edge_case_tables`. Some payloads are intentionally malformed."""

    NAMES = [
        "Orm",
        "ORM's",
        "Balik,",
        "Yu\u00a0Taren",
        "yu\n ta",
        "Yu",
        "storm",
        "éorm",
        "orm_1",
    ]
    FILLERS = [
        "but",
        "BUT",
        "a",
        "talks",
        "Tariff",
        "план",
        "?",
        "!!",
        "--",
        '"',
        "\\",
        "😀",
        "&",
    ]
    SOURCES = ["Wire"] * 12 + [
        "",
        "wire",
        "Écho",
        "all",
        "Daily",
        *"ABCDEFGHIJKLMNOPQR",
    ]
    FEEDS = [FEED_URL, "https://feeds.example/w", "https://feeds.example/unlisted"]
    FEED_DATES = [
        *(
            "Thu, 05 Sep 2024 10:20:30 +0330",
            "5 Oct 2024 23:59 PDT",
            "Mon, 31 Dec 2024 01:02:03 Z",
        ),
        *(
            "2024-11-03T01:30:00",
            "2024-12-20T10:20:30.987-05:30",
            "2031-01-01T00:00:00Z",
        ),
        *(
            None,
            "",
            "soon",
            "30 Feb 2024 10:00:00 GMT",
            "05 Sep 2024 10:20:30 CET",
            "2024-09-05",
        ),
    ]
    RAW_DATES = [
        *("2024-09-05T10:20:30Z", "2024-12-20T10:20:30+03:00", "2024-9-5t1:2:3ZZ"),
        *(
            "2024-11-03T01:30:00.5-05:00",
            "2031-01-01T00:00:00+0000",
            "1969-12-31T23:59:59",
        ),
        *(
            None,
            "",
            "2024-09-05T10:20:30-05:00",
            "2024-09-05 10:20:30",
            "2024-02-30T00:00:00",
        ),
    ]

    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        self.titles = [self.text(5) for _ in range(90)] + [
            "",
            " \t",
            "Orm  TALKS",
            " orm talks\n",
        ]

    def tables(self):
        return {
            "news": self.numbered("id", 400, self.stored),
            "raw_articles": self.numbered("seq", 300, self.collected),
            "feed_entries": self.numbered("seq", 120, self.entry),
            "feed_payloads": self.with_copies(
                self.numbered("payload_seq", 90, self.poll)
            ),
            "api_responses": self.with_copies(
                self.numbered("payload_seq", 60, self.search)
            ),
            "provider_archive": self.with_copies(
                self.numbered("seq", 2500, self.archived)
            ),
        }

    def numbered(self, key_column, count, row_factory):
        rows = []
        for index in range(count):
            fetched_at = PERIOD_START + timedelta(
                days=index * 70 // count * 2, microseconds=250_000
            )
            run_metadata = {"run_seq": index * 7 // count, "fetched_at": fetched_at}
            rows.append({key_column: 3 * index + 1, **run_metadata, **row_factory()})
        return self.random.sample(rows, count)

    def with_copies(self, rows):
        return rows + self.random.choices(rows, k=len(rows) // 4)

    def maybe(self, value):
        return None if self.random.random() < 0.1 else value

    def text(self, max_words):
        sentiment_words = [*VALENCES, *MODIFIERS, *MODIFIERS, "GOOD", "(Bad)", "NAÏVE!"]
        pools = [
            self.NAMES,
            self.FILLERS,
            self.FILLERS,
            sentiment_words,
            sentiment_words,
            sentiment_words,
        ]
        words = [
            self.pick(self.pick(pools))
            for _ in range(self.random.randint(1, max_words))
        ]
        return "".join(word + self.pick("     \n\t\u2003") for word in words)

    def url(self, lowest=0):
        article_id = self.random.randrange(lowest, lowest + 150)
        return self.pick(
            [f"https://news.example/{article_id}"] * 7 + [f"live/{lowest}", "", None]
        )

    def time(self):
        boundary_time = self.pick([PERIOD_START, RECENT_START, PERIOD_END]) + self.pick(
            [-SECOND, 0 * SECOND, SECOND]
        )
        cluster_start = self.pick(
            [PERIOD_START, datetime(2024, 11, 2), datetime(2024, 12, 29)]
        )
        clustered_time = cluster_start + timedelta(hours=3 * self.random.randrange(40))
        return self.pick([clustered_time] * 8 + [boundary_time, datetime(1970, 1, 1)])

    def stored(self):
        links = "".join(
            f' <a href="{self.url() or ""}">x</a>' for _ in range(self.pick([0, 1, 3]))
        )
        return {
            "source": self.pick(self.SOURCES),
            "title": self.maybe(self.pick(self.titles)),
            "url": self.url(),
            "published_at": self.time(),
            "content": self.maybe(
                self.pick(["", "\r\n", self.text(14), self.text(14)]) + links
            ),
            "politician": self.pick(["Orm"] * 5 + ["Balik"] * 2 + ["Mixed", "Retired"]),
            "sentiment": self.pick(
                ["positive", "negative"] * 4 + ["neutral", "Good", None, None]
            ),
        }

    def collected(self):
        channel = self.pick(["feed"] * 5 + ["api"] * 5 + ["mail"])
        return {
            "channel": channel,
            "source": self.pick(self.SOURCES),
            "title": self.pick([self.pick(self.titles), self.text(5), "", "Orm live"]),
            "url": self.url(lowest=100),
            "published_raw": self.pick(self.RAW_DATES),
            "content": self.text(8),
            "politician": (
                self.maybe(self.pick(ROSTER.names)) if channel == "api" else None
            ),
        }

    def entry(self):
        content_variants = [
            self.maybe({"value": self.pick([None, "", " ", self.text(6)])})
            for _ in "ab"
        ]
        return {
            "feed_url": self.pick(self.FEEDS),
            "title": self.maybe(self.pick(self.titles)),
            "link": self.maybe(f"\u00a0{self.url() or ''}\n"),
            "published": self.pick(self.FEED_DATES),
            "summary": self.maybe(self.text(6)),
            "content": self.pick([None, [], content_variants, content_variants]),
        }

    def poll(self):
        articles = [
            (
                self.text(4),
                self.url(lowest=100) or "",
                self.pick(self.FEED_DATES),
                self.text(6),
            )
            for _ in range(self.pick([0, 1, 5, 9]))
        ]
        atom_entries = [
            f"<entry><title><![CDATA[{title}]]></title><link rel='self' href='x'/>"
            f"<link href={quoteattr(link)}/><published>{published or ''}</published>"
            f"<content type='html'>{text} R&D&nbsp;&#233;&amp;lt;</content></entry>"
            for title, link, published, text in articles
        ]
        body = self.pick(
            [
                make_rss(*[item(*article) for article in articles]),
                f"<feed>{''.join(atom_entries)}</feed>",
            ]
        )
        malformed_bodies = [
            None,
            "",
            "<html><p>Bad gateway</html>",
            body[: len(body) * 2 // 3],
        ]
        return {
            "feed_url": self.pick(self.FEEDS),
            "body": self.pick([body] * 6 + malformed_bodies),
        }

    def search(self):
        def make_result():
            fields = {
                "source": self.maybe(self.pick(self.SOURCES)),
                "title": self.maybe(self.pick(self.titles)),
                "url": self.url(lowest=100),
                "published_at": self.pick(self.RAW_DATES),
                "description": self.maybe(self.text(6)),
            }
            return self.maybe(
                {name: value for name, value in fields.items() if self.maybe(True)}
            )

        body = make_response_body(
            *[make_result() for _ in range(self.pick([0, 1, 3, 3, 3, 3, 8, 100]))]
        )
        malformed_bodies = [
            None,
            "<html>",
            "{}",
            '{"data":null}',
            '{"data":{}}',
            body[:-1],
            body + "]}",
        ]
        return {
            "politician": self.pick([*ROSTER.names, "Retired"]),
            "month_start": date(2024, self.pick([8, 9, 9, 10]), 1),
            "status": self.pick([200] * 9 + [503]),
            "body": self.pick([body] * 14 + malformed_bodies),
        }

    def archived(self):
        month_boundary = datetime(2025, 2, 1) - self.pick([SECOND, 0 * SECOND])
        return {
            "source": self.maybe(self.pick(self.SOURCES)),
            "title": self.maybe(self.pick(self.titles)),
            "url": self.url(lowest=60),
            "published_at": self.maybe(self.pick([self.time()] * 9 + [month_boundary])),
            "description": self.maybe(self.pick([self.text(6), "orm"])),
            "lang": self.pick(["en"] * 5 + ["ru", "EN", "de", None]),
        }
