"""Test queries on small synthetic datasets against hand-computed results."""

from datetime import date, datetime

import pytest

from pressgauge import Period
from pressgauge.plans import collecting, insights, reporting, scoring, storing
from tests.compare import assert_same_rows, rows
from tests.samples import (
    PERIOD_END,
    RECENT_START,
    SECOND,
    PERIOD_START,
    make_response_body,
    write_tables,
)

# SEP_1 is a Sunday, DEC_16 a Monday, DEC_31 a Tuesday, and JAN_1 and JAN_15 are Wednesdays.
SEP_1 = date(2024, 9, 1)
DEC_16 = date(2024, 12, 16)
DEC_31 = date(2024, 12, 31)
JAN_1 = date(2025, 1, 1)
JAN_15 = date(2025, 1, 15)
OCT_1 = date(2024, 10, 1)
AUTUMN_PERIOD = Period(PERIOD_START, datetime(2024, 10, 2))

# The first and last rows are one second outside the period. 31 December has only a Mixed article.
NEWS_ROWS = [
    dict(
        zip(["published_at", "source", "politician", "sentiment", "title", "url"], row)
    )
    for row in [
        (PERIOD_START - SECOND, "", "Gone", "Good", "Orm", "a"),
        (PERIOD_START, "B", "Orm", "positive", "Orm  Talks", "b"),
        (RECENT_START - SECOND, "A", "Orm", "negative", "orm talks ", "a"),
        (RECENT_START, "A", "Balik", "negative", "Balik: bad, bad crisis", None),
        (datetime(2024, 12, 31, 23), "B", "Mixed", "neutral", "Orm and Balik", ""),
        (
            datetime(2025, 1, 1),
            "Daily",
            "Orm",
            "positive",
            "Orm: good wheat talks, Balik",
            "b",
        ),
        (PERIOD_END, "Daily", "Orm", None, "Orm: great wheat", "a"),
        (PERIOD_END + SECOND, "A", "Yu", "positive", "Yu Ta", None),
    ]
]
COLLECTED_ARTICLES = [
    dict(zip(["channel", "url", "title", "published_raw", "fetched_at"], row))
    for row in [
        ("feed", "a", "Orm", "2024-09-05T10:00:00Z", datetime(2024, 9, 6)),
        (
            "feed",
            "n",
            "Orm and Balik",
            "2024-09-05T10:00:00+03:00",
            datetime(2024, 9, 8),
        ),
        ("api", "n", "Balik in a storm", "2024-09-05", datetime(2024, 9, 7)),
        ("api", "m", "A storm", None, datetime(2024, 9, 7)),
        ("api", None, "Orm", "2024-09-07T00:00:01", datetime(2024, 9, 7)),
    ]
]
RESPONSES = [
    {"body": make_response_body({"title": "first"}, {"title": "second"})},
    {"politician": "Balik", "status": 500},
    {
        "politician": "Yu",
        "month_start": OCT_1,
        "body": make_response_body(),
        "run_seq": 1,
    },
    {
        "payload_seq": 1,
        "body": make_response_body({"title": "first"}, {"title": "second"}),
    },
]
CHANNEL_ENTRIES = [
    {"title": "next run", "published": "2024-09-05T10:00:00Z", "run_seq": 2},
    {"title": "undated"},
    {"title": "same run", "published": "2024-09-05T10:00:00Z"},
]
# 101 matches with the same timestamp (one over the result limit), then one at the end of October.
ARCHIVED_ARTICLES = [{"title": "Orm", "url": "a"}] + [
    {"title": "Orm", "url": "x"}
] * 100
ARCHIVED_ARTICLES += [
    {"title": "yu  taren", "published_at": datetime(2024, 10, 31, 23, 59, 59)}
]
ARCHIVED_ARTICLES += [
    {"seq": 1, **ARCHIVED_ARTICLES[0]},
    {"title": "Yu Ta"},
    {"title": "Balik", "lang": "EN"},
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    landing_tables = {
        "api_responses": RESPONSES,
        "feed_entries": CHANNEL_ENTRIES,
        "provider_archive": ARCHIVED_ARTICLES,
    }
    return write_tables(
        tmp_path_factory.mktemp("few"),
        news=NEWS_ROWS,
        raw_articles=COLLECTED_ARTICLES,
        **landing_tables,
    )


def query_case(query, expected, where="true", columns="*", **query_kwargs):
    return pytest.param(
        query, query_kwargs, where, columns.split(), expected, id=query.__name__
    )


ORM_FILTER = "politician = 'Orm'"
REPORTS = [
    query_case(
        reporting.daily_mentions,
        [
            (DEC_31, "Orm", 0),
            (DEC_31, "Balik", 0),
            (DEC_31, "Yu", 0),
            (DEC_31, "Mixed", 1),
        ],
        "day = '2024-12-31' OR day < '2024-09-01'",
    ),
    query_case(
        reporting.mentions_stacked,
        [
            (SEP_1, None, None),
            (DEC_16, None, None),
            (DEC_31, 2 / 3, 1.0),
            (JAN_1, 2 / 3, 1.0),
        ]
        + [(JAN_15, 2 / 3, 2 / 3)],
        "politician = 'Balik'",
        "day band_bottom band_top",
    ),
    query_case(
        reporting.mentions_cumulative,
        [(SEP_1, 1), (DEC_16, 2), (DEC_31, 2), (JAN_1, 3), (JAN_15, 4)],
        ORM_FILTER,
        "day running_total",
    ),
    query_case(
        reporting.monthly_mentions,
        [("2024-09", "Orm", 1), ("2024-12", "Orm", 1), ("2024-12", "Balik", 1)]
        + [("2025-01", "Orm", 2)],
        "articles > 0",
    ),
    query_case(
        reporting.weekday_profile,
        [(1, "Monday", 1), (2, "Tuesday", 0), (3, "Wednesday", 2), (4, "Thursday", 0)]
        + [(5, "Friday", 0), (6, "Saturday", 0), (7, "Sunday", 1)],
        ORM_FILTER,
        "weekday_no weekday articles",
    ),
    query_case(
        reporting.hourly_profile,
        [(0, 2), (11, 1), (12, 1), (23, 0)],
        ORM_FILTER,
        "hour articles",
    ),
    query_case(
        reporting.recent_heatmap,
        [(1, "12-16", 0), (2, "12-31", 0), (3, "01-01", 1), (4, "01-15", 1)],
        ORM_FILTER,
        "day_no day_label articles",
    ),
    query_case(
        reporting.sentiment_rolling,
        [
            (SEP_1, 1, 0, None, None),
            (DEC_16, 0, 2, None, None),
            (JAN_1, 1, 0, 2 / 3, 2 / 3),
        ],
    ),
    query_case(
        reporting.top_sources,
        [("A", "Mixed", 1, 0), ("B", "Mixed", 2, 1), ("Daily", "Mixed", 3, 0)],
        "politician IN ('Mixed', 'Gone')",
    ),
    query_case(
        reporting.top_sources_sentiment,
        [("A", 1, 0, 2), ("B", 2, 1, 0), ("Daily", 3, 1, 0)],
    ),
]
INSIGHTS_CASES = [
    query_case(
        insights.co_mentions,
        [
            ("2024-12", "Orm", "Balik", 1, 0, 0, 1 / 3),
            ("2025-01", "Orm", "Balik", 1, 1, 0, 1 / 2),
        ],
    ),
    query_case(
        insights.weekly_share_of_voice,
        [(date(2024, 8, 26), 1, 1.0, None), (DEC_16, 1, 0.5, None)]
        + [(date(2024, 12, 30), 2, 0.5, None), (date(2025, 1, 13), 1, 1.0, None)],
        ORM_FILTER,
        "week_start sources share previous_share",
    ),
    query_case(
        insights.coverage_cube,
        [
            (6, "all", "all", "Orm", 4, 2, 0, 1, 1),
            (7, "all", "all", "all", 6, 2, 1, 2, 1),
        ],
        "articles > 3",
    ),
    query_case(
        insights.rising_headline_terms,
        [("Orm", "wheat", 1, 2, 0, (3 / 1) / (3 / 3))],
    ),
    query_case(
        insights.syndicated_headlines,
        [("orm talks", 2, 2, "B", PERIOD_START, 106 * 86_400 + 12 * 3600 - 1)],
    ),
    query_case(
        insights.regional_coverage,
        [("North", "Orm", 2, 1, 1.0, 1.0), ("unknown", "Orm", 2, 2, 0.5, 0.0)],
        ORM_FILTER,
    ),
    query_case(
        scoring.rescore_impact,
        [
            ("positive", "neutral", 0.5),
            ("positive", "positive", 0.5),
            ("negative", "neutral", 1.0),
        ]
        + [("unscored", "positive", 1.0)],
        ORM_FILTER,
        "old_sentiment new_sentiment share",
    ),
    query_case(
        scoring.weightiest_words,
        [("Balik", "bad", "negative", 1, 2, 1, -4.0)]
        + [("Balik", "crisis", "negative", 2, 1, 1, -3.0)],
        "politician = 'Balik'",
    ),
]
COLLECTING_CASES = [
    query_case(
        collecting.union_channels,
        [(1, "same run"), (2, "first"), (3, "second"), (4, "next run")],
        columns="arrival_no title",
    ),
    query_case(
        collecting.api_backfill_counts,
        [("Orm", SEP_1, 1, 0, 2), ("Balik", SEP_1, 1, 1, 0), ("Yu", SEP_1, 0, 0, 0)]
        + [("Orm", OCT_1, 0, 0, 0), ("Balik", OCT_1, 0, 0, 0), ("Yu", OCT_1, 1, 0, 0)],
        period=AUTUMN_PERIOD,
    ),
    query_case(
        collecting.api_backfill_gaps,
        [(1, "Balik", SEP_1, "failed", 2), (1, "Yu", SEP_1, "missing", None)],
    ),
    query_case(
        collecting.archive_keyword_search,
        [("Orm", rank, rank) for rank in range(1, 101)] + [("Yu", 1, 102)],
        columns="politician result_rank seq",
        period=AUTUMN_PERIOD,
    ),
    query_case(
        collecting.archive_recall,
        [("Orm", SEP_1, 101, 1, 1, 1 / 101), ("Yu", OCT_1, 1, 0, 0, 0.0)],
        "matches > 0",
    ),
    query_case(
        collecting.date_cleaning_audit,
        [
            ("clean", 1),
            ("offset_lost", 2),
            ("unreadable", 3),
            ("missing", 4),
            ("future", 5),
        ],
        columns="outcome example_seq",
    ),
    query_case(collecting.channel_overlap, [("Daily", 1, 1, 1, 1)]),
    query_case(
        storing.ingest_funnel,
        [("feed", "Daily", 2, 0, 1, 1, 0), ("api", "Daily", 3, 1, 0, 0, 2)],
    ),
    query_case(storing.mention_near_misses, [("Orm", "storm", 2, 1, 3)]),
    query_case(
        storing.store_audit,
        [("repeated_url", 3, 3), ("missing_url", 3, 4), ("missing_source", 1, 1)]
        + [("missing_text", 8, 1), ("unknown_label", 1, 1), ("unknown_sentiment", 1, 1)]
        + [("unscored", 1, 7), ("future_date", 1, 8)],
    ),
]


@pytest.mark.parametrize(
    "query, arguments, where, columns, expected",
    REPORTS + INSIGHTS_CASES + COLLECTING_CASES,
)
def test_query_returns_expected_rows(
    spark, folder, query, arguments, where, columns, expected
):
    assert_same_rows(
        rows(query(spark, folder, **arguments).filter(where).select(columns)), expected
    )


def test_top_sources_zero_fills_labels_used_only_by_other_sources(spark, tmp_path):
    news = [{"source": f"S{n:02}"} for n in range(20)] + [
        {"source": "Z", "politician": "Gone"}
    ]
    top_sources_df = reporting.top_sources(spark, write_tables(tmp_path, news=news))
    expected = [(f"S{n:02}", "Gone", n + 1, 0) for n in range(20)]
    assert rows(top_sources_df.filter("politician = 'Gone'")) == expected


def test_spike_threshold_is_twice_the_trailing_two_week_mean(spark, tmp_path):
    day_source_pairs = [(1, "A")] * 28 + [(15, "B"), (15, "A")] * 2 + [(16, "A")] * 2
    news = [
        {"published_at": datetime(2024, 9, day), "source": source}
        for day, source in day_source_pairs
    ]
    spikes_df = insights.coverage_spikes(spark, write_tables(tmp_path, news=news))
    assert rows(spikes_df) == [(date(2024, 9, 15), "Orm", 4, 2.0, "A")]


def test_tone_bias_compares_source_with_all_other_sources(spark, tmp_path):
    labels = [("A", "positive")] * 4 + [
        ("A", "neutral"),
        ("B", "negative"),
        ("C", "neutral"),
    ]
    news = [
        {"source": source, "sentiment": label}
        for source, label in [*labels, ("A", None)]
    ]
    bias_df = insights.source_tone_bias(spark, write_tables(tmp_path, news=news))
    assert rows(bias_df) == [("A", "Orm", 5, 0.8, -0.5, "kinder")]


def test_sentiment_after_abbreviation_is_attributed_to_mentioned_politician(
    spark, tmp_path
):
    news = [
        {
            "content": "Orm hailed the U.S. deal as a great success. Mr. Balik sees a crisis."
        }
    ]
    tone_df = scoring.mention_tone(spark, write_tables(tmp_path, news=news))
    assert rows(tone_df.drop("month")) == [
        ("Balik", 1, 0, 1, -0.6124),
        ("Orm", 1, 1, 0, 0.8176),
    ]
