"""Unit tests for text, time and mention column expressions."""

import sys
from datetime import date, datetime, timedelta, timezone

import pytest
import regex
from pyspark.sql import functions as F

from pressgauge import Period, Politician, Roster
from pressgauge.functions import mentions, text, times, urls
from pressgauge.roster import MAX_POLITICIANS
from tests.compare import evaluate_expression
from tests.samples import ROSTER, make_df

SAMPLE_TIMESTAMP = datetime(2024, 9, 5, 10, 20, 30)


def test_whitespace_matches_unicode_property():
    all_characters = "".join(map(chr, range(sys.maxunicode)))
    assert list(text.WHITE_SPACE) == regex.findall(r"\p{White_Space}", all_characters)


def test_strip_and_headline(spark):
    strip_cases = {" \t A  b\n　": "A  b", "​é\x1f": "​é\x1f", " ": "", None: None}
    assert evaluate_expression(spark, text.strip, strip_cases) == strip_cases
    headline_cases = {"\tÉtat  \nMAJOR ": "état major", " \n": None, None: None}
    assert evaluate_expression(spark, text.headline, headline_cases) == headline_cases


def test_headline_terms_split_on_non_letters(spark):
    cases = {
        "Pro-BLOC talks2day: план, the café": ["bloc", "talks", "план", "café"],
        None: None,
    }
    assert evaluate_expression(spark, text.headline_terms, cases) == cases


def test_collected_time_never_applies_utc_offset(spark):
    valid_suffixes = ["Z", "ZZ", "", ".123Z", "+03:00", ".5-05:00", "+junk", "."]
    invalid_suffixes = ["-05:00", "z", "Z+03:00", " ", "\n", "0"]
    invalid_timestamps = [
        *(
            "2024-02-30T00:00:00",
            "2024-09-05T24:00:00",
            "2024-09-05T23:59:60",
            "24-09-05T10:20:30",
        ),
        *(
            "0000-01-01T00:00:00",
            "2024-09-05 10:20:30",
            "2024-09-05T10:20",
            "2024-09-05",
            "",
            None,
        ),
    ]
    cases = {
        **{
            f"2024-09-05T10:20:30{suffix}": SAMPLE_TIMESTAMP
            for suffix in valid_suffixes
        },
        **{f"2024-09-05T10:20:30{suffix}": None for suffix in invalid_suffixes},
        **dict.fromkeys(invalid_timestamps),
        "2024-9-5t1:2:3": datetime(2024, 9, 5, 1, 2, 3),
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
    }
    assert evaluate_expression(spark, times.collected_time, cases) == cases


def test_feed_time_converts_to_utc(spark):
    invalid_timestamps = [
        *(
            None,
            "",
            "yesterday",
            "2024-09-05",
            "2024-09-05 10:20:30",
            "2024-13-05T10:20:30Z",
        ),
        *(
            "Thu, 31 Sep 2024 10:20:30 GMT",
            "05 Sep 24 10:20:30 GMT",
            "05 Sep 2024 10:20:30",
        ),
        *(
            "05 Sep 2024 24:00:00 GMT",
            "05 Foo 2024 10:20:30 GMT",
            "05 Sep 2024 10:20:30 CET",
        ),
    ]
    cases = {
        "Thu, 05 Sep 2024 13:20:30 +0300": SAMPLE_TIMESTAMP,
        "Thu, 05 Sep 2024 05:20:30 EST": SAMPLE_TIMESTAMP,
        "Mon,  5 sep 2024 03:20:30 pdt": SAMPLE_TIMESTAMP,
        "05 Sep 2024 10:20 UT": SAMPLE_TIMESTAMP.replace(second=0),
        "2024-09-05T10:20:30": SAMPLE_TIMESTAMP,
        "2024-09-05T10:20:30.999Z": SAMPLE_TIMESTAMP,
        "2024-09-05T04:50:30-05:30": SAMPLE_TIMESTAMP,
        "2024-09-05T13:20+0300": SAMPLE_TIMESTAMP.replace(second=0),
        "1969-12-31T23:59:59.9Z": datetime(1969, 12, 31, 23, 59, 59),
        **dict.fromkeys(invalid_timestamps),
    }
    assert evaluate_expression(spark, times.feed_time, cases) == cases


def test_page_address_normalizes_url_variants(spark):
    cases = {
        " HTTPS://www.News.example/a/?ref=rss&utm_medium=feed#top": "news.example/a",
        "http://news.example/a/?utm_source=x&id=7&gclid=1&page=2": "news.example/a?id=7&page=2",
        "news.example/a?pref=1": "news.example/a?pref=1",
    }
    assert evaluate_expression(spark, urls.page_address, cases) == cases


def test_calendar_fields_are_utc(spark):
    def format_calendar_fields(column):
        timestamp = column.cast("timestamp")
        parts = [
            times.utc_day(timestamp),
            times.utc_hour(timestamp),
            times.utc_month(timestamp),
        ]
        return F.concat_ws(" ", *parts, times.format_iso_timestamp(timestamp))

    cases = {
        "2024-10-01T00:00:00Z": "2024-10-01 0 2024-10 2024-10-01T00:00:00Z",
        "1969-12-31T23:59:59.5Z": "1969-12-31 23 1969-12 1969-12-31T23:59:59Z",
    }
    assert evaluate_expression(spark, format_calendar_fields, cases) == cases


def test_mentions_match_whole_words_in_roster_order(spark):
    cases = {
        "orm's plan, orm again": ["Orm"],
        "storm, then orm": ["Orm"],
        "yu \ntaren meets balik and orm": ["Orm", "Balik", "Yu"],
        '<a href="/balik-visit">yu ta</a>': ["Balik", "Yu"],
        "yu, yutaren, yu tar, orm_x, orm2, éorm, ormы, örm": [],
    }
    assert (
        evaluate_expression(
            spark, lambda column: mentions.find_mentions(column, ROSTER), cases
        )
        == cases
    )


def test_find_mentions_matches_python_regex(spark):
    patterns = [
        *(
            "ek|eck",
            "ec?k",
            "ec*k",
            "ec{0,1}k",
            "(?:ek|eck)e",
            "e(?:k|ck)",
            "e(?:k)|neck",
            "eck+",
        ),
        *(
            r"ek\(|ne\)?ck",
            "ek[(]|eck[)]?",
            r"ek\s+(?:(?:e|n)e|ck)",
            "пут(?:ин|ина)",
            r"\w+ck",
        ),
    ]
    roster = Roster(Politician(pattern, pattern, pattern) for pattern in patterns)
    cases = {
        text: [
            pattern for pattern in patterns if regex.search(rf"\b(?:{pattern})\b", text)
        ]
        for text in [
            "ek",
            "eck",
            "eke",
            "neck",
            "ecke",
            "eckk",
            "ek  ne",
            "у путина",
            "путь",
            "",
        ]
    }
    assert (
        evaluate_expression(
            spark, lambda column: mentions.find_mentions(column, roster), cases
        )
        == cases
    )


def test_keywords_are_matched_literally(spark):
    roster = Roster(
        [Politician("Jay", "jay", '"J.  Ré"'), Politician("Blank", "blank", '""')]
    )
    cases = {"by j.\tré!": ["Jay"], "by jo ré": [], "j. rés": [], "": []}
    assert (
        evaluate_expression(
            spark, lambda column: mentions.find_keyword_matches(column, roster), cases
        )
        == cases
    )


@pytest.mark.parametrize(
    "names", [["Orm", "Orm"], ["Mixed"], range(MAX_POLITICIANS + 1)]
)
def test_invalid_roster_raises_value_error(spark, names):
    politicians_df = make_df(
        spark, "politicians", [{"politician": str(name)} for name in names]
    )
    with pytest.raises(ValueError):
        Roster.from_table(politicians_df)


def test_period_months():
    period = Period(datetime(2024, 11, 30, 5), datetime(2025, 1, 1))
    assert period.months() == [date(2024, 11, 1), date(2024, 12, 1), date(2025, 1, 1)]
    expected_end = datetime(2025, 2, 1) - timedelta(microseconds=1)
    assert period.whole_months() == Period(datetime(2024, 11, 1), expected_end)
    assert Period(datetime(2025, 2, 1), datetime(2025, 1, 15)).months() == []


def test_period_converts_time_zones_to_utc():
    local_time = datetime(2024, 10, 1, 1, tzinfo=timezone(timedelta(hours=3)))
    assert Period(local_time, local_time).months() == [date(2024, 9, 1)]


def test_patterns_support_named_and_numbered_capture_groups(spark):
    patterns = {"Zeq": r"zeq\s+(?<g>lu|luvanor)", "Bo": r"(?<g>bo)\k<g>"}
    patterns |= {"Ana": r"(a)n\1", "Orm": "(o)rm"}
    roster = Roster(
        [Politician(name, pattern, name) for name, pattern in patterns.items()]
    )
    lower_text = "zeq luvanor, bobo, ana, orm"
    matches = evaluate_expression(
        spark, lambda column: mentions.find_mentions(column, roster), [lower_text]
    )
    remaining_text = evaluate_expression(
        spark, lambda column: mentions.remove_mentions(column, roster), [lower_text]
    )
    assert (matches[lower_text], remaining_text[lower_text]) == (
        [*patterns],
        " ,  ,  ,  ",
    )


def test_sentences_do_not_split_at_initials_titles_or_decimals(spark):
    sentences = [
        "Orm hailed the U.S. deal as a great success.",
        'Mr. Yu said "3.5!"',
        "No?!",
        "End",
    ]
    full_text = " ".join(sentences) + "\nof it."
    assert evaluate_expression(spark, text.sentences, [full_text]) == {
        full_text: [*sentences, "of it."]
    }
