"""Check the sentiment rules against hand-computed valence sums and a reference scorer."""

import math
import random
from decimal import Decimal

import pytest

from pressgauge.operators.sentiment import label, score
from pressgauge.operators.sentiment_full import score_full_rules
from pressgauge.plans import scoring
from pressgauge.sources.tables import Tables
from tests.compare import evaluate_expression, to_records, rows, read_table_records
from tests.plain_scorer import HEDGES, IDIOMS, ReferenceScorer
from tests.samples import MODIFIERS, VALENCES, make_df, write_tables

SHARED_VALENCE_SUMS = {
    None: 0,
    "A routine day!!!": 0,
    "A great success.": 5.5,
    "A terrible crisis.": -5.5,
    "Not good.": 2 * -0.74,
    "Very good!": 2 + 0.293 + 0.292,
    "barely so bad": -2 - 0.293 + 0.293 * 0.95,
    "not very good": (2 + 0.293) * -0.74,
    "very not good": 2 * -0.74 - 0.293 * 0.95,
    "not a b c d good": 2 * -0.74,
    "not one two three good": 2,
    "barely fine": 0.2 - 0.293,
    "GOOD day": 2 + 0.733,
    "GOOD DAY": 2,
    "GOOD 24": 2 + 0.733,
    "so NAÏVE": -1.1 - 0.733 - 0.293,
    "Good but terrible but great": 2 * 0.5 + (-2.5 + 3) * 1.5,
    "good bad !!!": 0,
    "good !!!!!! ?": 2 + 4 * 0.292,
    "bad ???": -2 - 3 * 0.18,
    "bad ????": -2 - 0.96,
    "word " * 30_000 + "great": 3,
}
BASIC_VALENCE_SUMS = {
    "(good), 'well-run'...": 2 + 1.7,
    ":-) very OKAY day": 0,
    "kind of good": 2.4 + 2,
    "good and not good": 2 + 2 * -0.74,
}
FULL_VALENCE_SUMS = {
    "(good) good... 'great well-run, success?!?": 3 + 2.5 + 0.292 + 2 * 0.18,
    "well :-)": 2.2,
    "VERY good day": 2 + 0.293 + 0.733,
    "it wouldn't be good": 2 * -0.74,
    "it is kind of good": 2 - 0.293,
    "never so good": (2 + 0.293) * 1.5,
    "never this very good": (2 + 0.293) * 1.25,
    "the least good": 2 * -0.74,
    "at least good": 2,
    "it was the bomb": 3,
    "the kiss of death": -1.5,
    "good and not good": 2 + 2,
}


@pytest.mark.parametrize(
    "scorer, sums",
    [
        (score, SHARED_VALENCE_SUMS | BASIC_VALENCE_SUMS),
        (score_full_rules, SHARED_VALENCE_SUMS | FULL_VALENCE_SUMS),
    ],
    ids=["basic", "full"],
)
def test_compound_scores(spark, empty_dir, scorer, sums):
    news_df = make_df(
        spark, "news", [{"title": None, "content": text} for text in sums]
    )
    scores = to_records(
        scorer(news_df, Tables(spark, empty_dir).vocabulary()).orderBy("id")
    )
    assert dict(zip(sums, (row["compound"] for row in scores), strict=True)) == {
        text: round(total / math.sqrt(total * total + 15), 4)
        for text, total in sums.items()
    }


def test_lexicon_loads_from_tab_separated_word_list(spark, tmp_path):
    path = tmp_path / "words.txt"
    path.write_bytes(
        b'ok\t1.6\t0.6\t[1, 2]\r\n:"(\t-2.2\t0.4\t[-2]\r\nok\t1.2\t0.4\t[1]\r\n\r\n'
    )
    lexicon_df = Tables(spark, "", {"lexicon": str(path)}).read("lexicon")
    assert rows(lexicon_df) == [(':"(', Decimal("-2.2")), ("ok", Decimal("1.2"))]


def test_neutral_thresholds_are_inclusive(spark):
    cases = {
        "0.2001": "positive",
        "0.2": "neutral",
        "-0.2": "neutral",
        "-0.2001": "negative",
    }
    assert (
        evaluate_expression(spark, lambda text: label(text.cast("double")), cases)
        == cases
    )


def assert_full_rules_match_plain_python(spark, data_dir):
    scorer = ReferenceScorer(data_dir)
    expected = {
        row["id"]: scorer.compound(f"{row['title'] or ''} {row['content'] or ''}")
        for row in read_table_records(data_dir, "news")
    }
    actual = {
        row[0]: row[1]
        for row in rows(scoring.sentiment_score_full_rules(spark, data_dir))
    }
    assert actual == expected


def test_full_rules_match_reference_scorer(spark, data_dir):
    assert_full_rules_match_plain_python(spark, data_dir)


def test_full_rules_match_reference_on_random_special_cases(spark, tmp_path):
    phrases = [
        *(
            *VALENCES,
            *MODIFIERS,
            *IDIOMS,
            *HEDGES,
            "never so",
            "never this",
            "at least",
            "least",
        ),
        *(
            "but",
            "VERY",
            "BAD!",
            "'good",
            "good?!",
            "won't",
            "x",
            "x!",
            "--",
            "and",
            "Kind Of",
        ),
    ]
    rng = random.Random(11)
    news = [{"content": " ".join(rng.choices(phrases, k=7))} for _ in range(3000)]
    assert_full_rules_match_plain_python(spark, write_tables(tmp_path, news=news))


def test_full_rules_match_reference_on_informal_text_with_phrase_table(
    spark, sample_dir, tmp_path
):
    for name in ("lexicon", "modifier_words", "scorer_phrases"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sample_dir}/{name}.parquet")
    (tmp_path / "news.parquet").symlink_to(f"{sample_dir}/opinion_articles.parquet")
    assert_full_rules_match_plain_python(spark, str(tmp_path))


def test_basic_and_full_rules_mostly_agree_on_ordinary_text(spark, sample_dir):
    basic_labels, full_labels = (
        {row["id"]: row["sentiment"] for row in to_records(query(spark, sample_dir))}
        for query in (scoring.sentiment_score, scoring.sentiment_score_full_rules)
    )
    assert (
        0.9
        < sum(basic_labels[id_] == full_labels[id_] for id_ in basic_labels)
        / len(basic_labels)
        < 1
    )
