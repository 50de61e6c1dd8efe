"""Test ML models for accuracy on held-out articles and against exact solutions where available."""

import logging
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import product
from statistics import mean

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from pressgauge import execution
from pressgauge.learning import text_model, word_sums
from pressgauge.learning.topics import NO_TOPIC, TopicSettings, assign_topics
from pressgauge.plans import models
from pressgauge.sources.versions import current_path
from tests.compare import assert_same_rows, to_records, rows, read_table_records
from tests.samples import PERIOD_END, ROSTER, PERIOD_START, make_df, write_tables

SPLIT_DATE = datetime(2024, 12, 15)
AFTER_SPLIT_FIELDS = {"published_at": datetime(2025, 1, 1)}


def names(data_dir):
    politicians = sorted(
        read_table_records(data_dir, "politicians"), key=lambda row: row["entity_seq"]
    )
    return [row["politician"] for row in politicians]


@pytest.mark.parametrize(
    "query, label, margin",
    [
        (models.learned_sentiment, "sentiment", 0.25),
        (models.learned_subject, "politician", 0.15),
    ],
)
def test_classifiers_beat_majority_class_baseline(
    spark, data_dir, caplog, query, label, margin
):
    news = read_table_records(data_dir, "news")
    valid_labels = (
        {row[label] for row in news} - {None}
        if label == "sentiment"
        else names(data_dir)
    )
    train_labels = {
        r["id"]: r[label]
        for r in news
        if r[label] in valid_labels and r["published_at"] < SPLIT_DATE
    }
    with caplog.at_level(logging.INFO, "pressgauge"):
        predictions = rows(query(spark, data_dir))

    non_training_rows = sorted(
        (row["id"], row[label]) for row in news if row["id"] not in train_labels
    )
    assert [row[:2] for row in predictions] == non_training_rows
    assert {row[2] for row in predictions} <= set(train_labels.values())
    assert all(0 <= row[3] <= 1 for row in predictions)
    if len(train_labels) >= 2000:
        ((majority_label, _),) = Counter(train_labels.values()).most_common(1)
        held_out = [row for row in predictions if row[1] in valid_labels]
        accuracy = mean(row[1] == row[2] for row in held_out)
        assert accuracy >= mean(row[1] == majority_label for row in held_out) + margin
        assert (
            f"accuracy {accuracy:.3f} on {len(held_out)} held-out rows" in caplog.text
        )


def test_empty_training_set_yields_no_predictions(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, news=[{"sentiment": "positive", **AFTER_SPLIT_FIELDS}, {}]
    )
    assert models.learned_sentiment(spark, data_dir).isEmpty()


def test_subject_classifier_ignores_politician_names(spark, tmp_path):
    train_rows = [
        {"title": "Orm on steel"},
        {"title": "Yu Taren on wheat", "politician": "Yu"},
    ] * 3
    titles = ["Orm: steel", "Yu Taren: steel", "Orm: wheat", "Balik: wheat"]
    data_dir = write_tables(
        tmp_path, news=train_rows + [{"title": t, **AFTER_SPLIT_FIELDS} for t in titles]
    )
    predictions = [row[2:] for row in rows(models.learned_subject(spark, data_dir))]
    assert predictions[0] == predictions[1] and predictions[2] == predictions[3]
    assert [predictions[0][0], predictions[2][0]] == ["Orm", "Yu"]


def test_saved_model_predicts_new_articles(spark, tmp_path):
    examples = [("sun", "positive")] * 3 + [("rain", "negative")] * 2
    news_df = make_df(
        spark, "news", [{"title": text, "sentiment": label} for text, label in examples]
    )
    always_true, title = F.lit(True), F.col("title")
    text_model.train_and_predict(
        news_df, title, "sentiment", always_true, always_true, str(tmp_path)
    )

    model_df = spark.read.parquet(current_path(spark, str(tmp_path)))
    unseen_df = make_df(spark, "news", [{"title": "Rain, rain"}, {"title": ""}])
    rain_prediction, blank_prediction = rows(
        text_model.predict(unseen_df, title, model_df, ["id"])
    )
    assert rain_prediction[1] == "negative"
    assert blank_prediction[1:] == ("positive", pytest.approx(0.6, abs=1e-5))


def test_rare_word_determines_prediction_when_model_exceeds_broadcast_limit(
    spark, monkeypatch, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    counts = {
        "": (10**12, 10**12),
        "the": (10**12, 10**12),
        "rare": (2, 0),
        "odd": (0, 2),
    }
    model_rows = [
        (word, a + b, {"negative": a, "positive": b}) for word, (a, b) in counts.items()
    ]
    model_df = spark.createDataFrame(
        model_rows, "word string, articles long, by_label map<string, long>"
    )
    news_df = make_df(
        spark, "news", [{"title": "the rare"}, {"title": "the odd unknown"}]
    )
    broadcast_rows = rows(text_model.predict(news_df, F.col("title"), model_df, ["id"]))
    monkeypatch.setattr(word_sums, "MAX_BROADCAST_NUMBERS", 6)
    assert (
        rows(text_model.predict(news_df, F.col("title"), model_df, ["id"]))
        == broadcast_rows
    )
    assert broadcast_rows == [
        (1, "negative", pytest.approx(0.75)),
        (2, "positive", pytest.approx(0.75)),
    ]


def test_learned_valences_agree_with_lexicon(spark, data_dir):
    texts = [
        f"{row['title'] or ''} {row['content'] or ''}".lower()
        for row in read_table_records(data_dir, "news")
        if row["sentiment"] in ("positive", "negative")
    ]
    doc_frequencies = Counter(
        word for text in texts for word in set(regex.findall(r"\pL+", text))
    )
    actual = to_records(models.learned_lexicon(spark, data_dir))
    frequent_words = {
        word: count for word, count in doc_frequencies.items() if count >= 20
    }
    assert {row["word"]: row["articles"] for row in actual} == frequent_words

    lexicon_rows = [row for row in actual if row["known_valence"]]
    if len(lexicon_rows) >= 30:
        assert (
            mean(row["known_valence"] * row["weight"] > 0 for row in lexicon_rows)
            >= 0.85
        )
        non_lexicon_weights = [
            abs(row["weight"]) for row in actual if not row["known_valence"]
        ]
        assert mean(abs(row["weight"]) for row in lexicon_rows) > mean(
            non_lexicon_weights
        )


def test_segments_have_low_inertia_and_exact_centroid_distances(spark, data_dir):
    politicians = names(data_dir)
    features_by_source = defaultdict(list)
    for row in read_table_records(data_dir, "news"):
        if row["politician"] in politicians:
            polarity = {"positive": 1, "negative": -1}.get(row["sentiment"], 0)
            features = [
                (row["politician"] == name) * v
                for name in politicians
                for v in (1, polarity)
            ]
            features_by_source[row["source"]].append(features)
    profiles = {
        source: np.mean(vectors, axis=0)
        for source, vectors in features_by_source.items()
        if len(vectors) >= 5
    }

    actual = rows(models.learned_source_segments(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(
        (s, len(features_by_source[s])) for s in profiles
    )
    for source, _, segment, distance in actual:
        centroid = np.mean(
            [profiles[row[0]] for row in actual if row[2] == segment], axis=0
        )
        assert 1 <= segment <= 4
        assert distance == pytest.approx(np.linalg.norm(profiles[source] - centroid))
    if len(actual) >= 100:
        total_sum_of_squares = np.var(list(profiles.values()), axis=0).sum() * len(
            actual
        )
        assert sum(row[3] ** 2 for row in actual) <= 0.65 * total_sum_of_squares


def test_sources_with_identical_profiles_share_a_segment(spark, tmp_path):
    data_dir = write_tables(tmp_path, news=[{"source": source} for source in "AB" * 5])
    actual = rows(models.learned_source_segments(spark, data_dir))
    assert actual == [("A", 5, 1, 0.0), ("B", 5, 1, 0.0)]


def test_forecast_matches_ridge_regression(spark, data_dir):
    days = [
        PERIOD_START.date() + timedelta(days=offset)
        for offset in range((PERIOD_END - PERIOD_START).days)
    ]
    counts, expected = defaultdict(Counter), []
    for row in read_table_records(data_dir, "news"):
        counts[row["source"]][row["published_at"].date()] += 1
    for source, daily_counts in counts.items():
        series = [daily_counts[day] for day in days]
        if sum(series[:-14]) < 20:
            continue
        features = np.array(
            [
                [1, series[i - 1], mean(series[i - 7 : i]), days[i].weekday() >= 5]
                for i in range(7, len(days))
            ]
        )
        augmented_features = np.vstack([features[:-14], np.eye(4)[1:]])
        weights = np.linalg.lstsq(augmented_features, [*series[7:-14], 0, 0, 0])[0]
        forecast = (features[-14:] @ weights).tolist()
        expected += zip([source] * 14, days[-14:], series[-14:], forecast)
    assert_same_rows(rows(models.learned_volume_forecast(spark, data_dir)), expected)


def test_topic_counts_sum_to_monthly_totals_per_politician(spark, data_dir):
    politicians = names(data_dir)
    expected = Counter(
        (f"{row['published_at']:%Y-%m}", row["politician"])
        for row in read_table_records(data_dir, "news")
        if row["politician"] in politicians
        and PERIOD_START <= row["published_at"] <= PERIOD_END
    )
    totals = Counter()
    for row in to_records(models.learned_topics(spark, data_dir)):
        key = (row["month"], row["politician"])
        totals[key] += row["articles"]
        assert row["share"] == pytest.approx(row["articles"] / expected[key])
    assert totals == expected


def test_recovers_synthetic_topics(spark):
    topic_words = [
        ["wheat", "barley", "harvest", "orchard"],
        ["navy", "radar", "patrol", "missile"],
    ]
    rng = random.Random(5)
    titles = [" ".join(rng.sample(topic_words[i % 2], 3)) for i in range(400)]
    news_df = make_df(
        spark, "news", [*({"title": f"<div>the {t}"} for t in titles), {"title": "Orm"}]
    )
    topic_settings = TopicSettings(topics=2, top_words=4)
    *assignments, no_terms_row = to_records(
        assign_topics(news_df, ROSTER, topic_settings).orderBy("id")
    )
    assert no_terms_row["topic"] == NO_TOPIC
    for i, row in enumerate(assignments):
        assert set(row["top_words"].split()) == set(topic_words[i % 2])


def test_recovers_imbalanced_topics_from_large_vocabulary(spark):
    words = ["".join(letters) for letters in product("abcdefghij", repeat=4)][:5000]
    rng = random.Random(6)
    true_topics = rng.choices(range(4), weights=[3, 1, 1, 1], k=3000)
    titles = [
        " ".join(rng.sample(words[true_topic::4], 25) + words[true_topic:12:4])
        for true_topic in true_topics
    ]
    news_df = make_df(spark, "news", [{"title": title} for title in titles])
    assignments = to_records(assign_topics(news_df, ROSTER).orderBy("id"))

    counts_by_topic = defaultdict(Counter)
    for true_topic, row in zip(true_topics, assignments, strict=True):
        counts_by_topic[row["topic"]][true_topic] += 1
    assert NO_TOPIC not in counts_by_topic
    assert sum(
        max(counts.values()) for counts in counts_by_topic.values()
    ) >= 0.98 * len(assignments)


@pytest.mark.parametrize("broadcast_numbers", [word_sums.MAX_BROADCAST_NUMBERS, 12])
def test_topic_iterations_do_not_reshuffle_articles(
    spark, settings, monkeypatch, capsys, broadcast_numbers
):
    words = ["".join(letters) for letters in product("abc", repeat=3)]
    rng = random.Random(7)
    news_df = make_df(
        spark, "news", [{"title": " ".join(rng.sample(words, 4))} for _ in range(200)]
    )
    topic_settings = TopicSettings(topics=2, iterations=3)
    expected = rows(assign_topics(news_df, ROSTER, topic_settings))

    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    settings(
        {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism + 5)}
    )
    monkeypatch.setattr(word_sums, "MAX_BROADCAST_NUMBERS", broadcast_numbers)
    original_staged = execution._staged

    def explain_and_stage(compute):
        df = compute()
        df.explain("formatted")
        return original_staged(lambda: df)

    monkeypatch.setattr(execution, "_staged", explain_and_stage)
    result_df = assign_topics(news_df, ROSTER, topic_settings)
    result_df.explain("formatted")
    assert rows(result_df) == expected
    exchange_or_sort_pattern = (
        r"\) (?:Exchange|BroadcastExchange|Sort)\b.*\n(Input .*)\nArguments: (.*)"
    )
    plan_nodes = regex.findall(exchange_or_sort_pattern, capsys.readouterr().out)
    assert plan_nodes
    assert all(
        "REPARTITION_BY_NUM" in arguments
        for columns, arguments in plan_nodes
        if "terms#" in columns
    )
