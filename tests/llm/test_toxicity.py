"""Tests for the toxicity classifier chain on held-out documents."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from dealhouse.llm import queries
from dealhouse.llm.tables import read_table
from dealhouse.llm.toxicity import (
    fit_chain,
    score_toxicity,
    extract_text_features,
    train_chain,
)
from tests.llm.corpora import (
    collect_row_counts,
    documents,
    make_edge_case_records,
    generate_text,
)

CATEGORIES = ["insult", "threat", "toxic"]
LABELS_SCHEMA = "doc_id long, insult int, threat int, toxic int"


def make_synthetic_message(seed):
    """Return a synthetic message and its labels, using nonsense words in place of abusive terms."""
    rng = random.Random(seed)
    is_insult = rng.random() < 0.2
    is_threat = rng.random() < 0.15
    words = generate_text(rng.randint(20, 200), seed).split()
    words += rng.choices(["Blorgish", "blorgers!", "“snarv”"], k=2 * is_insult)
    words += rng.choices(["xarnak", "QUIZZLE"], k=2 * is_threat)
    rng.shuffle(words)
    return " ".join(words), (
        int(is_insult),
        int(is_threat),
        int(is_insult or is_threat),
    )


def test_chain_learns_every_category_and_scores_edge_case_rows(spark):
    messages = {doc_id: make_synthetic_message(doc_id) for doc_id in range(900)}
    records = [
        (doc_id, text) for doc_id, (text, _) in messages.items()
    ] + make_edge_case_records()
    training_labels = [(doc_id, *messages[doc_id][1]) for doc_id in range(600)]
    edge_case_labels = [
        training_labels[0],
        (1, None, None, None),
        (None, 1, 1, 1),
        (1000, 0, None, 0),
    ]
    labels = spark.createDataFrame(training_labels + edge_case_labels, LABELS_SCHEMA)
    docs = documents(spark, records)
    chain = train_chain(docs, labels, CATEGORIES, max_training_documents=500)
    assert [classifier.category for classifier in chain] == CATEGORIES and min(
        chain[2].weights[-3:-1]
    ) > 1

    result = score_toxicity(docs, chain).collect()
    assert Counter(row.doc_id for row in result) == Counter(
        doc_id for doc_id, _ in records
    )
    predictions = {
        row.doc_id: tuple(row[category] for category in CATEGORIES) for row in result
    }
    assert (
        sum(predictions[doc_id] == messages[doc_id][1] for doc_id in range(600, 900))
        >= 297
    )
    assert not any(any(predictions[doc_id]) for doc_id, _ in make_edge_case_records())
    assert {
        row.toxic_probability for row in result if row.doc_id in (1000, 1001, 1002)
    } == {0}


def test_downstream_classifier_gives_low_weight_to_overfit_upstream_classifier():
    rng = np.random.default_rng(0)
    texts = [f"mark{index}q plain" for index in range(200)]
    random_labels = rng.random(200) < 0.3
    features = extract_text_features(pa.array(texts * 12))
    target = np.tile(random_labels, 12).astype(float)
    fold_ids = np.tile(np.arange(200) % 4, 12)
    upstream, downstream = fit_chain(
        features, {"first": target, "second": target}, fold_ids
    )
    assert np.array_equal(
        upstream.predict(features, np.empty((2400, 0))) > 0.5, target > 0
    )
    assert downstream.weights[-2] < 1


def test_learns_weights_for_predictive_words_in_large_vocabulary():
    # Use synthetic tokens in place of 40,000 abusive words.
    abusive_texts = [
        " ".join(f"q{40 * index + position:04x}" for position in range(40))
        for index in range(1000)
    ]
    clean_texts = [generate_text(5, seed) for seed in range(20_000)]
    target = np.repeat([1.0, 0.0], [3 * len(abusive_texts), len(clean_texts)])
    (classifier,) = fit_chain(
        extract_text_features(pa.array(abusive_texts * 3 + clean_texts)),
        {"toxic": target},
        np.zeros(len(target)),
    )
    eval_texts = [text[: len(text) * 3 // 4] for text in abusive_texts] + [
        generate_text(30, -seed) for seed in range(1000)
    ]
    flagged = (
        classifier.predict(
            extract_text_features(pa.array(eval_texts)), np.empty((2000, 0))
        )
        > 0.3
    )
    assert (flagged[:1000].sum(), flagged[1000:].sum()) == (1000, 0)
    assert len(classifier.features) > 39_000


def test_flags_nothing_when_labels_or_documents_are_empty(spark):
    docs = documents(spark, [(1, "some words")])
    labels = spark.createDataFrame([], LABELS_SCHEMA)
    chain = train_chain(docs, labels, CATEGORIES)
    assert collect_row_counts(score_toxicity(docs, chain), *CATEGORIES) == {
        (False, False, False): 1
    }
    assert score_toxicity(documents(spark, []), chain).collect() == []


def test_held_out_sample_documents_are_classified_accurately(spark, large_dir):
    docs, labels = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    is_held_out = F.col("doc_id") % 4 == 0
    chain = train_chain(
        docs,
        labels.filter(~is_held_out).withColumn("spam", 1 - F.col("quality")),
        ["spam", "toxic"],
    )
    scored = score_toxicity(docs.filter(is_held_out), chain).join(
        labels.withColumnRenamed("toxic", "label"), "doc_id"
    )
    toxic_rates = dict(
        scored.groupBy("label").agg(F.avg(F.col("toxic").cast("int"))).collect()
    )
    assert toxic_rates[1] > 0.9 and toxic_rates[0] < 0.01
    spam_rates = dict(
        scored.groupBy("quality").agg(F.avg(F.col("spam").cast("int"))).collect()
    )
    assert spam_rates[0] > 0.6 and spam_rates[1] < 0.01


def test_toxicity_job_scores_every_sample_document(spark, sample_dir):
    scored = queries.toxicity_chain(spark, sample_dir)
    assert collect_row_counts(scored, "doc_id") == collect_row_counts(
        read_table(spark, sample_dir, "documents"), "doc_id"
    )
