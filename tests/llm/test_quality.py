"""Tests for the language model against a reference implementation, and both quality filters on known low-quality text."""

import math
import random
from collections import Counter, defaultdict

import pytest

from dealhouse.definitions import sql_definition
from dealhouse.llm import kneser_ney, parcels, queries
from dealhouse.llm.kneser_ney import (
    FALLBACK_DISCOUNTS,
    OPEN_VOCABULARY_SIZE,
    estimate_modified_discounts,
    score_documents,
    train_model,
)
from dealhouse.llm.line_rules import apply_line_rules
from dealhouse.llm.quality import classify_quality
from dealhouse.llm.tables import read_table
from tests.llm.corpora import (
    collect_row_counts,
    documents,
    make_edge_case_records,
    generate_text,
    split_words,
)
from tests.support.compare import assert_same_result, run_sql

BEGIN, END = object(), object()


class ReferenceKneserNeyModel:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for text in texts for ngram in self.grams(text))
        for size in range(order, 0, -1):
            self.discounts[size] = (
                0,
                *estimate_modified_discounts(Counter(counts.values())),
            )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    def grams(self, text):
        tokens = [BEGIN] * (self.order - 1) + split_words(text) + [END]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def probability(self, ngram):
        lower_order_prob = (
            self.probability(ngram[1:]) if ngram[1:] else 1 / OPEN_VOCABULARY_SIZE
        )
        next_word_counts = self.followers.get(ngram[:-1])
        discounts = self.discounts[len(ngram)]
        if not next_word_counts:
            return lower_order_prob
        count, discount_mass = next_word_counts.get(ngram[-1], 0), sum(
            discounts[min(count, 3)] for count in next_word_counts.values()
        )
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(next_word_counts.values())

    def log_perplexity(self, text):
        return -sum(
            math.log(self.probability(ngram)) for ngram in self.grams(text)
        ) / len(self.grams(text))


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    num_repeated_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(5)
        }
    )
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 10 or 100 * num_repeated_words > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated_words,
        failed,
    )


def ids(spark, doc_ids):
    return spark.createDataFrame(
        [(doc_id,) for doc_id in doc_ids], "doc_id long"
    ).coalesce(1)


def test_discounts_are_estimated_from_counts_of_counts():
    assert estimate_modified_discounts({1: 100, 2: 50, 3: 20, 4: 10}) == pytest.approx(
        (0.5, 1.4, 2.0)
    )
    assert (
        estimate_modified_discounts({1: 9, 2: 3})
        == estimate_modified_discounts({1: 9, 2: 1, 3: 50, 4: 1})
        == FALLBACK_DISCOUNTS
    )


@pytest.mark.parametrize("order, hot_limits", [(1, [50]), (3, [0, 100_000])])
def test_scores_match_reference_regardless_of_broadcast_limit(spark, order, hot_limits):
    training_texts = [generate_text(150, seed) for seed in range(25)] + [""]
    reference = ReferenceKneserNeyModel(training_texts, order)
    vocabulary = reference.followers[()]
    context = reference.grams(training_texts[0])[5][:-1]
    oov_mass = (OPEN_VOCABULARY_SIZE - len(vocabulary)) * reference.probability(
        (*context, "unknown")
    )
    assert sum(
        reference.probability((*context, word)) for word in vocabulary
    ) + oov_mass == pytest.approx(1)

    texts = [
        training_texts[0],
        generate_text(200, 99),
        "never seen words",
        "baba",
        "",
        None,
    ]
    model = train_model(documents(spark, enumerate(training_texts)), order)
    for max_hot_grams in hot_limits:
        scores = score_documents(
            documents(spark, [*enumerate(texts), (1, texts[1])]),
            model,
            order,
            max_hot_grams,
        )
        assert [
            row.log_perplexity for row in sorted(scores.collect())
        ] == pytest.approx(list(map(reference.log_perplexity, texts)), abs=1e-4)


@pytest.mark.parametrize("order", [2, 4])
def test_multi_pass_model_is_compact_and_scores_match_reference(spark, order):
    training_texts = [generate_text(400, seed) for seed in range(100)]
    texts = [
        *training_texts[:3],
        *(generate_text(200, seed) for seed in range(100, 103)),
        "la " * 500,
        "",
    ]
    model = train_model(
        documents(spark, enumerate(training_texts)),
        order,
        bytes_per_pass=sum(map(len, training_texts)) * 2 // 3,
    )
    payload_bytes, num_weights = model.weights.selectExpr(
        "sum(length(payload))", "sum(length)"
    ).first()
    assert payload_bytes < 12 * num_weights

    bytes_per_pass = sum(map(len, texts)) // (8 if order == 2 else 2)
    scores = score_documents(
        documents(spark, enumerate(texts)), model, order, 20, bytes_per_pass
    )
    assert [row.log_perplexity for row in sorted(scores.collect())] == pytest.approx(
        list(map(ReferenceKneserNeyModel(training_texts, order).log_perplexity, texts)),
        abs=1e-4,
    )


def test_weights_are_shuffled_once_regardless_of_pass_count(spark, monkeypatch):
    training_texts = [generate_text(150, seed) for seed in range(25)]
    texts = [training_texts[0], generate_text(300, 99), ""]
    model = train_model(documents(spark, enumerate(training_texts)))
    shuffled_counts = Counter()

    def spy_by_shard(df, shards):
        shuffled_counts.update(dict(df.groupBy("kind").sum("length").collect()))
        return parcels.by_shard(df, shards)

    monkeypatch.setattr(kneser_ney, "by_shard", spy_by_shard)
    monkeypatch.setattr(kneser_ney, "_MIN_TEXT_BYTES_PER_TASK", sum(map(len, texts)))
    scores = score_documents(
        documents(spark, enumerate(texts)),
        model,
        bytes_per_pass=sum(map(len, texts)) // 7,
    )
    ((kind, num_weights),) = model.weights.groupBy("kind").sum("length").collect()
    assert shuffled_counts[kind] == num_weights
    assert [row.log_perplexity for row in sorted(scores.collect())] == pytest.approx(
        list(map(ReferenceKneserNeyModel(training_texts, 3).log_perplexity, texts)),
        abs=1e-4,
    )


def test_singleton_bigrams_are_stored_once(spark):
    model = train_model(documents(spark, [(1, " ".join(map(str, range(1000))))]))
    num_ngram_weights = 3 * 1001
    num_unigram_contexts = 1001
    num_start_bigrams = 1
    assert (
        model.weights.selectExpr("sum(length)").first()[0]
        == num_ngram_weights + num_unigram_contexts + num_start_bigrams
    )


@pytest.mark.parametrize(
    "bounds",
    [
        {},
        {"max_training_documents": 4000},
        {"max_training_documents": None, "max_training_bytes": 0},
    ],
)
def test_uses_per_language_thresholds_and_classifies_edge_case_rows(spark, bounds):
    easy_records = [
        (doc_id, generate_text(120, doc_id), "easy") for doc_id in range(100)
    ]
    hard_records = [
        (
            doc_id,
            " ".join(map(str, random.Random(doc_id).sample(range(9000), 120))),
            None,
        )
        for doc_id in range(100, 200)
    ]
    # Synthetic low-quality rows: high-perplexity text like that in hard_records, tagged with other languages.
    outliers = [
        (500, hard_records[0][1][::-1], "easy"),
        (501, "!!" + hard_records[1][1][::-1], "untrusted"),
        (502, None, "easy"),
    ]
    records = easy_records + hard_records + outliers + make_edge_case_records()
    result = classify_quality(
        documents(spark, records), ids(spark, [*range(200), 5, None, 777]), **bounds
    ).collect()
    assert Counter((row.doc_id, row.n_words) for row in result) == Counter(
        (record[0], len(split_words(record[1]))) for record in records
    )
    rows_by_id = {row.doc_id: row for row in result}
    assert all(rows_by_id[doc_id].kept for doc_id in range(200))
    assert rows_by_id[0].max_perplexity < max(
        rows_by_id[doc_id].perplexity for doc_id in range(100, 200)
    )
    assert [rows_by_id[doc_id].kept for doc_id in (500, 501, 502, 1001, 1002)] == [
        False,
        True,
        False,
        False,
        False,
    ]
    assert rows_by_id[501].max_perplexity is None


@pytest.mark.parametrize("records", [[], [(1, "some words")]])
def test_keeps_nonempty_documents_when_trusted_set_is_empty(spark, records):
    result = classify_quality(documents(spark, records), ids(spark, []))
    assert [row.kept for row in result.collect()] == [True] * len(records)


def test_perplexity_filter_separates_high_and_low_quality_sample_documents(
    spark, sample_dir
):
    labelled = queries.perplexity_filter(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    retention_rates = dict(
        labelled.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.35


def test_base_metrics_match_reference(spark):
    rng = random.Random(2)
    fragments = [
        "a",
        "b",
        "ab",
        " ",
        " ",
        " ",
        "\n",
        "\t",
        "\r",
        "#",
        "<é>",
        "\u00a0",
        "a b a b a ",
    ]
    records = make_edge_case_records() + [
        (doc_id, "".join(rng.choices(fragments, k=doc_id))) for doc_id in range(200)
    ]
    records.append((3000, "la " * 50_000))
    result = apply_line_rules(documents(spark, records))
    columns = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    assert collect_row_counts(result, *columns) == Counter(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in records
    )
    assert result.filter("base_failed AND kept").collect() == []
    assert apply_line_rules(documents(spark, [])).collect() == []


def test_removes_frequent_lines_per_host_and_rejects_mostly_boilerplate_documents(
    spark,
):
    notice = "Page {} of our shop uses cookies to give you the very best experience"
    bodies = {
        doc_id: f"{generate_text(20, doc_id)}\n\n{generate_text(20, -1 - doc_id)}"
        for doc_id in range(12)
    }
    records = [
        (doc_id, f"{notice.format(doc_id)}\n{body}\n", "en", None)
        for doc_id, body in bodies.items()
    ]
    records += [(20, f" {notice.format(77).upper()}\t\nlittle else", "en", None)]
    records += [(21, f"{notice.format(1)}\nlittle else", "en", "elsewhere")]
    records += [
        (doc_id, generate_text(30, 30), "en", "elsewhere") for doc_id in range(30, 60)
    ]
    result = {
        row.doc_id: row for row in apply_line_rules(documents(spark, records)).collect()
    }
    assert all(
        result[doc_id].kept and result[doc_id].clean_text == f"{body}\n"
        for doc_id, body in bodies.items()
    )
    assert (
        result[20].kept,
        result[20].n_removed_lines,
        result[20].n_removed_words,
    ) == (False, 1, 14)
    assert all(
        result[doc_id].kept and not result[doc_id].n_removed_lines
        for doc_id in (21, *range(30, 60))
    )
    lenient_result = apply_line_rules(documents(spark, records), max_share=1.0)
    assert collect_row_counts(lenient_result, "n_removed_lines") == {(0,): len(records)}


def test_removes_boilerplate_from_large_host_despite_low_relative_frequency(spark):
    footers = (
        ["All rights reserved"] * 101
        + ["Thanks for reading"] * 100
        + ["See also"] * 101
        + [""] * 25_000
    )
    records = [
        (doc_id, f"{generate_text(12, doc_id)}\n{footer}", "en", "large")
        for doc_id, footer in enumerate(footers)
    ]
    changed_docs = apply_line_rules(documents(spark, records)).filter(
        "n_removed_lines > 0"
    )
    assert collect_row_counts(changed_docs, "doc_id", "clean_text") == Counter(
        (doc_id, generate_text(12, doc_id)) for doc_id in range(101)
    )


def test_line_rules_match_sql_definition_without_python_udfs(
    spark, sample_dir, settings
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result = queries.line_frequency_rules(spark, sample_dir)
    assert_same_result(
        result, run_sql(sample_dir, sql_definition(queries.line_frequency_rules))
    )
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
