"""Tests for fingerprint subtraction against an exact set difference of paragraphs."""

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from dealhouse.llm.fingerprints import (
    compare_fingerprints,
    fingerprint_documents,
    extract_paragraphs,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_row_counts,
    documents,
    make_edge_case_records,
    generate_text,
)


def make_paragraphs(numbers):
    return "\n".join(f"Paragraph {number}." for number in numbers)


VERSIONS = [
    (make_paragraphs(range(5000)), make_paragraphs([*range(1, 5000), 7000])),
    (make_paragraphs(range(3000)), make_paragraphs(range(1500, 6000))),
    (make_paragraphs([1, 2, 2, 3]), "\n\n" + make_paragraphs([3, 2, 1])),
    (generate_text(3000, 1), generate_text(3000, 1)[:9000]),
    *(
        (make_paragraphs(range(size)), make_paragraphs(range(size // 2, 2 * size)))
        for size in range(40)
    ),
    *zip(EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[1:]),
]


def compute_digests_by_id(spark, version_index):
    digests_by_id = defaultdict(set)
    for row in extract_paragraphs(
        documents(spark, enumerate(pair[version_index] for pair in VERSIONS))
    ).collect():
        digests_by_id[row.doc_id].add(row.digest)
    return digests_by_id


@pytest.fixture(scope="module")
def compared(spark):
    docs = documents(spark, [(doc_id, *pair) for doc_id, pair in enumerate(VERSIONS)])
    return fingerprint_documents(
        docs.withColumnRenamed("lang", "revised"), ["revised"], carry=["n_chars"]
    )


def test_peeling_recovers_exact_paragraph_diff(spark, compared):
    old_digests = compute_digests_by_id(spark, 0)
    new_digests = compute_digests_by_id(spark, 1)
    result = {row.doc_id: row for row in compared.collect()}
    for doc_id in range(len(VERSIONS)):
        before = old_digests[doc_id]
        after = new_digests[doc_id]
        diff = result[doc_id].revised
        assert (diff.removed, diff.added) == (
            sorted(before - after),
            sorted(after - before),
        )
        assert diff.likeness == pytest.approx(
            len(before & after) / len(before | after) if before | after else 1
        )
        assert (diff.fingerprint == result[doc_id].fingerprint) == (before == after)
    assert result[0].revised.cells == 24 and result[1].revised.cells > 4500
    assert 0.3 < result[3].revised.likeness < 0.7


def test_stored_fingerprints_resolve_small_edits_and_flag_unresolved_pairs(compared):
    pairs = compared.filter("doc_id < 5").select(
        "doc_id",
        F.when(F.col("doc_id") != 3, F.col("fingerprint")).alias("old"),
        F.substr(
            "revised.fingerprint", F.when(F.col("doc_id") == 4, 65).otherwise(1)
        ).alias("new"),
    )
    result = compare_fingerprints(pairs).selectExpr(
        "doc_id", "resolved", "round(likeness, 4)", "size(added)"
    )
    assert sorted(map(tuple, result.collect())) == [
        (0, True, 0.9996, 1),
        (1, False, None, 0),
        (2, True, 1.0, 0),
        (3, False, None, 0),
        (4, False, None, 0),
    ]


def test_edge_case_rows_get_fixed_size_fingerprints(spark):
    records = make_edge_case_records()
    result = fingerprint_documents(documents(spark, records))
    assert collect_row_counts(result, F.length("fingerprint")) == {(512,): len(records)}
    assert len(collect_row_counts(result, "fingerprint")) == len(
        {(text or "").strip() for _, text in records}
    )
    assert fingerprint_documents(documents(spark, []), ["lang"]).collect() == []
