"""Tests that operators preserve the values of passthrough columns, even when their names conflict."""

import pytest

from dealhouse.llm.fingerprints import fingerprint_documents
from dealhouse.llm.line_rules import apply_line_rules
from dealhouse.llm.repeats import remove_repeats
from tests.llm.corpora import documents, generate_text


@pytest.mark.parametrize(
    "operator, own",
    [
        (apply_line_rules, "kept"),
        (remove_repeats, "spans"),
        (fingerprint_documents, "fingerprint"),
    ],
)
def test_passthrough_column_is_prefixed_only_on_name_conflict(spark, operator, own):
    docs = documents(spark, [(1, generate_text(30, 1))], partitions=1)
    docs = docs.selectExpr(
        "doc_id", "text", "source", "'a' AS host", "'b' AS text_hash", f"'c' AS {own}"
    )
    (row,) = operator(docs, carry=["host", "text_hash", own, "text"]).collect()
    assert (row.host, row.input_text_hash, row[f"input_{own}"], row.input_text) == (
        "a",
        "b",
        "c",
        generate_text(30, 1),
    )
    assert row[own] != "c"
