"""End-to-end pipeline tests on a corpus that exercises every stage."""

from collections import Counter

import pytest

import corpus_pipeline
from dealhouse.llm import queries
from dealhouse.llm.tables import DOCUMENT_COLUMNS
from tests.llm.corpora import (
    collect_row_counts,
    documents,
    make_edge_case_records,
    generate_text,
)

BOILERPLATE_LINE = "Subscribe to our letter"
SHARED_PASSAGE = generate_text(70, 500)
CLEAN_DOCS = {doc_id: generate_text(150, doc_id) for doc_id in range(100)}
# Synthetic low-quality and duplicate documents.
DIRTY_DOCS = {
    100: " ".join(f"{word}###" for word in generate_text(150, 100).split()),
    101: " ".join([generate_text(15, 101)] * 8),
    102: CLEAN_DOCS[3],
    103: CLEAN_DOCS[4] + " baba",
    104: f"{generate_text(100, 104)} {SHARED_PASSAGE} {generate_text(100, 204)}",
    105: f"{generate_text(100, 105)} {SHARED_PASSAGE} {generate_text(100, 205)}",
    **{
        doc_id: f"{BOILERPLATE_LINE}\n{generate_text(150, doc_id)}"
        for doc_id in range(110, 125)
    },
}


@pytest.fixture
def corpus_dir(spark, tmp_path):
    labels = [(doc_id, 1, 0) for doc_id in CLEAN_DOCS] + [
        (100, 0, 0),
        (None, None, None),
    ]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    return str(tmp_path)


def test_each_stage_removes_targeted_content_and_preserves_clean_documents(
    spark, corpus_dir
):
    records = [
        (doc_id, text, "en", "site")
        for doc_id, text in (CLEAN_DOCS | DIRTY_DOCS).items()
    ] + make_edge_case_records(5000)
    docs = documents(spark, records)
    stage_outputs = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, corpus_dir)
        assert tuple(result.columns) == DOCUMENT_COLUMNS
        stage_outputs.append(result.collect())
        assert all(row.n_chars == len(row.text) for row in stage_outputs[-1]), name
        docs = documents(spark, stage_outputs[-1])
    after_perplexity, after_line_rules, after_doc_dedup, after_passage_dedup = (
        {row.doc_id: row.text for row in rows} for rows in stage_outputs
    )

    assert DIRTY_DOCS.keys() - after_perplexity.keys() == {100}
    assert DIRTY_DOCS.keys() - after_line_rules.keys() == {
        100,
        101,
    } and after_line_rules[110] == generate_text(150, 110)
    assert DIRTY_DOCS.keys() - after_doc_dedup.keys() == {100, 101, 102, 103}
    assert [Counter(row.doc_id for row in rows)[2001] for rows in stage_outputs] == [
        2,
        2,
        1,
        1,
    ]
    assert after_passage_dedup[104] == DIRTY_DOCS[104] and len(DIRTY_DOCS[105]) - len(
        after_passage_dedup[105]
    ) in range(len(SHARED_PASSAGE), len(SHARED_PASSAGE) + 20)
    assert CLEAN_DOCS.items() <= after_passage_dedup.items()
    segments = corpus_pipeline.pack_sequences(spark, docs, corpus_dir)
    assert collect_row_counts(segments.filter("start = 0"), "doc_id") == Counter(
        (row.doc_id,) for row in stage_outputs[-1]
    )


def test_perplexity_job_and_stage_use_full_training_split_of_large_trusted_set(
    spark, tmp_path
):
    # The synthetic rare texts share no words, so an untrusted copy is kept only if its original was used for training.
    num_docs = 10_000
    rare_records = [
        (doc_id, " ".join(f"w{doc_id}x{position}" for position in range(10)), "rare")
        for doc_id in range(num_docs)
    ]
    plain_records = [
        (-repeats, "the same old words " * repeats, "plain") for repeats in range(5, 60)
    ]
    docs = documents(
        spark,
        rare_records
        + plain_records
        + [(num_docs + doc_id, text, "plain") for doc_id, text, _ in rare_records],
    )
    labels = spark.createDataFrame(
        [(record[0], 1) for record in rare_records + plain_records],
        "doc_id long, quality int",
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    num_training_docs = spark.range(num_docs).filter("xxhash64(id) < 0").count()

    job_result = queries.perplexity_filter(spark, str(tmp_path)).filter("kept")
    stage_result = corpus_pipeline.filter_by_perplexity(spark, docs, str(tmp_path))
    assert [
        df.filter(f"doc_id >= {num_docs}").count() for df in (job_result, stage_result)
    ] == [num_training_docs, num_training_docs]


@pytest.mark.parametrize(
    "stage, rows", list(zip(corpus_pipeline.STAGES[1:], [0, 3, 0, 4]))
)
def test_downstream_stages_handle_null_and_empty_text(spark, corpus_dir, stage, rows):
    docs = documents(spark, [(None, None), (1, None), (2, ""), (2, "")])
    assert len(stage[1](spark, docs, corpus_dir).collect()) == rows


def test_empty_corpus_produces_no_sequences(spark, corpus_dir):
    documents(spark, []).write.parquet(f"{corpus_dir}/documents.parquet")
    assert corpus_pipeline.run(spark, corpus_dir).collect() == []
