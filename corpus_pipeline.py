"""Build packed training sequences from raw documents: two quality filters, two deduplication stages, and packing.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus table directory. All but the last return
``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``; other columns are dropped, and ``n_chars`` is recomputed when
a stage shortens the text. Empty input yields empty output, and nulls in columns other than ``text`` pass through.

    spark-submit corpus_pipeline.py /data/corpus /data/sequences
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealhouse.llm.documents import DOCUMENT_KEY, key_columns
from dealhouse.llm.line_rules import apply_line_rules
from dealhouse.llm.near_duplicates import group_near_duplicates
from dealhouse.llm.packing import pack_examples
from dealhouse.llm.quality import classify_quality
from dealhouse.llm.repeats import remove_repeats
from dealhouse.llm.tables import (
    DOCUMENT_COLUMNS,
    PACKING_END_ID,
    TOKENIZER_FILE,
    read_table,
    read_trusted_ids,
)
from dealhouse.llm.token_ids import tokenize, vocabulary_path
from dealhouse.operators.joins import join_lookup
from dealhouse.operators.versions import top_row_per_key
from dealhouse.session import build_session, new_folder


def filter_by_perplexity(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no words or with high perplexity under a model trained on the trusted documents."""
    rejected = classify_quality(docs, read_trusted_ids(spark, sf_dir)).filter(
        ~F.col("kept")
    )
    return join_lookup(
        _with_key(docs), rejected.select(*DOCUMENT_KEY).distinct(), DOCUMENT_KEY, "anti"
    ).select(*DOCUMENT_COLUMNS)


def filter_by_line_rules(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove each source's boilerplate lines, and drop documents that are too short, repetitive or heavily trimmed."""
    return _replace_text(
        apply_line_rules(docs, carry=("lang", "source")).filter("kept"), "clean_text"
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row for the first document in each near-duplicate group (80% overlap of five-word shingles).

    Documents with null text or no words are not grouped and are retained.
    """
    duplicates = group_near_duplicates(docs).filter(~F.col("is_first"))
    return (
        top_row_per_key(_with_key(docs), DOCUMENT_KEY, [], DOCUMENT_COLUMNS)
        .join(duplicates, DOCUMENT_KEY, "anti")
        .select(*DOCUMENT_COLUMNS)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate passages of 100 bytes or more, keeping the first occurrence, and drop documents left empty."""
    return _replace_text(
        remove_repeats(docs, carry=("lang", "source")).filter(F.col("text") != ""),
        "text",
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents, treating null text as empty, and pack the chunks into 2,048-token sequences."""
    packed_chunks = pack_examples(
        tokenize(docs, vocabulary_path(TOKENIZER_FILE), PACKING_END_ID)
    )
    return packed_chunks.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_classifier", filter_by_perplexity),
    ("quality_rules", filter_by_line_rules),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each result is written to the shared directory for the next stage to read."""
    work_dir = new_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{name}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs


def _with_key(docs: DataFrame) -> DataFrame:
    return docs.select(*key_columns(), *DOCUMENT_COLUMNS)


def _replace_text(docs: DataFrame, text_column: str) -> DataFrame:
    return docs.withColumns(
        {"text": F.col(text_column), "n_chars": F.length(text_column).cast("long")}
    ).select(*DOCUMENT_COLUMNS)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a corpus into packed training sequences."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
