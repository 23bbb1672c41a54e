"""Predefined jobs that run the corpus operators on a directory with ``documents``, ``labels`` and ``pages`` tables.

Large outputs are reported as sizes and checksums, which can be used to compare two runs or two copies of a corpus.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealhouse.llm.byte_bpe import decode_documents, encode_documents, read_ranks
from dealhouse.llm.documents import DOCUMENT_KEY
from dealhouse.llm.line_rules import apply_line_rules
from dealhouse.llm.main_text import (
    extract_main_text,
    generate_synthetic_examples,
    train_labeller,
)
from dealhouse.llm.near_duplicates import group_near_duplicates
from dealhouse.llm.packing import pack_examples
from dealhouse.llm.parity_sketch import Similarity
from dealhouse.llm.quality import classify_quality
from dealhouse.llm.repeats import remove_repeats
from dealhouse.llm.tables import (
    PACKING_END_ID,
    RANKS_FILE,
    TOKENIZER_FILE,
    read_table,
    read_trusted_ids,
)
from dealhouse.llm.token_files import read_token_files, write_token_files
from dealhouse.llm.token_ids import tokenize, vocabulary_path
from dealhouse.llm.toxicity import score_toxicity, train_chain
from dealhouse.session import new_folder


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate."""
    pages = read_table(spark, data_dir, "pages")
    return extract_main_text(pages, train_labeller(generate_synthetic_examples(pages)))


def perplexity_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model trained on trusted documents, and whether it is kept."""
    return classify_quality(
        read_table(spark, data_dir, "documents"), read_trusted_ids(spark, data_dir)
    ).drop(*DOCUMENT_KEY)


def line_frequency_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base metrics, the boilerplate it shares with its source, and whether it is kept."""
    return apply_line_rules(read_table(spark, data_dir, "documents")).drop(
        *DOCUMENT_KEY, "clean_text"
    )


def toxicity_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability and prediction for spam (low quality) and for toxicity conditioned on spam."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").withColumn(
        "spam", 1 - F.col("quality")
    )
    scored_docs = score_toxicity(docs, train_chain(docs, labels, ["spam", "toxic"]))
    return scored_docs.select(
        "doc_id", "toxic", "toxic_probability", "spam", "spam_probability"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and match count at 85% Jaccard similarity of four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    groups = group_near_duplicates(
        docs, Similarity(shingle_words=4, percent=85), count_links=True
    )
    return groups.select("doc_id", "n_shingles", "component_id", "n_links")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 100 bytes or more that occur earlier in the corpus, and summarize the result per document."""
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token training sequences and return the position of each document chunk."""
    examples = tokenize(
        read_table(spark, data_dir, "documents"),
        vocabulary_path(TOKENIZER_FILE),
        PACKING_END_ID,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return pack_examples(examples).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document with the multilingual byte-level BPE, returning token counts and checksums."""
    ranks = read_ranks(vocabulary_path(RANKS_FILE))
    return decode_documents(
        encode_documents(read_table(spark, data_dir, "documents"), ranks), ranks
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to compressed token files in the shared directory, then read back and summarize each one."""
    output_dir = new_folder(spark, "tokens")
    write_token_files(
        read_table(spark, data_dir, "documents"),
        output_dir,
        vocabulary_path(TOKENIZER_FILE),
        end_id=2,
    )
    return read_token_files(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
