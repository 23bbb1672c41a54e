"""Main text extraction from web pages using a recurrent block labeller (Leonhardt, Anand and Khosla, 2020).

Each block is encoded as a vector of its tag path, hashed words and shape features. A bidirectional LSTM classifies
each block using the whole page as context. Pages are labelled within their partitions, with no shuffle.
"""

from collections.abc import Collection, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, compress, islice
from operator import attrgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.llm.arrays import (
    split_batches_by_bytes,
    lengths_to_row_indices,
    hash_words,
)
from dealhouse.llm.html_blocks import Block, split_blocks
from dealhouse.llm.html_layouts import get_path_vocabulary, generate_synthetic_pages
from dealhouse.llm.lstm import SequenceLabeller

_WORD_BUCKETS = 256
_SHAPE_FEATURES = 10
_BLOCKS_PER_BATCH = 2048
_MAX_SAMPLE_PAGE_BYTES = 2**18


@dataclass(frozen=True)
class BlockLabeller:
    """A trained ``network`` (about 100 KB) and the mapping from tag and class names to path vector bits."""

    path_bits: dict[str, int]
    network: SequenceLabeller

    def main_texts(self, pages: Iterable[str]) -> list[str]:
        """Return the text of each page's main content blocks, joined by single spaces."""
        blocks_by_page = [split_blocks(html, self.path_bits) for html in pages]
        blocks = list(chain.from_iterable(blocks_by_page))
        if not blocks:
            return [""] * len(blocks_by_page)
        batches = (
            blocks[start : start + _BLOCKS_PER_BATCH]
            for start in range(0, len(blocks), _BLOCKS_PER_BATCH)
        )
        embeddings = np.concatenate(
            [
                self.network.embed(_build_feature_vectors(batch, len(self.path_bits)))
                for batch in batches
            ]
        )
        is_main = iter(
            (
                self.network.scores(
                    embeddings, np.array([len(page) for page in blocks_by_page])
                )
                > 0
            ).tolist()
        )
        return [
            " ".join(block.text for block in compress(page, islice(is_main, len(page))))
            for page in blocks_by_page
        ]


def train_labeller(
    examples: Iterable[tuple[str, Collection[str]]], steps: int = 600
) -> BlockLabeller:
    """Train on (HTML, main block texts) pairs, either hand-labelled or from ``generate_synthetic_examples``."""
    path_bits = {name: 1 << bit for bit, name in enumerate(get_path_vocabulary())}
    sequences = [
        (
            _build_feature_vectors(blocks, len(path_bits)),
            np.array([block.text in main_texts for block in blocks], np.float32),
        )
        for html, main_texts in examples
        if (blocks := split_blocks(html, path_bits))
    ]
    network = SequenceLabeller(len(path_bits) + _WORD_BUCKETS + _SHAPE_FEATURES)
    network.fit(sequences, steps)
    return BlockLabeller(path_bits, network)


def generate_synthetic_examples(
    pages: DataFrame, count: int = 3000, max_sample_pages: int = 100
) -> list[tuple[str, list[str]]]:
    """Generate ``count`` labelled pages using words from a sample of ``pages``, excluding pages over 256 KB.

    Main text and boilerplate share one vocabulary, so the labeller cannot learn to rely on topic or language.
    Sampling operates on hashes, so only the sampled pages are shuffled.
    """
    small_pages = pages.filter(F.octet_length("html") <= _MAX_SAMPLE_PAGE_BYTES)
    small_pages = small_pages.select(F.xxhash64("html").alias("draw"), "html")
    sampled_hashes = (
        small_pages.select("draw").distinct().orderBy("draw").limit(max_sample_pages)
    )
    sample = sorted(
        small_pages.join(F.broadcast(sampled_hashes), "draw").distinct().collect()
    )
    words = [
        word
        for page in sample
        for block in split_blocks(page.html, {})
        for word in block.text.split()
    ]
    return generate_synthetic_pages(
        words + [f"word{index}" for index in range(1000 - len(words))], count
    )


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` extracted from the full ``html``, and ``n_chars`` in code points.

    Null, empty and boilerplate-only pages produce an empty string. Null IDs and URLs pass through, and duplicate
    rows are preserved.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")
    input_pages = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), html
    )
    extracted = input_pages.mapInArrow(
        partial(_extract_text_batches, labeller),
        "page_id long, url string, text string",
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def _build_feature_vectors(blocks: Sequence[Block], path_size: int) -> np.ndarray:
    texts, paths = zip(*map(attrgetter("text", "path"), blocks))
    get_metrics = attrgetter("link_share", "levels_closed", "levels_opened", "in_bulk")
    link_share, levels_closed, levels_opened, in_bulk = np.array(
        list(map(get_metrics, blocks))
    ).T
    packed_paths = np.frombuffer(
        b"".join(path.to_bytes(path_size // 8 + 1, "little") for path in paths),
        np.uint8,
    )
    path_vectors = np.unpackbits(
        packed_paths.reshape(len(blocks), -1),
        axis=1,
        count=path_size,
        bitorder="little",
    )
    hashes, word_counts = hash_words(pc.ascii_lower(pa.array(texts, pa.large_string())))
    buckets = lengths_to_row_indices(word_counts) * _WORD_BUCKETS + (
        hashes & (_WORD_BUCKETS - 1)
    ).view(np.int64)
    word_vectors = np.bincount(buckets, minlength=len(blocks) * _WORD_BUCKETS).reshape(
        len(blocks), -1
    )
    size_features = [
        np.ones(len(blocks)),
        np.log(np.minimum(word_counts, 200)) / 4,
        word_counts > 15,
    ]
    nesting_features = [
        levels_closed > 1,
        levels_closed > 2,
        levels_opened > 1,
        levels_opened > 2,
        in_bulk,
    ]
    # Down-weight words in long blocks: boilerplate phrases identify short blocks but may occur by chance in long ones.
    word_features = (word_vectors > 0) * (3 / (word_counts[:, None] + 12)).astype(
        np.float32
    )
    shape_features = np.column_stack(
        [*size_features, link_share, link_share > 0.5, *nesting_features]
    )
    return np.hstack([path_vectors, word_features, shape_features], dtype=np.float32)


def _extract_text_batches(
    labeller: BlockLabeller, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "html"):
        texts = pa.array(labeller.main_texts(batch["html"].to_pylist()), pa.string())
        yield batch.drop_columns("html").append_column("text", texts)
