"""Small synthetic corpora and reference implementations for testing the operators."""

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Record = tuple[int | None, str | None]

SYLLABLES = "ba de fi go ku la me ni po ru sa te vi wo zu".split()
WORDS = [
    first + second + third
    for first in ["", *SYLLABLES]
    for second in SYLLABLES
    for third in SYLLABLES
]
# Column names that the operators use internally or in their output.
CONFLICTING_COLUMN_NAMES = "order_id text_hash kept ids spans count node root words host start bytes language labels place".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "It's  two   spaces,\n\n then. \u00a0no-break\u2003em \x1c\x85 and\u3000more ,. 12.5x 'll we've ",
    "é ü 日本語のテキスト \U0001f4c8\U0001f4c8 \u0301 \x00 İẞ",
    "a <|endoftext|> b",
    "x" * 3000,
    " " * 500 + "end",
]


def generate_text(num_words: int, seed: int) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    sampled_words = (
        WORDS[int(len(WORDS) ** rng.random()) - 1] for _ in range(num_words)
    )
    return " ".join(word + rng.choice([""] * 12 + [",", "."]) for word in sampled_words)


def make_edge_case_records(long_text_words: int = 30_000) -> list[Record]:
    """Return records covering edge-case texts, a very long text, duplicate rows, and duplicate, null or extreme ids."""
    return [
        *enumerate(EDGE_CASE_TEXTS, start=1000),
        (2000, generate_text(long_text_words, 2000)),
        *[(2001, generate_text(60, 2001))] * 2,
        (2002, generate_text(50, 2002)),
        (2002, generate_text(50, 2003)),
        (None, generate_text(60, 2001)),
        (None, generate_text(40, 2004)),
        (None, None),
        (-(2**63), generate_text(30, 2005)),
        (2**62 + 1, generate_text(30, 2005)),
    ]


def documents(
    spark: SparkSession, records: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` tuples, adding columns with conflicting names."""
    padded = [(*record, None, None)[:4] for record in records]
    docs = spark.createDataFrame(
        padded, "doc_id long, text string, lang string, source string"
    ).coalesce(partitions)
    return docs.withColumns(
        {"n_chars": F.length("text").cast("long")}
        | dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("clash"))
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the selected columns as a multiset of row tuples."""
    return Counter(map(tuple, df.select(*columns).collect()))


def split_words(text: str | None) -> list[str]:
    """Split on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def id_order(doc_id: int | None) -> float:
    """Return a sort key that orders null ids last."""
    return float("inf") if doc_id is None else doc_id
