"""Line-frequency quality filters: lines shared by many documents from the same host are removed as boilerplate.

Uses only built-in Spark expressions. Only line hashes and sizes are shuffled; the full text is shuffled only
if ``clean_text`` is selected.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealhouse.llm.documents import (
    DOCUMENT_KEY,
    get_passthrough_columns,
    select_keyed_texts,
)
from dealhouse.operators.joins import join_lookup
from dealhouse.session import materialize

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
_REPEAT_WINDOW_SIZE = 5
_MIN_PHRASE_WORDS = 3
_SYMBOLS = "#*$%&|<>"
_OTHER_WHITE_SPACE = "\t\n\v\f\r"
_PAGE_KEY = ["host_hash", "text_hash"]
_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
_RESERVED_COLUMNS = (
    *_PAGE_KEY,
    *_METRIC_COLUMNS,
    "base_failed",
    "kept",
    "removed",
    "n_removed_lines",
    "n_removed_words",
    "clean_text",
)


def apply_line_rules(
    docs: DataFrame,
    host: str = "source",
    max_documents: int = 10,
    max_share: float = 0.005,
    min_remaining_share: float = 0.2,
    carry: Sequence[str] = (),
    max_phrase_documents: int = 100,
) -> DataFrame:
    """Return each row's key, ``doc_id``, ``carry`` columns, base metrics, ``kept``, removal counts and ``clean_text``.

    Lines are normalized by lowercasing, replacing numbers with 0 and collapsing whitespace. A line is removed from a
    ``host`` if it appears in more than ``max_documents`` of the host's documents and in more than ``max_share`` of them.
    The share threshold would miss common phrases on large hosts, so a line of three or more words is also removed if
    it appears in more than ``max_phrase_documents`` of the host's documents, regardless of host size.
    Identical texts count as one document, so duplicates are left to deduplication instead of being flagged as
    boilerplate. A document is rejected if fewer than ten words or less than ``min_remaining_share`` of its words remain.

    Base metrics are computed on the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words covered by a repeated 5-gram). A text
    that is null, empty, under ten words or over 20% repeated words is marked ``base_failed`` and also rejected.
    Blank lines are never removed, and null is treated as a separate host.
    """
    passthrough_columns = get_passthrough_columns(carry, _RESERVED_COLUMNS)
    pages = select_keyed_texts(
        docs,
        "doc_id",
        *passthrough_columns.values(),
        F.xxhash64(F.col(host).cast("string")).alias("host_hash"),
    )
    removals = _find_boilerplate_lines(
        pages, max_documents, max_share, max_phrase_documents
    )
    pages_with_metrics = pages.select(
        "*", F.inline(F.array(_compute_base_metrics(F.col("text"))))
    )
    n_words = F.col("n_words")
    removed_lines = F.coalesce("removed", F.array())
    n_removed_words = F.coalesce("n_removed_words", F.lit(0))
    n_remaining_words = n_words - n_removed_words
    base_failed = (n_words < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    return join_lookup(pages_with_metrics, removals, _PAGE_KEY).select(
        *DOCUMENT_KEY,
        "doc_id",
        *passthrough_columns,
        *_METRIC_COLUMNS,
        base_failed.alias("base_failed"),
        (
            ~base_failed
            & (n_remaining_words >= MIN_WORDS)
            & (n_remaining_words >= min_remaining_share * n_words)
        ).alias("kept"),
        F.size(removed_lines).cast("long").alias("n_removed_lines"),
        n_removed_words.alias("n_removed_words"),
        _remove_lines(F.col("text"), removed_lines).alias("clean_text"),
    )


def _find_boilerplate_lines(
    pages: DataFrame, max_documents: int, max_share: float, max_phrase_documents: int
) -> DataFrame:
    """Return the boilerplate line numbers and their total word count for each (host, text) pair that has any."""
    normalized = F.regexp_replace(F.lower(F.array_join("words", " ")), "[0-9]+", "0")
    lines = materialize(
        pages.select(
            *_PAGE_KEY,
            F.posexplode(F.transform(F.split("text", "\n"), _words)).alias(
                "number", "words"
            ),
        )
        .filter(F.size("words") > 0)
        .select(
            *_PAGE_KEY,
            "number",
            F.xxhash64(normalized).alias("line"),
            F.size("words").alias("size"),
        )
        .distinct()
    )
    host_sizes = lines.groupBy("host_hash").agg(
        F.count_distinct("text_hash").alias("host_size")
    )
    is_common_phrase = (F.col("size") >= _MIN_PHRASE_WORDS) & (
        F.col("holders") > max_phrase_documents
    )
    frequent_lines = (
        lines.groupBy("host_hash", "line", "size")
        .agg(F.count_distinct("text_hash").alias("holders"))
        .filter((F.col("holders") > max_documents) | is_common_phrase)
    )
    exceeds_max_share = F.col("holders") > max_share * F.col("host_size")
    boilerplate = join_lookup(
        frequent_lines, host_sizes, ["host_hash"], "inner"
    ).filter(exceeds_max_share | is_common_phrase)
    return (
        join_lookup(lines, boilerplate, ["host_hash", "line"], "semi")
        .groupBy(*_PAGE_KEY)
        .agg(
            F.collect_list("number").alias("removed"),
            F.sum("size").alias("n_removed_words"),
        )
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), body)[0]


def _words(text: Column) -> Column:
    for character in _OTHER_WHITE_SPACE:
        text = F.replace(text, F.lit(character), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def _count_occurrences(text: Column, characters: str) -> Column:
    stripped = text
    for character in characters:
        stripped = F.replace(stripped, F.lit(character), F.lit(""))
    return F.octet_length(text) - F.octet_length(stripped)


def _compute_base_metrics(text: Column) -> Column:
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )

    def build_metrics(words: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": _count_occurrences(text, _SYMBOLS),
            "n_dup_lines": _let(
                non_blank_lines,
                lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
            ),
            "n_repeat_words": F.when(
                F.size(words) > _REPEAT_WINDOW_SIZE,
                _let(_hash_word_windows(words), _count_repeated_words),
            ).otherwise(0),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    return _let(_words(text), build_metrics)


def _hash_word_windows(words: Column) -> Column:
    starts = F.sequence(F.lit(0), F.size(words) - _REPEAT_WINDOW_SIZE)
    return F.transform(
        starts,
        lambda start: F.xxhash64(
            *(F.get(words, start + offset) for offset in range(_REPEAT_WINDOW_SIZE))
        ),
    )


def _count_repeated_words(window_hashes: Column) -> Column:
    """Count the words covered by repeated windows, counting overlaps once. Repeats are found by sorting the hashes."""

    def find_repeat_starts(sorted_entries: Column) -> Column:
        def is_repeated(entry: Column, index: Column) -> Column:
            return entry["hash"].isin(
                F.get(sorted_entries, index - 1)["hash"],
                F.get(sorted_entries, index + 1)["hash"],
            )

        return F.sort_array(F.filter(sorted_entries, is_repeated)["start"])

    def count_covered_words(starts: Column) -> Column:
        gaps = F.transform(
            starts,
            lambda start, index: F.least(
                F.get(starts, index + 1) - start, F.lit(_REPEAT_WINDOW_SIZE)
            ),
        )
        return F.aggregate(gaps, F.lit(0), lambda acc, gap: acc + gap)

    entries = F.transform(
        window_hashes,
        lambda window_hash, start: F.struct(
            window_hash.alias("hash"), start.alias("start")
        ),
    )
    total = _let(_let(F.sort_array(entries), find_repeat_starts), count_covered_words)
    return F.when(
        F.size(F.array_distinct(window_hashes)) == F.size(window_hashes), 0
    ).otherwise(total)


def _remove_lines(text: Column, line_numbers: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(remaining_indices, lambda index: F.get(lines, index)), "\n"
        )

    return F.when(F.size(line_numbers) == 0, text).otherwise(
        _let(F.split(text, "\n"), join_remaining_lines)
    )
