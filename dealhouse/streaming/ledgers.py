"""Per-deal state tables (ledgers), laid out so that micro-batch cost scales with batch size, not table size.

Entries are sorted by ``deal_id`` on write, so Parquet min/max statistics can skip IDs that are not in a batch.
"""

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealhouse.operators.sizing import estimate_input_bytes
from dealhouse.sources.table import Table

WRITES_BETWEEN_COMPACTIONS = 16
MAX_LIVE_WRITES = 1000
MIN_COMPACTION_RATIO = 0.25
_BLOCK_BITS = 10
_MAX_BLOCKS = 100_000
_MAX_RANGES = 64


def append_entries(ledger: Table, entries: DataFrame, token: str) -> DataFrame:
    """Append a batch's entries idempotently and return the written rows."""
    return ledger.append(entries.sortWithinPartitions("deal_id"), token)


def overwrite_ledger(ledger: Table, entries: DataFrame) -> DataFrame:
    """Overwrite the ledger with ``entries``, sorted so that each file covers one ``deal_id`` range."""
    return ledger.replace(entries.orderBy("deal_id"))


def read_entries_for_batch(ledger: Table, batch: DataFrame) -> DataFrame:
    """Read all entries for the deals in ``batch`` using predicate pushdown. The result may include other deals.

    Up to 100,000 blocks of 1,024 IDs are merged across their smallest gaps into at most 64 range predicates.
    A batch that spans more blocks falls back to a full scan.
    """
    entries = ledger.find()
    if entries is None:
        return ledger.no_rows()
    block_rows = (
        batch.select(F.shiftright("deal_id", _BLOCK_BITS))
        .dropna()
        .distinct()
        .take(_MAX_BLOCKS + 1)
    )
    if len(block_rows) > _MAX_BLOCKS:
        return entries
    blocks = sorted(block for (block,) in block_rows)
    widest_gaps = sorted(
        range(1, len(blocks)), key=lambda index: blocks[index - 1] - blocks[index]
    )[: _MAX_RANGES - 1]
    predicates = (
        f"deal_id BETWEEN {blocks[start] << _BLOCK_BITS}L AND {((blocks[end - 1] + 1) << _BLOCK_BITS) - 1}L"
        for start, end in pairwise(sorted({0, *widest_gaps, len(blocks)}))
    )
    return entries.filter(" OR ".join(predicates) or "false")


def split_base_and_changes(ledger: Table) -> tuple[DataFrame, DataFrame | None]:
    """Split a ledger into its base (the oldest live write) and its changes (later writes, or None)."""
    writes = ledger.live_writes()
    if len(writes) < 2:
        return ledger.read(), None
    return ledger.read_writes(writes[:1]), ledger.read_writes(writes[1:])


def is_compaction_due(ledger: Table) -> bool:
    """Return whether to compact, using write count and size ratio thresholds that limit write amplification."""
    num_writes = len(ledger.live_writes())
    if num_writes <= WRITES_BETWEEN_COMPACTIONS:
        return False
    base, changes = split_base_and_changes(ledger)
    return num_writes > MAX_LIVE_WRITES or estimate_input_bytes(
        changes
    ) >= MIN_COMPACTION_RATIO * estimate_input_bytes(base)


def compact_if_due(ledger: Table, get_current_entries: Callable[[], DataFrame]) -> None:
    """Overwrite the ledger with its current entries if compaction is due."""
    if is_compaction_due(ledger):
        overwrite_ledger(ledger, get_current_entries())
