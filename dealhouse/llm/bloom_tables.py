"""Vectorized invertible Bloom lookup tables (Goodrich and Mitzenmacher, 2011; Eppstein et al., 2011).

Each table has three equal-sized subtables, and a digest hashes to one cell in each. A cell stores the count of its
digests, their XOR and the XOR of their checksums. A batch of tables is a matrix of cells with one row per table.
"""

from dataclasses import dataclass

import numpy as np

from dealhouse.llm.arrays import GOLDEN_RATIO, mix64

CELL_DTYPE = np.dtype([("count", "<i4"), ("checks", "<u4"), ("digests", "<u8")])
NUM_SUBTABLES = 3


@dataclass(frozen=True)
class PeelResult:
    """A mask of ``resolved`` tables and their recovered digests, each with a ``table`` index and ``sign`` (1 or -1)."""

    resolved: np.ndarray
    table: np.ndarray
    digest: np.ndarray
    sign: np.ndarray


def build_tables(
    table_ids: np.ndarray, digests: np.ndarray, num_tables: int, num_cells: int
) -> np.ndarray:
    """Build ``num_tables`` tables of ``num_cells`` cells, inserting each digest into its table in ``table_ids``."""
    tables = np.zeros((num_tables, num_cells), CELL_DTYPE)
    _insert(tables, table_ids, digests, np.ones(len(digests), np.int32))
    return tables


def count_digests(tables: np.ndarray) -> np.ndarray:
    """Return the number of digests in each table."""
    return tables["count"].sum(axis=1) // NUM_SUBTABLES


def peel_difference(old: np.ndarray, new: np.ndarray) -> PeelResult:
    """Subtract the ``old`` tables from the ``new`` ones and recover the symmetric difference of each pair.

    A pure cell contains a single digest. Removing that digest from its other cells can make them pure too. A pair is
    resolved if its residual is empty, which is likely when there are far fewer differing digests than cells.
    """
    residual = new.copy()
    residual["count"] -= old["count"]
    residual["checks"] ^= old["checks"]
    residual["digests"] ^= old["digests"]
    recovered, made_progress = [], True
    while made_progress:
        made_progress = False
        for subtable, cells in enumerate(np.split(residual, NUM_SUBTABLES, axis=1)):
            table_ids, cell_indices = np.nonzero(np.abs(cells["count"]) == 1)
            candidates = cells[table_ids, cell_indices]
            is_pure = (
                candidates["checks"] == _compute_checksums(candidates["digests"])
            ) & (
                cell_indices
                == _get_cell_indices(candidates["digests"], subtable, residual)
            )
            table_ids = table_ids[is_pure]
            candidates = candidates[is_pure]
            _insert(residual, table_ids, candidates["digests"], -candidates["count"])
            recovered.append((table_ids, candidates["digests"], candidates["count"]))
            made_progress |= bool(len(table_ids))
    resolved = ~residual.view(np.uint64).any(axis=1)
    table_ids, digests, signs = map(np.concatenate, zip(*recovered))
    return PeelResult(
        resolved,
        table_ids[resolved[table_ids]],
        digests[resolved[table_ids]],
        signs[resolved[table_ids]],
    )


def _insert(
    tables: np.ndarray, table_ids: np.ndarray, digests: np.ndarray, signs: np.ndarray
) -> None:
    cells = tables.reshape(-1)
    checksums = _compute_checksums(digests)
    num_cells = tables.shape[1]
    for subtable in range(NUM_SUBTABLES):
        indices = (
            table_ids * num_cells
            + subtable * (num_cells // NUM_SUBTABLES)
            + _get_cell_indices(digests, subtable, tables)
        )
        np.add.at(cells["count"], indices, signs)
        np.bitwise_xor.at(cells["checks"], indices, checksums)
        np.bitwise_xor.at(cells["digests"], indices, digests)


def _get_cell_indices(
    digests: np.ndarray, subtable: int, tables: np.ndarray
) -> np.ndarray:
    """Hash digests to subtable cells. The table size seeds the hash, so a retry with a larger table is independent."""
    num_cells = tables.shape[1]
    return (
        mix64(digests + np.uint64(num_cells + subtable)) % (num_cells // NUM_SUBTABLES)
    ).view(np.int64)


def _compute_checksums(digests: np.ndarray) -> np.ndarray:
    return mix64(digests ^ GOLDEN_RATIO).astype(np.uint32)
