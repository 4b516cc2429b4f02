"""Batched invertible Bloom lookup tables (Goodrich and Mitzenmacher, 2011).

Each key is inserted into one cell in each of three rows. Subtracting two tables cancels their shared keys. Decoding
(peeling) recovers a key from a pure cell, which holds only that key, and removes it to expose more pure cells.
"""

from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from rackledger.llm.arrays import (
    GOLDEN_RATIO_64,
    distinct,
    mix64,
    counts_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    row_sums,
)

ROWS = 3
# A cell holds three sums over its keys: digest, packed length (high 32 bits) and count (low 32 bits), and checksum.
CELL_WORDS = 3

_FIRST_WIDTH = 2


class Keys(NamedTuple):
    """Keys for a batch of tables. ``sign`` is 1 for an added key and -1 for a subtracted key."""

    table: np.ndarray
    digest: np.ndarray
    length: np.ndarray
    sign: np.ndarray

    @classmethod
    def join(cls, parts: Iterable["Keys"]) -> "Keys":
        return cls(*map(np.concatenate, zip(*parts)))

    def take(self, selection: np.ndarray) -> "Keys":
        return Keys(*(column[selection] for column in self))

    def entries(self) -> np.ndarray:
        packed = self.length.view(np.uint64) << 32 | 1
        return np.stack(
            [self.digest, packed, mix64(mix64(self.digest) + packed)]
        ) * self.sign.view(np.uint64)


class Tables(NamedTuple):
    """A batch of tables with cells concatenated in row-major order. Each table's width is a power of two."""

    widths: np.ndarray
    cells: np.ndarray

    @classmethod
    def of(cls, keys: Keys, widths: np.ndarray) -> "Tables":
        tables = cls(widths, np.zeros((CELL_WORDS, ROWS * widths.sum()), np.uint64))
        tables._add(tables._cells_of(keys), np.tile(keys.entries(), ROWS))
        return tables

    @classmethod
    def smallest_for(cls, keys: Keys) -> "Tables":
        """Build each table at the smallest width that fully decodes, so that it can be rebuilt at any width."""
        widths = 2 ** np.ceil(np.log2(np.bincount(keys.table) // ROWS + 1)).astype(
            np.int64
        )
        pending = np.arange(len(widths))
        pending_keys = keys
        while len(pending):
            reindexed_keys = pending_keys._replace(
                table=np.searchsorted(pending, pending_keys.table)
            )
            _, is_decoded = cls.of(reindexed_keys, widths[pending]).peel()
            pending = pending[~is_decoded]
            pending_keys = pending_keys.take(np.isin(pending_keys.table, pending))
            widths[pending] *= 2
        return cls.of(keys, widths)

    @property
    def offsets(self) -> np.ndarray:
        return counts_to_offsets(ROWS * self.widths)

    def take(self, indices: np.ndarray) -> "Tables":
        return Tables(
            self.widths[indices],
            self.cells.take(
                concat_ranges(self.offsets[indices], ROWS * self.widths[indices]), 1
            ),
        )

    def peel(self) -> tuple[Keys, np.ndarray]:
        """Decode by peeling. Return the keys of the fully decoded tables and a mask identifying those tables."""
        residual = Tables(self.widths, self.cells.copy())
        table_by_cell = offsets_to_row_indices(self.offsets)
        dirty_cells = np.arange(len(table_by_cell))
        recovered = []
        while len(dirty_cells) or not recovered:
            cells = residual.cells.take(dirty_cells, axis=1)
            sign = np.where(cells[1].astype(np.int32) < 0, -1, 1)
            digest, packed = cells[:2] * sign.view(np.uint64)
            keys = Keys(
                table_by_cell[dirty_cells], digest, (packed >> 32).view(np.int64), sign
            )
            keys = keys.take((keys.entries() == cells).all(axis=0))
            keys = keys.take(
                distinct(keys.digest + keys.table.view(np.uint64) * GOLDEN_RATIO_64)[0]
            )
            dirty_cells = residual._cells_of(keys)
            residual._add(dirty_cells, -np.tile(keys.entries(), ROWS))
            recovered.append(keys)
        keys = Keys.join(recovered)
        is_decoded = row_sums(residual.cells.any(axis=0), self.offsets) == 0
        return keys.take(is_decoded[keys.table]), is_decoded

    def at_width(self, width: int) -> "Tables":
        """Resize the tables: fold wider ones by summing cells modulo ``width``; decode and rebuild narrower ones."""
        narrow = np.flatnonzero(self.widths < width)
        wide = np.flatnonzero(self.widths >= width)
        keys, is_decoded = self.take(narrow).peel()
        if not is_decoded.all():
            raise ValueError("a fingerprint is damaged")
        resized = Tables.of(
            keys._replace(table=narrow[keys.table]), np.full(len(self.widths), width)
        )

        row_widths = np.repeat(self.widths[wide], ROWS)
        row = np.repeat((ROWS * wide[:, None] + np.arange(ROWS)).ravel(), row_widths)
        resized._add(
            row * width
            + (concat_ranges(np.zeros_like(row_widths), row_widths) & width - 1),
            self.take(wide).cells,
        )
        return resized

    def minus(self, other: "Tables") -> Keys:
        """Return the symmetric difference of each pair of tables, retrying at twice the width if decoding fails."""
        pending, width, recovered = np.arange(len(self.widths)), _FIRST_WIDTH, []
        while len(pending) or not recovered:
            left, right = (
                tables.take(pending).at_width(width) for tables in (self, other)
            )
            keys, is_decoded = Tables(left.widths, left.cells - right.cells).peel()
            recovered.append(keys._replace(table=pending[keys.table]))
            pending, width = pending[~is_decoded], 2 * width
        return Keys.join(recovered)

    def _cells_of(self, keys: Keys) -> np.ndarray:
        widths = self.widths[keys.table]
        row = np.arange(ROWS)[:, None]
        columns = (
            mix64(keys.digest + (row + 1).view(np.uint64) * GOLDEN_RATIO_64).view(
                np.int64
            )
            & widths - 1
        )
        return (self.offsets[keys.table] + row * widths + columns).ravel()

    def _add(self, cell_indices: np.ndarray, entries: np.ndarray) -> None:
        for sums, words in zip(self.cells, entries):
            np.add.at(sums, cell_indices, words)
