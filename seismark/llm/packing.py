"""Bin packing of pieces into as few sequences as possible, using dominance reduction and best-fit decreasing.

Pieces of equal length are interchangeable, so the packing for the whole corpus is planned on the
length histogram, which has at most ``capacity`` entries. The plan is a list of *patterns*: the piece
lengths in a sequence, and the number of sequences with that layout. Spark then assigns row numbers in
length order, and each row number determines the piece's sequence and offset.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seismark.llm.frames import unique_column_name, with_batch_columns, materialize
from seismark.operators.ordering import number_rows


class PackingPattern(NamedTuple):
    """A layout of ordered ``(length, copies)`` pairs, and the number of ``sequences`` that use it."""

    contents: tuple[tuple[int, int], ...]
    sequences: int


def pack_pieces(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` columns to pieces whose ``length`` is between 1 and ``capacity``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Pieces of equal length are
    ordered by ``doc_id`` and ``piece``; rows that also tie on those columns still get distinct
    positions. A null or out-of-range length raises ``ValueError``, because the piece cannot be packed.
    """
    pieces = materialize(pieces, "pieces")
    # Group out-of-range lengths under a single null key to keep the histogram bounded.
    length_counts = pieces.groupBy(
        F.when(F.col("length").between(1, capacity), F.col("length")).alias("length")
    ).count()
    histogram = dict(length_counts.collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )
    first_row, first_sequence, copies, offset, length = _build_slot_table(
        plan_sequences(histogram, capacity)
    ).T

    def assign_positions(_: pa.Array, row_numbers: pa.Array) -> dict[str, np.ndarray]:
        slot = np.searchsorted(first_row, row_numbers.to_numpy(), "right") - 1
        sequence_index, copy_index = np.divmod(
            row_numbers.to_numpy() - first_row[slot], copies[slot]
        )
        return {
            "sequence_id": first_sequence[slot] + sequence_index,
            "offset": offset[slot] + copy_index * length[slot],
        }

    row_column = unique_column_name(pieces, "_position")
    numbered = number_rows(pieces, ["length", "doc_id", "piece"], row_column)
    return with_batch_columns(
        numbered,
        "sequence_id long, offset long",
        assign_positions,
        F.lit(b""),
        F.col(row_column),
    ).drop(row_column)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence, with its concatenated ``ids`` and the ``doc_ids`` and ``offsets`` of its pieces."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    ids = F.aggregate(
        "pieces", F.lit(b""), lambda acc, piece: F.concat(acc, piece["ids"])
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces)
        .withColumn("ids", ids)
        .selectExpr(
            "sequence_id", "ids", "pieces.doc_id AS doc_ids", "pieces.offset AS offsets"
        )
    )


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Return patterns that together contain exactly ``histogram[length]`` pieces of each length."""
    counts = np.zeros(capacity + 1, np.int64)
    for length, count in histogram.items():
        counts[length] = count
    return fix_dominant_sets(counts) + best_fit_decreasing(counts)


def fix_dominant_sets(counts: np.ndarray) -> list[PackingPattern]:
    """Apply the Martello-Toth reduction: return patterns of an optimal packing, subtracting them from ``counts``.

    A set dominates the other feasible sets for a piece's sequence if each of them can be partitioned into
    subsets that fit within its members. Removing pieces only eliminates feasible sets, so a dominant set
    stays dominant and is repeated as many times as the remaining counts allow.
    """
    patterns = []
    capacity = len(counts) - 1
    previous_size = -1
    while len(patterns) > previous_size:
        previous_size = len(patterns)
        for length in np.flatnonzero(counts)[::-1].tolist():
            while (
                counts[length]
                and (partners := _dominant_partners(counts, length, capacity - length))
                is not None
            ):
                members = [length, *partners]
                contents = tuple(
                    (member, members.count(member)) for member in dict.fromkeys(members)
                )
                num_sequences = int(
                    min(counts[member] // copies for member, copies in contents)
                )
                for member, copies in contents:
                    counts[member] -= copies * num_sequences
                patterns.append(PackingPattern(contents, num_sequences))
    return patterns


def _dominant_partners(
    counts: np.ndarray, length: int, free_space: int
) -> list[int] | None:
    """Return up to two piece lengths that dominate all other ways to fill ``free_space``, or None."""
    available_counts = counts[: free_space + 1].copy()
    if length <= free_space:
        available_counts[length] -= 1
    # The checks below involve at most three pieces, so three copies of each length are enough.
    sizes = np.repeat(np.arange(free_space + 1), np.minimum(available_counts, 3))
    if not len(sizes):
        return []
    largest = int(sizes[-1])
    if largest == free_space or len(sizes) == 1 or sizes[0] + sizes[1] > free_space:
        return [largest]
    if len(sizes) > 2 and sizes[:3].sum() <= free_space:
        return None

    # At most two pieces fit. Pair each piece with the largest preceding one that still fits.
    partner_idx = (
        np.minimum(
            np.searchsorted(sizes, free_space - sizes, "right"), np.arange(len(sizes))
        )
        - 1
    )
    larger = sizes[partner_idx >= 0]
    smaller = sizes[partner_idx[partner_idx >= 0]]
    if (larger + smaller).max() <= largest:
        return [largest]
    second = int(smaller[-1])
    is_dominant = larger[-1] == largest and np.all(
        (smaller <= second) | (larger + smaller <= largest)
    )
    return [largest, second] if is_dominant else None


def best_fit_decreasing(counts: np.ndarray) -> list[PackingPattern]:
    """Assign each piece, longest first, to the fullest sequence it fits in, updating identical sequences in bulk."""
    capacity = len(counts) - 1
    patterns_by_space: dict[int, list[PackingPattern]] = defaultdict(list)
    free_spaces: list[int] = []

    def add_pattern(pattern: PackingPattern, free_space: int) -> None:
        if pattern.sequences:
            if not patterns_by_space[free_space]:
                insort(free_spaces, free_space)
            patterns_by_space[free_space].append(pattern)

    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            idx = bisect_left(free_spaces, length)
            if idx == len(free_spaces):
                free_space, target = capacity, PackingPattern(
                    (), -(-remaining // (capacity // length))
                )
            else:
                free_space = free_spaces[idx]
                target = patterns_by_space[free_space].pop()
                if not patterns_by_space[free_space]:
                    del free_spaces[idx]
            # The chosen sequence remains the best fit until it runs out of space, so add as many copies as fit.
            copies = min(free_space // length, remaining)
            num_sequences = min(target.sequences, remaining // copies)
            add_pattern(
                PackingPattern((*target.contents, (length, copies)), num_sequences),
                free_space - copies * length,
            )
            if target.contents:
                add_pattern(
                    target._replace(sequences=target.sequences - num_sequences),
                    free_space,
                )
            remaining -= copies * num_sequences
    return [
        pattern
        for free_space in free_spaces
        for pattern in patterns_by_space[free_space]
    ]


def _build_slot_table(patterns: list[PackingPattern]) -> np.ndarray:
    """Return one row per pattern and length: first row number, first sequence id, copies, offset and length."""
    slots, first_sequence = [], 0
    for contents, num_sequences in patterns:
        offset = 0
        for length, copies in contents:
            slots.append(
                (copies * num_sequences, first_sequence, copies, offset, length)
            )
            offset += copies * length
        first_sequence += num_sequences
    table = np.array(sorted(slots, key=lambda slot: slot[-1]), np.int64).reshape(-1, 5)
    table[:, 0] = np.cumsum(table[:, 0]) - table[:, 0] + 1
    return table
