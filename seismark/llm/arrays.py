"""Array steps that tasks use to work on a whole batch of texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The odd multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_BYTE_LIMITS = np.array([256**count for count in range(8)], np.uint64)
_BYTE_LENGTH_THRESHOLDS = 64


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values, one to one."""
    values = values.astype(np.uint64)
    for shift, multiplier in zip((30, 27), _MIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    values ^= values >> np.uint64(31)
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of consecutive pieces starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of consecutive pieces, the number of its piece."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    values = np.repeat(starts - offsets[:-1], lengths)
    values += np.arange(offsets[-1])
    return values


def changes(*columns: np.ndarray) -> np.ndarray:
    """Mark the first row and each row that differs from the one before."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def find_runs(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of the runs whose first rows are marked."""
    starts = np.flatnonzero(first)
    return starts, np.diff(starts, append=len(first))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Add up the values between consecutive offsets; an empty stretch gives zero."""
    filled = offsets[1:] > offsets[:-1]
    totals = np.zeros(
        (len(filled), *values.shape[1:]),
        np.int64 if values.dtype == bool else values.dtype,
    )
    totals[filled] = np.add.reduceat(
        values[: offsets[-1]], offsets[:-1][filled], dtype=totals.dtype
    )
    return totals


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Combine each ``width`` consecutive hashes into one that depends on their order."""
    count = max(len(hashes) - width + 1, 0)
    combined = hashes[:count].copy()
    for step in range(1, width):
        combined *= GOLDEN_GAMMA
        combined += hashes[step : step + count]
    return mix64(combined)


def minimisers(hashes: np.ndarray, width: int) -> np.ndarray:
    """For each ``width`` consecutive hashes, the index of the leftmost one with the least upper half."""
    count = max(len(hashes) - width + 1, 0)
    least = hashes & np.uint64(0xFFFFFFFF00000000)
    least |= np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width and count:
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    return least[:count].astype(np.uint32)


def merge_spans(
    groups: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unite the spans of each group that touch or overlap. The result is sorted by group and start."""
    order = np.lexsort((starts, groups))
    groups = groups[order]
    starts = starts[order].astype(np.int64)
    ends = ends[order].astype(np.int64)
    shifts = np.cumsum(changes(groups)) * (ends.max(initial=0) + 1)
    reach = np.maximum.accumulate(ends + shifts) - shifts
    first = changes(groups)
    first[1:] |= starts[1:] > reach[:-1]
    heads, lengths = find_runs(first)
    return groups[heads], starts[heads], reach[heads + lengths - 1]


def pad_bytes(data: np.ndarray, beyond: int = 0) -> np.ndarray:
    """Bytes followed by enough zeros for a wide read of ``eight_bytes`` up to ``beyond`` their end."""
    return np.concatenate([data, np.zeros(beyond + _BYTE_LENGTH_THRESHOLDS, np.uint8)])


def uint64_view(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """A view of the 64-bit number that starts at each byte."""
    return np.ndarray(len(data) - 7, f"{byte_order}u8", data, strides=(1,))


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between consecutive offsets, without a copy."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def copy_slices(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Copies of stretches of ``data``, which may overlap."""
    step = 2**13
    parts = [
        data[ranges(starts[at : at + step], lengths[at : at + step])]
        for at in range(0, len(starts), step)
    ]
    return binary_array(np.concatenate([data[:0], *parts]), lengths_to_offsets(lengths))


def flatten_strings(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings without nulls, one after the other, and their offsets."""
    if not len(strings):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    strings = strings.cast(pa.large_binary())
    _, offset_buffer, data = strings.buffers()
    offsets = np.frombuffer(
        offset_buffer, np.int64, len(strings) + 1, 8 * strings.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def multikey_quicksort(
    data: np.ndarray, starts: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the strings of ``length`` bytes at ``starts`` of padded ``data``.

    Returns their order, and how many leading bytes each shares with the one before it. Strings are
    quicksorted on a key of their first bytes, and only those that tie move on to the next key. All
    tied runs of one depth are sorted in one call, with the run's number on top of the key.
    """
    view = uint64_view(data, ">")
    order = np.arange(len(starts))
    shared = np.zeros(len(starts), np.int64)
    places = order.copy()
    run = np.zeros(len(starts), np.uint64)
    depth = 0
    while len(places) and depth < length:
        width = min((64 - int(run[-1]).bit_length()) // 8, length - depth)
        rows = order[places]
        keys = view[starts[rows] + depth].astype(np.uint64) >> np.uint64(64 - 8 * width)
        if width < 8:
            keys |= run << np.uint64(8 * width)
        by_key = np.argsort(keys, kind="quicksort")
        order[places], keys = rows[by_key], keys[by_key]

        inside = np.flatnonzero(run[1:] == run[:-1])
        unequal_bytes = np.searchsorted(
            _BYTE_LIMITS, keys[inside] ^ keys[inside + 1], "right"
        )
        shared[places[inside + 1]] = depth + width - unequal_bytes

        first = changes(keys)
        tied = ~(first & np.append(first[1:], True))
        places = places[tied]
        run = np.cumsum(first[tied], dtype=np.uint64)
        depth += width
    return order, shared
