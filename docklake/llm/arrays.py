"""Hashes and ragged arrays in NumPy, for the work inside a task."""

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = 0xBF58476D1CE4E5B9
_SECOND_MULTIPLIER = 0x94D049BB133111EB
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Map whole numbers one to one onto 64-bit numbers that look random."""
    bits = values.astype(np.uint64)
    bits += np.uint64(_GOLDEN)
    for shift, multiplier in ((30, _FIRST_MULTIPLIER), (27, _SECOND_MULTIPLIER)):
        bits ^= bits >> shift
        bits *= np.uint64(multiplier)
    bits ^= bits >> 31
    return bits


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each ``data[start:end]``, read eight bytes at a time."""
    starts, lengths = starts * data.itemsize, (ends - starts) * data.itemsize
    padded = np.concatenate([data.view(np.uint8), np.zeros(8, np.uint8)])
    eight_from = np.ndarray(data.nbytes + 1, "<u8", padded, strides=(1,))
    hashes = mix64(
        eight_from[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    longer = np.flatnonzero(lengths > 8)
    counts = (lengths[longer] - 1) // 8
    span = np.repeat(longer, counts)
    offset = 8 * concat_ranges(1, counts)
    chunks = (
        eight_from[starts[span] + offset]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span] - offset, 8)]
    )
    hashes[longer] += sum_per_row(
        mix64(chunks ^ mix64(offset)), lengths_to_offsets(counts)
    )
    return mix64(hashes)


class RollingHash:
    """Polynomial hashes of runs of consecutive values. After one pass, a run of any length costs the same."""

    def __init__(self, values: np.ndarray) -> None:
        powers = np.full(len(values), _FIRST_MULTIPLIER, np.uint64).cumprod()
        self._inverse_powers = np.full(
            len(values), pow(_FIRST_MULTIPLIER, -1, 1 << 64), np.uint64
        ).cumprod()
        self._prefixes = lengths_to_offsets(values * powers)

    def of(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """The hash of each ``values[start:start + length]``."""
        return mix64(
            (self._prefixes[starts + lengths] - self._prefixes[starts])
            * self._inverse_powers[starts]
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where rows of these lengths start when laid end to end, and where the last one ends."""
    totals = np.cumsum(lengths)
    return np.concatenate([np.zeros(1, totals.dtype), totals])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """All ``range(start, start + length)``, one after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def offsets_to_row_indices(bounds: np.ndarray) -> np.ndarray:
    """The number of the row that each value belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def sum_per_row(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each row of whole numbers, or its count of true flags."""
    return np.diff(lengths_to_offsets(values)[bounds])


def covered(size: int, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
    """Which of ``size`` positions lie in at least one of the runs, which may overlap."""
    steps = np.bincount(starts, minlength=size + 1) - np.bincount(
        starts + lengths, minlength=size + 1
    )
    return np.cumsum(steps[:size]) > 0


def flag_run_starts(values: np.ndarray) -> np.ndarray:
    """Flags the values that differ from the one before. In sorted values, these are the distinct ones."""
    flags = np.ones(len(values), bool)
    flags[1:] = values[1:] != values[:-1]
    return flags


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    """The rows as an Arrow column of lists."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[pa.Array, np.ndarray]:
    """The values and row bounds of an Arrow column of lists. A null list is empty."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    return lists.flatten(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )
