"""NumPy helpers for ragged arrays, stored as flat values plus offsets.

Sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``, as in Arrow.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


def mix_hash(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash 64-bit integers with SplitMix64. Each seed gives a different permutation."""
    hashes = values.astype(np.uint64)
    hashes += np.uint64((seed + 1) * _GOLDEN % 2**64)
    for shift, multiplier in ((30, _FIRST_MIX), (27, _SECOND_MIX)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    hashes ^= hashes >> np.uint64(31)
    return hashes


def hash_to_buckets(values: np.ndarray, num_bits: int, seed: int = 0) -> np.ndarray:
    """Hash each value into one of ``2 ** num_bits`` buckets."""
    return (mix_hash(values, seed) >> np.uint64(64 - num_bits)).view(np.int64)


def ngram_hashes(symbols: np.ndarray, length: int) -> np.ndarray:
    """Return a 64-bit hash of each n-gram of ``length`` symbols."""
    hashes = symbols.astype(np.uint64)
    for level, step in enumerate(_doubling_steps(length)):
        hashes = (
            hashes[:-step] * np.uint64(pow(_GOLDEN, 2**level, 2**64)) + hashes[step:]
        )
    return hashes * np.uint64(_FIRST_MIX)


def sliding_minimum(values: np.ndarray, length: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``length`` values."""
    for step in _doubling_steps(length):
        values = np.minimum(values[:-step], values[step:])
    return values


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_sequence_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the sequence index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = offsets_of(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def full_window_mask(offsets: np.ndarray, length: int) -> np.ndarray:
    """Flag the positions where a window of ``length`` elements can start and fit its sequence."""
    mask = np.ones(offsets[-1], bool)
    tail_lengths = np.minimum(np.diff(offsets), length - 1)
    mask[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = False
    return mask


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def find_true_runs(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of True within each sequence."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def is_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Test membership like ``np.isin``, but by hashing instead of sorting."""
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)


def reduce_sequences(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each sequence with ``ufunc``. Empty sequences reduce to zero."""
    reduced = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype)
    is_nonempty = offsets[:-1] < offsets[1:]
    reduced[is_nonempty] = ufunc.reduceat(values, offsets[:-1][is_nonempty])
    return reduced


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array with one list per sequence."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine parallel arrays into an Arrow struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array holding the raw bytes of each sequence."""
    byte_offsets = (offsets * data.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of Arrow string or binary values, which must not be null."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[values.offset :][: len(values) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the code points and offsets of Arrow strings, which must not be null."""
    code_points = np.frombuffer(
        str(flat_bytes(texts)[0], "utf-8").encode("utf-32-le"), np.uint32
    )
    return code_points, offsets_of(pc.utf8_length(texts).to_numpy())


def _doubling_steps(length: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding window from 1 to ``length`` elements by doubling."""
    window_size = 1
    while window_size < length:
        step = min(window_size, length - window_size)
        yield step
        window_size += step
