"""Arrow batches of texts as NumPy arrays, for the work that tasks do on many texts at once."""

import itertools
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_STEPS = ((30, np.uint64(0xBF58476D1CE4E5B9)), (27, np.uint64(0x94D049BB133111EB)))

_LOW_BYTES = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """The words of some texts, in order: each one's place in the ``vocabulary``, and the number of its text."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray | int, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Many ranges laid end to end: for each of their elements, the number of its range and its value."""
    owners = np.repeat(np.arange(len(counts)), counts)
    return (
        owners,
        np.arange(len(owners)) + (starts - counts_to_offsets(counts)[:-1])[owners],
    )


def run_start_mask(*sorted_columns: np.ndarray) -> np.ndarray:
    """Which rows differ from the row before."""
    differs = np.zeros(len(sorted_columns[0]), bool)
    differs[:1] = True
    for column in sorted_columns:
        differs[1:] |= column[1:] != column[:-1]
    return differs


def slice_by_size(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Cut a sequence of items into runs that exceed ``budget`` by at most their last item."""
    starts = np.flatnonzero(
        run_start_mask(counts_to_offsets(sizes)[:-1] // budget)
    ).tolist()
    return itertools.starmap(slice, itertools.pairwise([*starts, len(sizes)]))


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """The size of each text, 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def split_batches(
    batches: Iterable[pa.RecordBatch], budget: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """The rows of the batches, with about ``budget`` bytes of ``text`` at a time. This bounds a task's memory."""
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_size(byte_lengths(batch["text"]), budget)
    )


def apply_in_chunks(
    compute: Callable[[pa.Array], pa.Array], texts: pa.Array, budget: int = SLICE_BYTES
) -> pa.Array:
    """``compute(texts)``, given about ``budget`` bytes at a time."""
    return pa.concat_arrays(
        [compute(texts[rows]) for rows in slice_by_size(byte_lengths(texts), budget)]
    )


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and their offsets."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offset_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, binary.offset * 8)
    return (
        np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The stretches of ``data`` between byte ``offsets``, as Arrow values."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64)),
        pa.py_buffer(data.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def rows_to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Each row of a matrix as one Arrow value."""
    return to_binary_array(
        matrix, np.arange(len(matrix) + 1) * matrix.shape[1] * matrix.itemsize
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers, one to one."""
    mixed = values.astype(np.uint64)
    for shift, factor in _MIX_STEPS:
        mixed ^= mixed >> shift
        mixed *= factor
    return mixed ^ (mixed >> 31)


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of the unsigned values between neighbouring offsets, modulo 2**64."""
    return np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])[offsets])


def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, with A-Z in lower case, and the offsets of the texts among them.

    The hash is the same on every machine. It takes in eight bytes at a time, straight from the texts.
    """
    data, offsets = get_bytes_and_offsets(
        pc.ascii_lower(pc.binary_join_element_wise(" ", texts, ""))
    )
    data = np.pad(data, (0, 8), constant_values=ord(" "))
    in_word = (data != ord(" ")) & (data - ord("\t") > ord("\r") - ord("\t"))
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = edges[::2] + 1
    lengths = edges[1::2] - edges[::2]
    eight_bytes = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    def hash_block(block_starts: np.ndarray, bytes_left: np.ndarray) -> np.ndarray:
        content = eight_bytes[block_starts] & _LOW_BYTES.take(bytes_left, mode="clip")
        return mix64(content + bytes_left.view(np.uint64) * GOLDEN_GAMMA)

    hashes = hash_block(starts, lengths)
    longer = np.flatnonzero(lengths > 8)
    owners, block = expand_ranges(1, (lengths[longer] - 1) >> 3)
    owners = longer[owners]
    np.add.at(
        hashes,
        owners,
        hash_block(starts[owners] + 8 * block, lengths[owners] - 8 * block),
    )
    return hashes, starts.searchsorted(offsets)


def compute_set_digests(hashes: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """A 128-bit digest of each run of distinct hashes, whatever their order."""
    return rows_to_binary_array(
        np.column_stack(
            [segment_sum(hashes, offsets), segment_sum(mix64(hashes), offsets)]
        )
    )


def tokenize_lowercase(texts: pa.Array) -> TokenizedTexts:
    """The words of the texts, with A-Z in lower case."""
    pieces = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    encoded = pc.list_flatten(pieces).dictionary_encode()
    codes = encoded.indices.to_numpy()
    is_word = (byte_lengths(encoded.dictionary) > 0)[codes]
    return TokenizedTexts(
        encoded.dictionary,
        codes[is_word],
        pc.list_parent_indices(pieces).to_numpy()[is_word],
    )
