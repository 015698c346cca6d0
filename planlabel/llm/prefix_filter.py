"""Executor-side candidate filters for the line similarity join.

Based on Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). With tokens in a global order,
rarest first, two sets ``x`` and ``y`` with Jaccard similarity of at least ``t`` pass all of these filters:

- prefix: their prefixes overlap, where the prefix of ``x`` is its first ``|x| - ceil(t * |x|) + 1`` tokens;
- length: ``t * |x| <= |y|``, and vice versa;
- position: from their first shared token on, each has at least ``t / (1 + t) * (|x| + |y|)`` tokens;
- bitmap (Sandes et al., 2020): if each token flips one bit, their bitmaps differ in at most
  ``(1 - t) / (1 + t) * (|x| + |y|)`` bits.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from planlabel.llm.batches import (
    to_binary_array,
    rows_to_binary_array,
    get_bytes_and_offsets,
    hash_words,
    tokenize_lowercase,
    counts_to_offsets,
    expand_ranges,
    run_start_mask,
    compute_set_digests,
)

SKETCH_SCHEMA = (
    "doc_id bigint, line_no int, digest binary, size int, bitmap binary, prefix binary"
)

# One posting per prefix token of a line. ``longest`` is the largest set size the positional filter allows for it.
POSTING_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("bitmap", "<u8", 2),
        ("line_no", "<i4"),
        ("token", "<u4"),
        ("size", "<i4"),
        ("longest", "<i4"),
    ]
)
_PAIRS_PER_BATCH = 1 << 18
_MIN_STEP = 4


def _min_match_sizes(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    return -(-sizes.astype(np.int64) * threshold.numerator // threshold.denominator)


def sketch_lines(
    docs: pa.RecordBatch, count_levels: np.ndarray, threshold: Fraction
) -> pa.RecordBatch:
    """Compute the sketch (digest, size, bitmap and prefix) of each line that has at least one word.

    A token is a word's hash with its quantized count as the leading byte, so sorting puts the rarest first.
    """
    lines = pc.split_pattern(docs["text"].fill_null(""), "\n")
    doc_indices, line_numbers = expand_ranges(0, lines.value_lengths().to_numpy())
    hashes, word_offsets = hash_words(lines.flatten())
    tokens = (
        count_levels.take((hashes % len(count_levels)).view(np.int64)).astype(np.uint64)
        << 56
        | hashes >> 8
    )
    line_indices = np.arange(
        len(doc_indices), dtype=np.min_scalar_type(len(doc_indices))
    ).repeat(np.diff(word_offsets))
    rarity_order = np.argsort(tokens)
    tokens = tokens[rarity_order[np.argsort(line_indices[rarity_order], kind="stable")]]

    distinct_mask = run_start_mask(line_indices, tokens)
    tokens = tokens[distinct_mask]
    line_indices = line_indices[distinct_mask]
    starts = np.flatnonzero(run_start_mask(line_indices))
    nonblank_lines = line_indices[starts]
    offsets = np.append(starts, len(tokens))
    sizes = np.diff(offsets)

    bits = np.uint64(1) << (tokens & 63)
    upper_bits = bits * (tokens >> 6 & 1)
    bitmaps = [
        np.bitwise_xor.reduceat(half, starts)
        for half in (upper_bits, bits ^ upper_bits)
    ]
    prefix_sizes = sizes - _min_match_sizes(sizes, threshold) + 1
    prefixes = tokens[expand_ranges(starts, prefix_sizes)[1]].astype(
        POSTING_DTYPE["token"]
    )
    return pa.record_batch(
        {
            "doc_id": docs["doc_id"].take(doc_indices[nonblank_lines]),
            "line_no": line_numbers[nonblank_lines].astype(np.int32),
            "digest": compute_set_digests(tokens, offsets),
            "size": sizes.astype(np.int32),
            "bitmap": rows_to_binary_array(np.column_stack(bitmaps)),
            "prefix": to_binary_array(
                prefixes, counts_to_offsets(prefix_sizes) * prefixes.itemsize
            ),
        }
    )


def prefix_tokens(sketches: pa.RecordBatch) -> np.ndarray:
    """Return the prefix tokens of all lines as one flat array."""
    return get_bytes_and_offsets(sketches["prefix"])[0].view(POSTING_DTYPE["token"])


def build_postings(
    sketches: pa.RecordBatch,
    threshold: Fraction,
    selection: np.ndarray | slice = slice(None),
) -> np.ndarray:
    """Build a ``POSTING_DTYPE`` record for each token in ``prefix_tokens(sketches)[selection]``."""
    sizes = sketches["size"].to_numpy()
    line_indices, positions = (
        indices[selection]
        for indices in expand_ranges(0, sizes - _min_match_sizes(sizes, threshold) + 1)
    )
    postings = np.empty(len(line_indices), POSTING_DTYPE)
    for name in ("doc_id", "line_no", "size"):
        postings[name] = sketches[name].to_numpy()[line_indices]
    postings["bitmap"] = (
        get_bytes_and_offsets(sketches["bitmap"])[0]
        .view("<u8")
        .reshape(-1, 2)
        .take(line_indices, axis=0)
    )
    postings["token"] = prefix_tokens(sketches)[selection]
    max_size_sums = (
        (sizes[line_indices] - positions)
        * (threshold.numerator + threshold.denominator)
        // threshold.numerator
    )
    postings["longest"] = np.minimum(
        max_size_sums - sizes[line_indices], np.iinfo(np.int32).max
    )
    return postings


def are_similar(left: pa.Array, right: pa.Array, threshold: Fraction) -> np.ndarray:
    """Return whether each pair of lines meets the Jaccard threshold, comparing actual words rather than hashes."""
    words = tokenize_lowercase(pa.concat_arrays([left, right]))
    sides, pair_indices = np.divmod(words.owners, len(left))
    entries = np.sort((pair_indices << 32 | words.codes) << 1 | sides)
    distinct_per_side = entries[run_start_mask(entries)] >> 1
    size_sums = np.bincount(distinct_per_side >> 32, minlength=len(left))
    union_sizes = np.bincount(
        distinct_per_side[run_start_mask(distinct_per_side)] >> 32, minlength=len(left)
    )
    return (size_sums - union_sizes) * threshold.denominator >= np.maximum(
        union_sizes * threshold.numerator, 1
    )


def _sort_keys(tokens: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return tokens.astype(np.uint64) << 32 | sizes.astype(np.uint64)


class PrefixIndex:
    """An inverted index sorted by token and size, so the prefix and length filters need one range scan per probe."""

    def __init__(self, postings: np.ndarray, threshold: Fraction) -> None:
        self.postings = postings.take(
            np.argsort(_sort_keys(postings["token"], postings["size"]))
        )
        self._keys = _sort_keys(self.postings["token"], self.postings["size"])
        self._threshold = threshold

    def search(
        self, probes: np.ndarray, quota: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Pair each probe with up to ``quota`` earlier lines that pass all filters.

        Returns both sides of the candidate pairs, and a mask of the probes with more than ``quota`` candidates. A
        probe's range scan stops as soon as it exceeds the quota.
        """
        cursors = self._keys.searchsorted(
            _sort_keys(
                probes["token"], _min_match_sizes(probes["size"], self._threshold)
            )
        )
        stops = self._keys.searchsorted(
            _sort_keys(probes["token"], probes["longest"]), "right"
        )
        remaining_quota = np.full(len(probes), quota)
        pairs = [np.empty((2, 0), np.intp)]
        active = np.flatnonzero(cursors < stops)
        while len(active):
            steps = np.minimum(
                stops[active] - cursors[active],
                max(_MIN_STEP, _PAIRS_PER_BATCH // len(active)),
            )
            range_indices, posting_indices = expand_ranges(cursors[active], steps)
            passing = self._passing(probes, active[range_indices], posting_indices)
            counts = np.bincount(range_indices[passing], minlength=len(active))
            probe_indices = active[range_indices[passing]]
            pairs.append(
                np.stack([probe_indices, posting_indices[passing]])[
                    :, expand_ranges(0, counts)[1] < remaining_quota[probe_indices]
                ]
            )
            remaining_quota[active] -= counts
            cursors[active] += steps
            active = active[
                (cursors[active] < stops[active]) & (remaining_quota[active] >= 0)
            ]
        probe_indices, posting_indices = np.hstack(pairs)
        return (
            probes.take(probe_indices),
            self.postings.take(posting_indices),
            remaining_quota < 0,
        )

    def _passing(
        self, probes: np.ndarray, probe_indices: np.ndarray, posting_indices: np.ndarray
    ) -> np.ndarray:
        """Return indices of pairs whose posting precedes the probe and passes its positional and bitmap filters."""
        pair_indices = np.flatnonzero(
            probes["size"][probe_indices] <= self.postings["longest"][posting_indices]
        )
        later = probes.take(probe_indices[pair_indices])
        earlier = self.postings.take(posting_indices[pair_indices])
        hamming = sum(
            np.bitwise_count(later["bitmap"][:, half] ^ earlier["bitmap"][:, half])
            for half in (0, 1)
        )
        max_ratio = (1 - self._threshold) / (1 + self._threshold)
        size_sums = later["size"].astype(np.int64) + earlier["size"]
        same_document = earlier["doc_id"] == later["doc_id"]
        in_order = np.where(
            same_document,
            earlier["line_no"] < later["line_no"],
            earlier["doc_id"] < later["doc_id"],
        )
        return pair_indices[
            in_order
            & (
                hamming.astype(np.int64) * max_ratio.denominator
                <= size_sums * max_ratio.numerator
            )
        ]
