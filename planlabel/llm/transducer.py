"""A SentencePiece model as a weighted finite-state transducer from bytes to piece ids.

The model is compiled into a cascade:

- the normaliser, a few rewrite rules that convert text to a canonical form;
- the lexicon, a trie of the pieces, whose final states emit the piece id, with the negated score as the cost, and
  return to the root;
- byte fallback, arcs at the root that emit a byte piece for each byte of an out-of-vocabulary character;
- for a BPE model, ``MergeRules``, which assigns infinite cost to adjacent pairs that BPE cannot produce. BPE scores are
  merge priorities, not log-probabilities, so without this the shortest path would not match the model's encoding.

Composing a text with the cascade gives a lattice with one node per byte. The encoding is its shortest path in the
tropical semiring, where costs add along a path and the minimum is taken over paths.
"""

import itertools
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

from planlabel.llm.batches import (
    to_binary_array,
    apply_in_chunks,
    get_bytes_and_offsets,
    counts_to_offsets,
    run_start_mask,
)
from planlabel.llm.merge_rules import MergeRules

_SPACE_MARK = "▁"
_Piece = ModelProto.SentencePiece
_LATTICE_BYTES = 128 << 10


class _TokenLattice(NamedTuple):
    """Arcs as first and last byte positions, shortest first. ``opens`` marks segment starts, which no arc crosses."""

    firsts: np.ndarray
    lasts: np.ndarray
    pieces: np.ndarray
    opens: np.ndarray


def _validate_model_support(model: ModelProto, pieces: Mapping[str, int]) -> None:
    trainer = model.trainer_spec
    normaliser = model.normalizer_spec
    unsupported_features = {
        "a type other than unigram or BPE": trainer.model_type
        not in (TrainerSpec.UNIGRAM, TrainerSpec.BPE),
        "no byte fallback": not trainer.byte_fallback,
        "a character map": normaliser.precompiled_charsmap,
        "unmarked or trailing spaces": not normaliser.escape_whitespaces
        or trainer.treat_whitespace_as_suffix,
        "user-defined or unused pieces": {_Piece.USER_DEFINED, _Piece.UNUSED}
        & {piece.type for piece in model.pieces},
        "characters that are no piece by themselves": set(" " + "".join(pieces))
        - pieces.keys(),
    }
    if found := [name for name, present in unsupported_features.items() if present]:
        raise ValueError(f"Cannot compile a model with {', '.join(found)}")


def _compile_normaliser(model: ModelProto) -> list[tuple[str, str]]:
    """Return the ordered regex rewrite rules. The transducer represents the model's space marker as a plain space."""
    rules = [(_SPACE_MARK, " ")]
    if model.normalizer_spec.remove_extra_whitespaces:
        rules = [("^ +", ""), (" {2,}", " "), *rules, (" +$", "")]
    if model.normalizer_spec.add_dummy_prefix:
        rules.append(("(?s)^.", r" \0"))
    return rules


def _compile_lexicon(pieces: Mapping[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """Build the trie's transition table by state and byte (0 if none) and each state's output piece id (-1 if none)."""
    ids_by_bytes = {piece.encode(): piece_id for piece, piece_id in pieces.items()}
    prefixes = sorted(
        {
            piece_bytes[:end]
            for piece_bytes in ids_by_bytes
            for end in range(len(piece_bytes) + 1)
        }
    )
    states = {prefix: state for state, prefix in enumerate(prefixes)}
    transitions = np.zeros((len(states), 256), np.min_scalar_type(len(states)))
    for prefix in prefixes[1:]:
        transitions[states[prefix[:-1]], prefix[-1]] = states[prefix]
    return transitions, np.array(
        [ids_by_bytes.get(prefix, -1) for prefix in prefixes], np.int32
    )


def _decode_piece(model: ModelProto, piece: _Piece, is_first: bool) -> bytes:
    if piece.type == _Piece.BYTE:
        return bytes.fromhex(piece.piece.removeprefix("<0x").removesuffix(">"))
    if piece.type == _Piece.NORMAL:
        text = piece.piece.replace(_SPACE_MARK, " ")
        return (
            text.removeprefix(" ")
            if is_first and model.normalizer_spec.add_dummy_prefix
            else text
        ).encode()
    return (
        model.trainer_spec.unk_surface.encode() if piece.type == _Piece.UNKNOWN else b""
    )


class PieceTransducer:
    """A compiled SentencePiece model that encodes and decodes entire Arrow arrays."""

    def __init__(self, model_bytes: bytes) -> None:
        model = ModelProto.FromString(model_bytes)
        vocab = list(enumerate(model.pieces))
        pieces = {
            entry.piece.replace(_SPACE_MARK, " "): piece_id
            for piece_id, entry in vocab
            if entry.type == _Piece.NORMAL
        }
        _validate_model_support(model, pieces)
        self._normaliser = _compile_normaliser(model)
        self._transitions, self._outputs = _compile_lexicon(pieces)
        self._costs = -np.array([piece.score for piece in model.pieces], np.float32)
        fallback = sorted(
            (entry.piece, piece_id)
            for piece_id, entry in vocab
            if entry.type == _Piece.BYTE
        )
        self._byte_pieces = np.array([piece_id for _, piece_id in fallback], np.int32)
        self._rules = (
            MergeRules(pieces, self._costs)
            if model.trainer_spec.model_type == TrainerSpec.BPE
            else None
        )
        self._keeps_words_apart = not any(" " in piece.lstrip(" ") for piece in pieces)
        self._unknown = model.trainer_spec.unk_id
        self._is_silent = np.array(
            [piece.type == _Piece.CONTROL for piece in model.pieces]
        )
        self._surfaces = pa.array(
            [
                _decode_piece(model, piece, is_first)
                for is_first in (False, True)
                for piece in model.pieces
            ]
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of piece ids.

        If no piece spans two words, every path returns to the root at word boundaries. A text's shortest path is then
        the concatenation of its words' shortest paths, so each distinct word in the batch is encoded only once.
        """
        for pattern, replacement in self._normaliser:
            texts = pc.replace_substring_regex(texts, pattern, replacement)
        data, offsets = get_bytes_and_offsets(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._keeps_words_apart:
            is_space = data == ord(" ")
            is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
        is_boundary[offsets] = True
        boundaries = np.append(np.flatnonzero(is_boundary), len(data))
        words = to_binary_array(data, boundaries).dictionary_encode()
        paths = apply_in_chunks(
            self._shortest_paths, words.dictionary, _LATTICE_BYTES
        ).take(words.indices)
        return pa.ListArray.from_arrays(
            paths.offsets.take(boundaries.searchsorted(offsets)), paths.values
        )

    def decode(self, encodings: pa.ListArray) -> pa.Array:
        """Decode each list of piece ids to text by concatenating the pieces' surface forms."""
        vocab_size = len(self._costs)
        ids = encodings.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < vocab_size), ids, self._unknown)
        offsets = counts_to_offsets(encodings.value_lengths().fill_null(0).to_numpy())
        non_control = np.flatnonzero(~self._is_silent[ids])
        text_starts = non_control.searchsorted(offsets)
        ids[non_control[text_starts[text_starts < len(non_control)]]] += vocab_size
        data, piece_offsets = get_bytes_and_offsets(self._surfaces.take(ids))
        texts = to_binary_array(data, piece_offsets[offsets])
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [text.decode(errors="replace") for text in texts.to_pylist()]
            )

    def _compose(self, data: np.ndarray, offsets: np.ndarray) -> _TokenLattice:
        """Build the lattice by traversing the trie from every byte at once, with fallback arcs for uncovered bytes."""
        positions = np.arange(len(data))
        has_next_byte = np.ones(len(data), bool)
        has_next_byte[offsets[offsets > 0] - 1] = False
        max_ends = positions - 1
        arcs = []
        ends = positions
        states = np.zeros(len(data), np.intp)
        for depth in itertools.count():
            states = self._transitions.ravel()[states << 8 | data[ends]].astype(np.intp)
            pieces = self._outputs[states]
            matched = np.flatnonzero(pieces >= 0)
            arcs.append((ends[matched] - depth, ends[matched], pieces[matched]))
            max_ends[arcs[-1][0]] = arcs[-1][1]
            active = np.flatnonzero((states > 0) & has_next_byte[ends])
            ends, states = ends[active] + 1, states[active]
            if not len(active):
                break
        max_ends = np.maximum.accumulate(max_ends)
        uncovered = np.flatnonzero(max_ends < positions)
        arcs.append((uncovered, uncovered, self._byte_pieces[data[uncovered]]))
        return _TokenLattice(
            *map(np.concatenate, zip(*arcs, strict=True)),
            opens=np.append(-1, max_ends)[:-1] < positions,
        )

    def _shortest_paths(self, inputs: pa.Array) -> pa.ListArray:
        """Run Viterbi search on all segments at once: relax arcs in order of end position, then backtrack.

        One backpointer per byte is enough: under merge rules, only one incoming arc has a finite cost.
        """
        data, offsets = get_bytes_and_offsets(inputs)
        lattice = self._compose(data, offsets)
        positions = np.arange(len(data))
        depths = (positions - np.maximum.accumulate(positions * lattice.opens))[
            lattice.lasts
        ]
        order = np.argsort(
            depths.astype(np.min_scalar_type(depths.max(initial=0))), kind="stable"
        )
        # Each segment starts at the sentinel node -1, which has distance zero.
        sources = np.where(lattice.opens, -1, positions - 1)[lattice.firsts[order]]
        targets = lattice.lasts[order]
        pieces = lattice.pieces[order]
        distances = np.append(np.full(len(data), np.inf), 0)
        best_arcs = np.zeros(len(data), np.intp)
        for start, stop in itertools.pairwise(
            [*np.flatnonzero(run_start_mask(depths[order])), len(order)]
        ):
            source = sources[start:stop]
            target = targets[start:stop]
            piece = pieces[start:stop]
            path_costs = distances[source] + self._costs[piece]
            if self._rules:
                non_initial = np.flatnonzero(source >= 0)
                path_costs[
                    non_initial[
                        ~self._rules.allows(
                            pieces[best_arcs[source[non_initial]]], piece[non_initial]
                        )
                    ]
                ] = np.inf
            np.minimum.at(distances, target, path_costs)
            best = np.flatnonzero(path_costs == distances[target])
            best_arcs[target[best]] = start + best

        on_path = np.zeros(len(data), bool)
        nodes = np.flatnonzero(np.roll(lattice.opens, -1))
        while len(nodes):
            on_path[nodes] = True
            nodes = sources[best_arcs[nodes]]
            nodes = nodes[nodes >= 0]
        return pa.ListArray.from_arrays(
            counts_to_offsets(on_path)[offsets], pieces[best_arcs[on_path]]
        )
