"""Rules for which tokens of a byte-pair encoding (BPE) vocabulary can be adjacent.

BPE repeatedly merges the best-scoring adjacent pair until no merge applies. A token sequence is the BPE encoding of
its text if and only if the same holds for every adjacent pair in isolation (Berglund et al., "Constructing a BPE
Tokenization DFA", 2024). BPE outputs therefore form a regular language whose DFA state is just the last token.
"""

import itertools
from collections.abc import Iterator, Mapping
from functools import cached_property

import numpy as np

_INFINITE_COST = np.float32(np.inf)
_CACHE_SIZE = 4_194_301  # a prime


class MergeRules:
    """The DFA's transitions, computed lazily and cached because there are too many to precompute."""

    def __init__(self, ids: Mapping[str, int], costs: np.ndarray) -> None:
        self._size = len(costs)
        merges = sorted(
            (ids[token[:split]] * self._size + ids[token[split:]], costs[token_id])
            for token, token_id in ids.items()
            for split in range(1, len(token))
            if token[:split] in ids and token[split:] in ids
        )
        self._merge_keys = np.array([*(key for key, _ in merges), self._size**2])
        self._merge_costs = np.array(
            [*(cost for _, cost in merges), _INFINITE_COST], np.float32
        )

        cost_by_token = {
            token: costs[token_id].item() for token, token_id in ids.items()
        }
        self._first_steps = np.zeros(self._size, np.intp)
        steps = []
        for token, token_id in ids.items():
            self._first_steps[token_id] = len(steps)
            steps.extend(
                (ids[parts[0]], ids[parts[-1]], cost)
                for parts, cost in _trace_merges(token, cost_by_token)
            )
        self._left_ends, self._right_ends, self._next_costs = map(
            np.array, zip(*steps, strict=True)
        )

    @cached_property
    def _memo(self) -> np.ndarray:
        """Direct-mapped cache of ``2 * pair_key + is_allowed``. A collision evicts the older entry."""
        return np.full(_CACHE_SIZE, -1, np.min_scalar_type(-2 * self._size**2))

    def allows(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each ``right`` token can follow the corresponding ``left`` token."""
        keys = left.astype(np.int64) * self._size + right
        entries = self._memo[keys % _CACHE_SIZE]
        cache_misses = np.flatnonzero(entries >> 1 != keys)
        if len(cache_misses):
            entries[cache_misses] = 2 * keys[cache_misses] + self._stay_apart(
                left[cache_misses], right[cache_misses]
            )
            self._memo[keys[cache_misses] % _CACHE_SIZE] = entries[cache_misses]
        return entries & 1 == 1

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay the merges of each token pair and return True where no merge crosses the token boundary.

        Ties in cost are broken in favor of the leftmost merge.
        """
        is_allowed = np.ones(len(left), bool)
        pair_indices = np.arange(len(left))
        left_steps = self._first_steps[left]
        right_steps = self._first_steps[right]
        while len(pair_indices):
            keys = (
                self._right_ends[left_steps] * self._size + self._left_ends[right_steps]
            )
            merge_indices = self._merge_keys.searchsorted(keys)
            boundary_costs = np.where(
                self._merge_keys[merge_indices] == keys,
                self._merge_costs[merge_indices],
                _INFINITE_COST,
            )
            left_costs = self._next_costs[left_steps]
            right_costs = self._next_costs[right_steps]
            crosses_boundary = (boundary_costs < left_costs) & (
                boundary_costs <= right_costs
            )
            is_allowed[pair_indices[crosses_boundary]] = False
            is_active = ~crosses_boundary & (
                np.minimum(left_costs, right_costs) < _INFINITE_COST
            )
            advance_left = (left_costs <= right_costs)[is_active]
            pair_indices = pair_indices[is_active]
            left_steps = left_steps[is_active] + advance_left
            right_steps = right_steps[is_active] + ~advance_left
        return is_allowed


def _trace_merges(
    token: str, cost_by_token: Mapping[str, float]
) -> Iterator[tuple[list[str], float]]:
    """Yield the token's parts and the cost of the next merge at each BPE step, starting from single characters."""
    parts = list(token)
    while len(parts) > 1:
        merged_pairs = map("".join, itertools.pairwise(parts))
        cost, index = min(
            (cost_by_token.get(pair, _INFINITE_COST), index)
            for index, pair in enumerate(merged_pairs)
        )
        if cost == _INFINITE_COST:
            raise ValueError(f"No sequence of merges leads to the piece {token!r}")
        yield parts, cost
        parts = [*parts[:index], parts[index] + parts[index + 1], *parts[index + 2 :]]
    yield parts, _INFINITE_COST
