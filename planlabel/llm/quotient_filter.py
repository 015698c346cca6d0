"""A counting quotient filter (Pandey et al., "A General-Purpose Counting Filter", 2017), built in bulk."""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np

from planlabel.llm.batches import expand_ranges, run_start_mask

KEY_BITS = 32
_SLOT_MASK = (1 << KEY_BITS) - 1


@dataclass(frozen=True)
class QuotientFilter:
    """A multiset of 32-bit keys.

    A key's leading bits (its quotient) determine its home slot, and only its remainder is stored. Remainders with the
    same quotient form a sorted run, which starts at the home slot or right after the previous run. Three flags per slot
    mark whether it is the home of a run, the end of a run, or a counter digit for the preceding key. A key that occurs
    once needs no counter digits.
    """

    remainder_bits: int
    slots: np.ndarray
    flags: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray | None = None) -> Self:
        """Build a filter from a non-empty array of keys and their ``counts``, which default to one per entry."""
        order = np.argsort(keys, kind="stable")
        group_starts = np.flatnonzero(run_start_mask(keys[order]))
        counts = np.add.reduceat(
            np.ones(len(keys), np.int64) if counts is None else counts[order],
            group_starts,
        )
        keys = keys[order][group_starts].astype(np.int64)

        key_indices, slot_offsets = expand_ranges(
            0, 1 + (counts > 1) + (counts > _SLOT_MASK)
        )
        remainder_bits = KEY_BITS - (len(key_indices) - 1).bit_length()
        quotients, remainders = np.divmod(keys[key_indices], 1 << remainder_bits)
        ranks = np.arange(len(key_indices))
        slot_indices = np.maximum.accumulate(quotients - ranks) + ranks

        slots = np.zeros(slot_indices[-1] + 1, "<u4")
        slots[slot_indices] = np.choose(
            slot_offsets,
            [
                remainders,
                counts[key_indices] & _SLOT_MASK,
                counts[key_indices] >> KEY_BITS,
            ],
        )
        is_occupied, is_run_end, is_counter = flags = np.zeros((3, len(slots)), bool)
        is_occupied[quotients] = True
        is_run_end[slot_indices] = np.roll(run_start_mask(quotients), -1)
        is_counter[slot_indices] = slot_offsets > 0
        return cls(remainder_bits, slots, flags)

    @classmethod
    def merged(cls, filters: Iterable[Self]) -> Self:
        """Merge filters of any size, summing counts. The result is rebuilt from their sorted keys, so it is lossless."""
        keys, counts = zip(
            *(quotient_filter.items() for quotient_filter in filters), strict=True
        )
        return cls.of(np.concatenate(keys), np.concatenate(counts))

    def items(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted keys and their counts. The n-th occupied home slot corresponds to the n-th run end."""
        is_occupied, is_run_end, is_counter = self.flags
        quotients = np.flatnonzero(is_occupied)
        stops = np.flatnonzero(is_run_end) + 1
        starts = np.maximum(quotients, np.concatenate([[0], stops[:-1]]))
        run_indices, slot_indices = expand_ranges(starts, stops - starts)
        values = np.pad(self.slots[slot_indices].astype(np.int64), (0, 2))
        key_starts = np.flatnonzero(~is_counter[slot_indices])
        num_digits = np.diff(key_starts, append=len(slot_indices)) - 1
        low = values[key_starts + 1]
        high = values[key_starts + 2]
        keys = (
            quotients[run_indices[key_starts]] << self.remainder_bits
            | values[key_starts]
        )
        return keys, np.choose(num_digits, [1, low, high << KEY_BITS | low])

    def to_bytes(self) -> bytes:
        """Serialize the filter using 35 bits per slot."""
        header = np.array([self.remainder_bits, len(self.slots)], "<u4")
        return (
            header.tobytes() + self.slots.tobytes() + np.packbits(self.flags).tobytes()
        )

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        """Deserialize a filter written by ``to_bytes``."""
        header = np.frombuffer(data, "<u4", 2)
        remainder_bits, num_slots = header.tolist()
        slots = np.frombuffer(data, "<u4", num_slots, header.nbytes)
        flags = np.unpackbits(
            np.frombuffer(data, np.uint8, offset=header.nbytes + slots.nbytes),
            count=3 * num_slots,
        )
        return cls(remainder_bits, slots, flags.view(bool).reshape(3, num_slots))
