"""A log-frequency Bloom filter (Talbot and Osborne, 2007): approximate counts in a few bits each.

A count is quantized to a level on a logarithmic scale, and its key is inserted once for every level
up to that one. A lookup probes successive levels until one misses. A stored key's level is never
underestimated; any key's is overestimated by one about 1% of the time at 12 bits per entry.
"""

from dataclasses import dataclass
from functools import cached_property
from math import ceil, log

import numpy as np

from tillstream.llm.arrays import mix64

# All bits of an entry are in one 64-bit block, so a probe costs a single memory access.
_BITS_PER_PROBE = 5
_MAX_COUNT = 2**60


def _probes(keys: np.ndarray, level: int, num_blocks) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(keys.astype(np.uint64) | level << 32)
    masks = np.zeros(len(keys), np.uint64)
    for bit in range(_BITS_PER_PROBE):
        masks |= 1 << (hashes >> 6 * bit & 63)
    return ((hashes >> 32) * np.asarray(num_blocks, np.uint64) >> 32).view(
        np.int64
    ), masks


@dataclass(frozen=True)
class LogFrequencyCode:
    """Builds and queries filters of 32-bit keys. Level thresholds grow by a factor of `base`."""

    base: float = 1.5
    bits_per_entry: int = 12

    @cached_property
    def _level_starts(self) -> np.ndarray:
        powers = float(self.base) ** np.arange(ceil(log(_MAX_COUNT, self.base)))
        return np.unique(np.ceil(powers))

    def level_of(self, counts: np.ndarray) -> np.ndarray:
        """Quantize counts to levels: 0 for 0, 1 for 1, then one more per factor of `base`."""
        return self._level_starts.searchsorted(counts, "right").astype(np.int16)

    def count_at(self, levels: np.ndarray) -> np.ndarray:
        """Estimate the count for each level as the geometric mean of its bounds."""
        starts = self._level_starts
        return np.append(0, np.sqrt(starts[:-1] * (starts[1:] - 1))).take(
            levels, mode="clip"
        )

    def write(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Build a filter sized to fit these counts and return its 64-bit blocks."""
        levels = self.level_of(counts)
        blocks = np.zeros(int(levels.sum()) * self.bits_per_entry // 64 + 1, np.uint64)
        for level in range(1, levels.max(initial=0) + 1):
            keys = keys[levels >= level]
            levels = levels[levels >= level]
            np.bitwise_or.at(blocks, *_probes(keys, level, len(blocks)))
        return blocks

    def read(
        self, blocks: np.ndarray, keys: np.ndarray, offset=0, size=None
    ) -> np.ndarray:
        """Look up each key's level. For concatenated filters, `offset` and `size` select its filter."""
        offset, size, _ = np.broadcast_arrays(
            offset, len(blocks) if size is None else size, keys
        )
        levels = np.zeros(len(keys), np.int16)
        active = np.arange(len(keys))
        for level in range(1, len(self._level_starts)):
            block_indices, masks = _probes(keys[active], level, size[active])
            active = active[blocks[offset[active] + block_indices] & masks == masks]
            if not len(active):
                break
            levels[active] = level
        return levels
