"""Content-defined anchors for matching identical byte windows across a corpus.

A *window* is a fixed number of consecutive bytes. Its *anchor* is the substring with the minimum
hash among those that start at its first ``choices`` offsets, the leftmost on a tie (winnowing;
Schleimer, Wilkerson and Aiken, 2003). Identical windows have the same anchor regardless of
position, and adjacent windows usually share one, so a text splits into few *runs* of windows.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_BLOCK_WINDOWS = 1 << 15
_POSITION_MASK = np.uint64((1 << 24) - 1)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WindowRuns(NamedTuple):
    """Runs of windows ``[start, end)`` in a ``text``, anchored ``lead`` bytes after ``start``."""

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor: np.ndarray
    lead: np.ndarray


@dataclass(frozen=True)
class AnchorSelector:
    """Splits texts into runs of ``window``-byte windows that share an anchor."""

    window: int

    @property
    def choices(self) -> int:
        """Candidate offsets per window: a power of two keeping anchors at least 1/3 window long."""
        return 1 << max(0, (2 * self.window // 3).bit_length() - 1)

    def runs(self, texts: list[bytes]) -> Iterator[WindowRuns]:
        """Yield runs covering each window of each text once, in order, in cache-sized blocks."""
        data = np.frombuffer(b"".join(texts), np.uint8)
        offsets = np.cumsum([0, *map(len, texts)])
        text_starts = offsets[:-1]
        window_stops = np.maximum(text_starts, offsets[1:] - self.window + 1)
        limits = np.column_stack([text_starts, window_stops]).ravel()
        for base in range(0, len(data) - self.window + 1, _BLOCK_WINDOWS):
            hashes = self._hashes(data[base : base + _BLOCK_WINDOWS + self.window - 1])
            min_hashes = self._choose(hashes)
            is_boundary = np.ones(len(min_hashes) + 1, bool)
            np.not_equal(min_hashes[1:], min_hashes[:-1], out=is_boundary[1:-1])
            low, high = limits.searchsorted([base, base + len(min_hashes)])
            is_boundary[limits[low:high] - base] = True
            boundaries = np.flatnonzero(is_boundary)

            text_idx = text_starts.searchsorted(base + boundaries[:-1], "right") - 1
            valid = np.flatnonzero(base + boundaries[:-1] < window_stops[text_idx])
            text_idx = text_idx[valid]
            start = boundaries[valid]
            end = boundaries[valid + 1]
            anchor_pos = (min_hashes[start] & _POSITION_MASK).astype(np.intp)
            shift = base - text_starts[text_idx]
            anchor = hashes[anchor_pos].view(np.int64)
            yield WindowRuns(
                text_idx, start + shift, end + shift, anchor, anchor_pos - start
            )

    def _hashes(self, data: np.ndarray) -> np.ndarray:
        """Hash every anchor-length substring by repeatedly doubling the hashed width."""
        length = self.window - self.choices + 1
        width = 8 if length >= 8 else 1
        hashes = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=(1,))
        hashes = hashes * _MULTIPLIER
        while width < length:
            step = min(width, length - width)
            mixed = hashes[:-step] >> np.uint64(29)
            mixed ^= hashes[:-step]
            mixed += hashes[step:]
            mixed *= _MULTIPLIER
            hashes, width = mixed, width + step
        return hashes

    def _choose(self, hashes: np.ndarray) -> np.ndarray:
        """Return each window's minimum hash, with the substring's position in the low bits."""
        minima = hashes & ~_POSITION_MASK
        minima |= np.arange(len(hashes), dtype=np.uint64)
        for level in range(self.choices.bit_length() - 1):
            minima = np.minimum(minima[: -(1 << level)], minima[1 << level :])
        return minima
