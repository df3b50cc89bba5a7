"""A learned index from the rank of a boundary to its byte offset.

Boundaries of a text (starts of characters, words or lines) have increasing
byte offsets. A few straight segments predict all of them within a fixed
error, and one stored byte per boundary corrects each prediction exactly. The
index takes about one byte per boundary instead of eight.
"""

from __future__ import annotations

import numpy as np

# A prediction misses by at most this many bytes, so that the correction fits one signed byte.
MAX_ERROR = 120
FIRST_WINDOW = 256


class RankIndex:
    """Byte offsets by rank; offsets are added in increasing order, in parts of any size."""

    def __init__(self):
        self.size = 0
        self._first: list[int] = []
        self._base: list[int] = []
        self._slope: list[float] = []
        self._residuals: list[np.ndarray] = []

    def add(self, offsets: np.ndarray) -> None:
        """Cover further offsets, each segment as long as one line keeps within the error.

        The slopes that keep all offsets so far within the error form a range
        that shrinks from boundary to boundary; a segment ends where it is empty.
        """
        begin, width = 0, FIRST_WINDOW
        while begin < len(offsets):
            rise = offsets[begin + 1:begin + width] - offsets[begin]
            steps = np.arange(1, len(rise) + 1)
            least = np.maximum.accumulate((rise - MAX_ERROR) / steps)
            most = np.minimum.accumulate((rise + MAX_ERROR) / steps)
            crossed = np.flatnonzero(least > most)
            if not len(crossed) and begin + width < len(offsets):
                width *= 2
                continue
            more = int(crossed[0]) if len(crossed) else len(rise)
            slope = float(least[more - 1] + most[more - 1]) / 2 if more else 0.0
            part = offsets[begin:begin + more + 1]
            line = np.rint(slope * np.arange(more + 1)).astype(np.int64)
            self._first.append(self.size)
            self._base.append(int(part[0]))
            self._slope.append(slope)
            self._residuals.append((part - part[0] - line).astype(np.int8))
            self.size += more + 1
            begin += more + 1
            width = max(FIRST_WINDOW, 2 * more)

    def finish(self) -> None:
        """Call once after the last ``add``."""
        self.first = np.array(self._first, np.int64)
        self.base = np.array(self._base, np.int64)
        self.slope = np.array(self._slope)
        self.residuals = np.concatenate(self._residuals) if self._residuals else np.zeros(0, np.int8)

    def offsets(self, ranks: np.ndarray) -> np.ndarray:
        """The exact offsets of boundaries: the segment's prediction plus the stored correction."""
        segment = np.searchsorted(self.first, ranks, side="right") - 1
        line = np.rint(self.slope[segment] * (ranks - self.first[segment])).astype(np.int64)
        return self.base[segment] + line + self.residuals[ranks]
