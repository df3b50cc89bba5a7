"""Words of whole texts as NumPy arrays, straight from Arrow buffers.

A word is a run of bytes other than ASCII white space (space, tab, line feed,
vertical tab, form feed, carriage return). UTF-8 never uses those bytes inside
a character, so byte runs and character runs agree. Words are represented by
64-bit hashes of all their bytes; no Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text handled at once; a single longer text forms a slice of its own.
SLICE_BYTES = 2_000_000

# Words above this many bytes are hashed one by one instead of lane by lane.
LONG_WORD = 64

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_LANE_MASK = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit scrambling step (two multiply-xorshift rounds)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Words:
    """Words of a slice of texts: byte bounds, owning text and text bounds.

    ``first[i]:first[i + 1]`` are the words of text ``i``.
    """

    def __init__(self, texts: pa.Array, lower: bool = False):
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
        begin, end = int(offsets[0]), int(offsets[-1])
        raw = np.frombuffer(texts.buffers()[2], np.uint8)[begin:end] if end > begin else np.zeros(0, np.uint8)
        self.data = np.zeros(len(raw) + 8, np.uint8)
        self.data[:len(raw)] = _LOWER[raw] if lower else raw
        self.bounds = offsets - begin
        inside = ~_SPACE[raw]
        edge = np.zeros(len(raw) + 1, bool)
        edge[self.bounds] = True
        before = np.concatenate(([False], inside[:-1])) if len(raw) else inside
        after = np.concatenate((inside[1:], [False])) if len(raw) else inside
        self.start = np.flatnonzero(inside & (~before | edge[:-1]))
        self.end = np.flatnonzero(inside & (~after | edge[1:])) + 1
        self.first = np.searchsorted(self.start, self.bounds)

    def __len__(self) -> int:
        return len(self.start)

    def bytes_of(self, i: int) -> bytes:
        return self.data[self.start[i]:self.end[i]].tobytes()

    def texts_of_words(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """One 64-bit hash per word, of its first ``max_bytes`` bytes if given."""
        length = self.end - self.start
        if max_bytes is not None:
            length = np.minimum(length, max_bytes)
        lanes = np.ndarray((len(self.data) - 7,), "<u8", self.data, 0, (1,))
        out = mix(length.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15))
        left = np.flatnonzero(length <= LONG_WORD)
        done = 0
        while len(left):
            rest = length[left] - done
            lane = lanes[self.start[left] + done] & _LANE_MASK[np.minimum(rest, 8)]
            out[left] = mix(out[left] ^ lane)
            left = left[rest > 8]
            done += 8
        for i in np.flatnonzero(length > LONG_WORD):
            out[i] = xxhash.xxh3_64_intdigest(self.data[self.start[i]:self.start[i] + length[i]])
        return out


def slices(batch: pa.RecordBatch, text: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into parts of about ``most`` bytes of text, so that memory stays bounded."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text)), 0).to_numpy(zero_copy_only=False))
    begin = 0
    while begin < len(sizes):
        used = sizes[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(sizes, used + most, side="right")))
        yield batch.slice(begin, end - begin)
        begin = end


def shingles(words: Words, size: int) -> list[np.ndarray]:
    """The distinct ``size``-word shingles of every text, as sorted 64-bit hashes.

    A text with fewer words has one shingle, its whole word sequence; a text
    without words has none.
    """
    h = words.hashes()
    run = np.zeros(max(len(h) - size + 1, 0), np.uint64)
    for k in range(size):
        run = mix(run ^ h[k:k + len(run)])
    out = []
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= size:
            out.append(np.unique(run[a:b - size + 1]))
        elif b > a:
            out.append(np.array([xxhash.xxh3_64_intdigest(h[a:b].tobytes())], np.uint64))
        else:
            out.append(np.zeros(0, np.uint64))
    return out
