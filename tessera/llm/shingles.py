"""Vectorised word-shingle hashes of whole texts, computed on Arrow buffers."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: An odd base makes every power invertible modulo 2**64.
BASE = 0x9E3779B97F4A7C15
CHUNK_BYTES = 2 << 20
#: Text handled at once where a step needs several times its size.
BATCH_BYTES = 8 << 20

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Every ASCII character but letters and digits.
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit values so that every input bit reaches every output bit."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=2)
def base_powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first powers of ``BASE`` and of its inverse."""
    both = []
    for base in (BASE, pow(BASE, -1, 1 << 64)):
        steps = np.full(size, base, dtype=np.uint64)
        steps[0] = 1
        both.append(np.multiply.accumulate(steps))
    return both[0], both[1]


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and the row offsets into them; NULL counts as empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    body = texts.buffers()[2]
    data = np.frombuffer(body, dtype=np.uint8) if body is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]] if len(texts) else data[:0], offsets - offsets[0]


def word_hashes(
    data: np.ndarray, offsets: np.ndarray, separators: np.ndarray = WHITE_SPACE, stems: tuple[int, ...] = ()
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word between ``separators`` in the rows, A-Z lower-cased.

    Returns the hashes in text order and, per row, the offsets into them.  With ``stems`` the hashes
    are a matrix: a column per word, then a row for each given number of leading bytes (a shorter
    word's stem is the word).
    """
    size = len(data)
    if not size:
        none = np.zeros((1 + len(stems), 0), np.uint64)
        return none if stems else none[0], np.zeros(len(offsets), np.int64)
    inside = np.zeros(size + 1, dtype=bool)
    np.logical_not(separators[data], out=inside[:size])
    edge = np.zeros(size + 1, dtype=bool)
    edge[offsets] = True
    before = np.zeros(size + 1, dtype=bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (~before | edge))
    ends = np.flatnonzero(before & (~inside | edge))
    powers, inverses = base_powers(1 << max(CHUNK_BYTES.bit_length() - 1, size.bit_length()))
    sums = np.zeros(size + 1, dtype=np.uint64)
    np.cumsum(powers[:size] * (_LOWER[data].astype(np.uint64) + np.uint64(1)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * inverses[starts])
    if stems:
        parts = [mix((sums[np.minimum(ends, starts + n)] - sums[starts]) * inverses[starts]) for n in stems]
        hashes = np.stack([hashes, *parts])
    return hashes, np.searchsorted(starts, offsets)


def text_chunks(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of whole rows of about ``CHUNK_BYTES``: first row, bytes, offsets."""
    data, offsets = text_buffers(texts)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + CHUNK_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each has about ``BATCH_BYTES`` of ``text``, or one row."""
    for batch in batches:
        offsets = text_buffers(batch["text"])[1]
        first = 0
        while first < len(batch):
            last = int(np.searchsorted(offsets, offsets[first] + BATCH_BYTES, side="right")) - 1
            last = min(max(last, first + 1), len(batch))
            yield batch.slice(first, last - first)
            first = last


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The ascending distinct hashes of each text's ``width``-word shingles.

    A text with fewer words has one shingle, its whole word sequence; a text without words none.
    """
    for _, data, offsets in text_chunks(texts):
        words, bounds = word_hashes(data, offsets)
        joined = np.zeros(len(words), np.uint64)
        for k in range(width):
            factor = np.uint64(pow(BASE, k + 3, 1 << 64))
            joined[: len(words) - k] += words[k:] * factor
        joined = mix(joined)
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if end - start >= width:
                yield np.unique(joined[start : end - width + 1])
            elif end > start:
                whole = sum(int(w) * pow(BASE, k + 3, 1 << 64) for k, w in enumerate(words[start:end]))
                tagged = (whole + end - start) % (1 << 64)
                yield mix(np.array([tagged], dtype=np.uint64))
            else:
                yield np.zeros(0, np.uint64)
