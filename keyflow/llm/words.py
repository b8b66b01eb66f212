"""Hashing the words of an Arrow text column with NumPy, a slice of the batch at a time.

Arrow keeps a text column as one run of UTF-8 bytes plus offsets. Working on that
run directly hashes every word of many documents in a few vectorised passes, with
no Python object per word. Memory follows the slice size, not the batch size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20

_BYTES = np.arange(256)
_IS_UPPER = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
LOWER = np.where(_IS_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)

# Bytes that belong to a word: everything but ASCII white space, or only letters, digits and non-ASCII text.
NOT_SPACE = ~np.isin(_BYTES, [9, 10, 11, 12, 13, 32])
LETTERS = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)
# Words are read in steps of eight bytes up to here, and what is left of longer ones all at once.
_STEPWISE = 256


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so sums and products of them make usable hashes."""
    h = (h ^ (h >> np.uint64(31))) * _MIX
    return h ^ (h >> np.uint64(29))


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of about ``limit`` bytes: (first row, bytes, offsets).

    Text ``i`` of a slice is ``bytes[offsets[i]:offsets[i + 1]]``; a null reads as an
    empty text. A text longer than ``limit`` gets a slice of its own.
    """
    if not len(column):
        return
    column = column.cast(pa.large_string()).fill_null("")
    _, where, content = column.buffers()
    at = np.frombuffer(where, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(content, dtype=np.uint8) if content is not None and content.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(at, at[row] + limit, side="right")) - 1)
        end = min(end, len(column))
        yield row, data[at[row] : at[end]], at[row : end + 1] - at[row]
        row = end


def word_places(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte and length of every word; ``inside`` says which bytes words are made of."""
    word = inside[data]
    begins, ends = word.copy(), word.copy()
    begins[1:] &= ~word[:-1]
    ends[:-1] &= ~word[1:]
    heads = offsets[:-1][offsets[:-1] < len(data)]
    begins[heads] = word[heads]
    tails = offsets[1:][offsets[1:] > 0] - 1
    ends[tails] = word[tails]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) - starts + 1


def hashed_words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = LETTERS,
                 stems: tuple[int, ...] = ()) -> tuple[np.ndarray, list[np.ndarray], np.ndarray]:
    """Hashes of every word, of its first bytes for each length of ``stems`` (8 at most), and its text number.

    All are in reading order. ASCII capitals count as small letters. Every byte of a word counts, however long it is,
    as text without spaces is one word.
    """
    starts, lengths = word_places(data, offsets, inside)
    padded = np.concatenate([LOWER[data], np.zeros(8, np.uint8)])
    eight = np.ndarray(len(data), dtype="<u8", buffer=padded, strides=(1,))
    hashes = eight[starts] & _FIRST_BYTES[np.minimum(lengths, 8)]
    beginnings = [mixed(hashes & _FIRST_BYTES[size]) for size in stems]
    for done in range(8, _STEPWISE, 8):
        longer = np.flatnonzero(lengths > done)
        if not len(longer):
            break
        more = eight[starts[longer] + done] & _FIRST_BYTES[np.minimum(lengths[longer] - done, 8)]
        hashes[longer] = mixed(hashes[longer]) + more
    longer = np.flatnonzero(lengths > _STEPWISE)
    if len(longer):
        pieces = -(-(lengths[longer] - _STEPWISE) // 8)
        first = np.cumsum(pieces) - pieces
        piece = np.arange(pieces.sum()) - np.repeat(first, pieces)
        left = np.repeat(lengths[longer] - _STEPWISE, pieces) - 8 * piece
        rest = eight[np.repeat(starts[longer] + _STEPWISE, pieces) + 8 * piece] & _FIRST_BYTES[np.minimum(left, 8)]
        placed = mixed(rest + mixed(piece.astype(np.uint64) + _MIX))
        hashes[longer] = mixed(hashes[longer]) + np.add.reduceat(placed, first)
    texts = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets)))
    return mixed(hashes + lengths.astype(np.uint64) * _MIX), beginnings, texts
