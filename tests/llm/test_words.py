"""Word hashes of texts with very long words, and of texts without spaces."""

import numpy as np
import pyarrow as pa
import pytest

from keyflow.llm.words import LETTERS, NOT_SPACE, hashed_words, text_slices


def hashes(*texts: str, inside=NOT_SPACE) -> list[list[int]]:
    found = [[] for _ in texts]
    for row, data, offsets in text_slices(pa.array(texts)):
        words, _, text = hashed_words(data, offsets, inside)
        for word, at in zip(words.tolist(), text.tolist()):
            found[row + at].append(word)
    return found


@pytest.mark.parametrize("at", [0, 255, 256, 257, 263, 264, 300, 999])
def test_every_letter_of_a_long_word_counts(at):
    word = "ab" * 500
    other = word[:at] + "x" + word[at + 1 :]
    (one, mark, again), (two, _, _) = hashes(f"{word} and {word.upper()}", f"{other} and more")
    assert one == again
    assert one != two


def test_long_words_hash_alike_wherever_they_stand():
    word = "".join(chr(97 + i % 23) for i in range(700))
    together = hashes(f"{word} {word[:-1]} {word}y", f"a b {word}")
    assert together[0][0] == together[1][2]
    assert len({*together[0]}) == 3
    swapped = word[:300] + word[308:316] + word[300:308] + word[316:]
    assert hashes(swapped)[0][0] != together[0][0]


def test_texts_without_spaces_differ_by_their_last_sign():
    text = "".join(chr(0x4E00 + i * 7 % 5000) for i in range(400))
    one, two = hashes(text + "一", text + "二", inside=LETTERS)
    assert len(one) == len(two) == 1
    assert one != two
    assert np.unique(one + two).size == 2
