import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from lapwise.llm.arrays import batch_slices
from lapwise.llm.packed import cell_lengths, pack, unpack
from lapwise.llm.text import Words, word_shingles
from tests.llm.support import folded, shingled

TEXTS = st.lists(st.text("aAbß é\n\t,“ 語\0", max_size=40), min_size=1, max_size=6)
deterministic_settings = settings(deadline=None, derandomize=True)


def decode_words(words: Words) -> list[list[str]]:
    decoded = [
        bytes(words.data[s : s + n]).decode()
        for s, n in zip(words.starts, words.lengths)
    ]
    return [decoded[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


def assert_one_to_one(hashes, values):
    assert len(hashes) == len(values)
    assert len(set(hashes)) == len(set(values)) == len(set(zip(hashes, values)))


@deterministic_settings
@given(TEXTS)
def test_word_tokenization_and_hashing(texts):
    words = Words.spaced(pa.array(["skipped", *texts])[1:])
    assert decode_words(words) == [
        re.findall(r"[^\x20\x09-\x0d]+", text) for text in texts
    ]
    assert_one_to_one(words.hashes().tolist(), sum(decode_words(words), []))
    assert decode_words(Words.folded(pa.array(texts))) == list(map(folded, texts))


@deterministic_settings
@given(TEXTS)
def test_shingles_do_not_cross_document_boundaries(texts):
    hashes, offsets = word_shingles(pa.array(texts), 3)
    expected = [shingled(text, 3) for text in texts]
    assert list(np.diff(offsets)) == list(map(len, expected))
    assert_one_to_one(hashes.tolist(), sum(expected, []))


def test_chinese_and_japanese_are_tokenized_per_character():
    texts = pa.array(
        ["skipped", "「GPU」で計算、", "天气，2024年\u3000好！", "한국 말 é"]
    )[1:]
    assert decode_words(Words.folded(texts)) == [
        ["gpu", "で", "計", "算"],
        ["天", "气", "2024", "年", "好"],
        ["한국", "말", "é"],
    ]


def test_long_words_are_hashed_without_truncation():
    texts = [
        "x" * 100_000 + "a",
        "x" * 100_000 + "b",
        "a" * 8 + "b" * 8,
        "b" * 8 + "a" * 8,
    ]
    assert len(set(Words.spaced(pa.array(texts)).hashes())) == 4


def test_batch_slices_do_not_split_oversized_items():
    assert list(batch_slices(np.array([2, 2, 9, 0, 4, 1]), 4)) == [
        slice(*bounds) for bounds in [(0, 2), (2, 3), (3, 5), (5, 6)]
    ]


@deterministic_settings
@given(
    st.lists(st.lists(st.integers(0, 2**64 - 1), max_size=5), min_size=1, max_size=4)
)
def test_pack_round_trip_with_mixed_cell_widths(value_lists):
    cells = pa.chunked_array(
        [pack(np.array(values, np.uint64)) for values in value_lists]
    )
    assert unpack(cells).view(np.uint64).tolist() == sum(value_lists, [])
    assert list(cell_lengths(cells)) == list(map(len, value_lists))
