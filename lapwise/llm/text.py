"""Vectorized word splitting and shingling on the UTF-8 bytes of text batches."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from lapwise.llm.arrays import (
    GOLDEN_GAMMA,
    bounds_of,
    mix64,
    sequence_indices,
    batch_slices,
    concat_ranges,
    sum_by_sequence,
)

CHUNK_BYTES = 1 << 20

WHITE_SPACE = string.whitespace.encode()
NOT_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Chinese and Japanese letters, punctuation, and the UTF-8 lead bytes of both.
_UNSPACED_LETTER_PATTERN = "[\u3005-\u3007\u3041-\u30fa\u30fc-\u30ff\u3400-\u9fff]"
_FULLWIDTH_PUNCTUATION_PATTERN = (
    "[\u3000-\u3004\u3008-\u3020\u30fb\uff01-\uff0f\uff1a-\uff20]"
)
_UNSPACED_LEAD_BYTES = bytes([*range(0xE3, 0xEA), 0xEF])


def text_or_empty(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 with replacement characters."""
    return coalesce(make_valid_utf8(text), lit(""))


def chunk_slices(texts: pa.Array, target_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices of whole texts, about ``target_bytes`` per slice, to bound memory usage."""
    return batch_slices(pc.binary_length(texts).to_numpy(), target_bytes)


def map_texts(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column | str
) -> Column:
    """Apply ``func``, which returns one value per text, to the `chunk_slices` of a text column."""

    @arrow_udf(result_type)
    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(texts[chunk]) for chunk in chunk_slices(texts)])

    # Mark the UDF nondeterministic so the optimizer does not rerun it for a filter on its result.
    return apply_in_chunks.asNondeterministic()(text_or_empty(text))


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and byte offsets of ``texts``, which must not contain nulls."""
    _, offsets, data = (binary := texts.cast(pa.large_binary())).buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def among(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that occur in ``byte_values``."""
    lookup_table = bytes(code in byte_values for code in range(256))
    return np.frombuffer(bytearray(data).translate(lookup_table), bool)


@dataclass(frozen=True)
class Words:
    """Words of a text batch as byte spans in ``data``, with per-text word offsets in ``bounds``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def spaced(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace."""
        data, bounds = _utf8_with_separators(texts)
        return cls._between(among(data, WHITE_SPACE), data, bounds)

    @classmethod
    def folded(cls, texts: pa.Array) -> "Words":
        """Split texts into case-folded alphanumeric words, dropping whitespace and punctuation.

        Chinese and Japanese have no spaces, so each of their characters counts as a word.
        """
        casefolded = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
        data, bounds = _utf8_with_separators(_with_spaced_ideographs(casefolded))
        is_separator = among(data, NOT_ALPHANUMERIC)
        latin1_symbols = np.flatnonzero(data == 0xC2)
        is_separator[latin1_symbols[:, None] + np.arange(2)] = True
        lead_positions = np.flatnonzero(data == 0xE2)
        general_punctuation = lead_positions[data[lead_positions + 1] == 0x80]
        is_separator[general_punctuation[:, None] + np.arange(3)] = True
        return cls._between(is_separator, data, bounds)

    @classmethod
    def _between(
        cls, is_separator: np.ndarray, data: np.ndarray, bounds: np.ndarray
    ) -> "Words":
        edges = np.flatnonzero(np.diff(is_separator, prepend=True))
        starts = edges[::2].copy()
        return cls(data, starts, edges[1::2] - starts, np.searchsorted(starts, bounds))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        hashes = mix64(load_bytes(self.data, self.starts, self.lengths))
        long_words = np.flatnonzero(self.lengths > 8)
        n_extra_blocks = (self.lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_extra_blocks)
        offsets = 8 * concat_ranges(1, n_extra_blocks)
        blocks = load_bytes(
            self.data, self.starts[word_idx] + offsets, self.lengths[word_idx] - offsets
        )
        hashes[long_words] += sum_by_sequence(
            mix64(mix64(blocks) + offsets.view(np.uint64)), bounds_of(n_extra_blocks)
        )
        return hashes + self.lengths.view(np.uint64) * GOLDEN_GAMMA


def _with_spaced_ideographs(texts: pa.Array) -> pa.Array:
    content = utf8_buffers(texts)[0].tobytes()
    if not any(lead_byte in content for lead_byte in _UNSPACED_LEAD_BYTES):
        return texts
    unpunctuated = pc.replace_substring_regex(
        texts, _FULLWIDTH_PUNCTUATION_PATTERN, " "
    )
    return pc.replace_substring_regex(unpunctuated, _UNSPACED_LETTER_PATTERN, r" \0 ")


def _utf8_with_separators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    empty = pa.scalar("", texts.type)
    space = pa.scalar(" ", texts.type)
    return utf8_buffers(pc.binary_join_element_wise(texts, empty, space))


def load_bytes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Read ``lengths`` bytes (at most eight) from each start offset as a little-endian integer."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    strided_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    masks = np.array([(1 << 8 * size) - 1 for size in range(9)], np.uint64)
    return strided_view[starts] & masks[np.minimum(lengths, 8)]


def shingles(
    hashes: np.ndarray, bounds: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``size``-word shingles in text order, and per-text offsets.

    A shorter text, including an empty one, produces a single shingle of all its words.
    """
    counts = np.diff(bounds)
    padded = np.zeros(len(hashes) + size * (len(counts) + 1), np.uint64)
    padded[np.arange(len(hashes)) + size * sequence_indices(counts)] = hashes
    rolling_hashes = padded[:-size].copy()
    for step in range(1, size):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[step : step - size]
    n_shingles = np.maximum(counts - size + 1, 1)
    text_starts = bounds[:-1] + size * np.arange(len(counts))
    return mix64(rolling_hashes[concat_ranges(text_starts, n_shingles)]), bounds_of(
        n_shingles
    )


def word_shingles(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Compute `shingles` over the case-folded words of each text."""
    words = Words.folded(texts)
    return shingles(words.hashes(), words.bounds, size)
