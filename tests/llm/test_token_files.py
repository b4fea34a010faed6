import os
import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from lapwise.llm import elias_fano
from lapwise.llm.token_files import read_tokens, write_tokens
from lapwise.llm.tokenizing import Encoder, TokenizerFile
from tests.llm.support import documents, random_text
from tests.support import to_sorted_tuples

FRAGMENTS = [" ", " ", " ", "\n", "\t", " ", " ", "　", "\x1c", "\x85", "“", "'s", "'"]
FRAGMENTS += [
    "a",
    "the",
    "é",
    "語",
    "🙂",
    "12",
    "!",
    ".",
    ",",
    "<",
    "<|endoftext|>",
    "\0",
]


def tokenizer_path(name="byte_bpe_50k.json") -> str:
    return f"{os.environ['TOKENIZER_DIR']}/{name}"


@settings(deadline=None, derandomize=True)
@given(
    st.lists(st.integers(0, 2**40), min_size=1, max_size=9),
    st.integers(1, 150),
    st.data(),
)
def test_elias_fano_select_decodes_any_range(gaps, repeats, data):
    values = np.cumsum(gaps * repeats)
    start = data.draw(st.integers(0, len(values) - 1))
    stop = data.draw(st.integers(start + 1, len(values)))
    sequence = elias_fano.EliasFano(elias_fano.encode(values))
    assert sequence.select(start, stop).tolist() == values[start:stop].tolist()


def test_elias_fano_uses_near_optimal_space_and_rejects_unsorted_input():
    values = np.cumsum(np.random.default_rng(1).integers(1, 2000, 10_000))
    assert 8 * len(elias_fano.encode(values)) / len(values) < 2.2 + np.log2(1000)
    with pytest.raises(ValueError):
        elias_fano.encode([3, 2])


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_chunked_encoding_matches_reference_tokenizer(name):
    rng = random.Random(2)
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(name))
    encoder = Encoder(TokenizerFile.read(tokenizer_path(name)))
    corpus = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(6000)
    ]
    for texts in (corpus[:2000], corpus, [""], [" "], [" a"]):
        token_ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            encoding.ids
            for encoding in reference_tokenizer.encode_batch(
                texts, add_special_tokens=False
            )
        ]
        assert [
            tokens.tolist() for tokens in np.split(token_ids, offsets[1:-1])
        ] == expected


def test_round_trip_with_edge_case_rows(spark, spread_out, tmp_path):
    rng = random.Random(3)
    reference_tokenizer = Tokenizer.from_file(tokenizer_path())
    rows = [
        (-5, None),
        (0, ""),
        (1, "twice #"),
        (1, "twice #"),
        (2, random_text(rng, 50_000)),
    ]
    rows += [(n, random_text(rng, 30)) for n in range(3, 400)] + [(None, "no id")]
    docs_df = documents(spark, rng.sample(rows, len(rows))).withColumn("ids", lit(1))
    write_tokens(docs_df, str(tmp_path), tokenizer_path(), end_id=2, segment_tokens=500)
    token_ids = [
        [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for _, text in rows
    ]
    expected = [
        (n, row[0], start, len(tokens), np.array(tokens, "<u4").tobytes())
        for n, (row, tokens, start) in enumerate(
            zip(rows, token_ids, accumulate(map(len, token_ids), initial=0))
        )
    ]
    columns = "position", "doc_id", "start", "n_tokens", "ids"
    assert to_sorted_tuples(read_tokens(spark, str(tmp_path)), *columns) == expected
    assert (
        to_sorted_tuples(read_tokens(spark, str(tmp_path), 97, 211), *columns)
        == expected[97:211]
    )


def test_large_token_ids_and_empty_table(spark, tmp_path):
    write_tokens(
        documents(spark, [(1, "")]), f"{tmp_path}/wide", tokenizer_path(), end_id=70_000
    )
    assert to_sorted_tuples(read_tokens(spark, f"{tmp_path}/wide"), "ids") == [
        ((70_000).to_bytes(4, "little"),)
    ]
    write_tokens(documents(spark, []), f"{tmp_path}/none", tokenizer_path(), end_id=2)
    assert read_tokens(spark, f"{tmp_path}/none").isEmpty()
