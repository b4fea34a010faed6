"""Batch text encoding with the ``tokenizers`` library."""

import json
import os
import string
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from lapwise.llm.arrays import bounds_of, batch_slices
from lapwise.llm.text import among, utf8_buffers

_BYTES_PER_CALL = 1 << 14
_MAX_CACHE_BYTES = 64 << 20
_ALPHANUMERIC = (string.ascii_letters + string.digits).encode()
# UTF-8 lead bytes of whitespace characters. These also match some non-whitespace characters.
_WHITESPACE_LEAD_BYTES = bytes(range(0x21)) + b"\xc2\xe1\xe2\xe3"


@dataclass(frozen=True)
class TokenizerFile:
    """The contents of a tokenizer's JSON file, which are sent to the executors."""

    definition: str
    splits_at_spaces: bool
    id_limit: int

    @classmethod
    def read(cls, path: str) -> "TokenizerFile":
        """Read the file on the driver; executors do not need a local copy."""
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        splits_at_spaces = (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and config["model"].get("type") == "BPE"
            and not config["model"].get("continuing_subword_prefix")
            and not config["model"].get("end_of_word_suffix")
            and not any(
                token["lstrip"]
                or token["rstrip"]
                or set(token["content"]) & set(" \n.,")
                for token in config["added_tokens"]
            )
        )
        vocabulary = config["model"]["vocab"]
        ids = (
            vocabulary.values()
            if isinstance(vocabulary, dict)
            else range(len(vocabulary))
        )
        max_id = max([*ids, *(token["id"] for token in config["added_tokens"])])
        return cls(definition, splits_at_spaces, max_id + 1)


class Encoder:
    """Caching encoder whose ids match ``Tokenizer.encode(text, add_special_tokens=False)``.

    Byte-level BPE always starts a new token at a space or newline before a visible character,
    and at a comma or period after a letter or digit. Texts are split at these boundaries and each
    piece's ids are stored in a size-limited cache, which greatly reduces tokenization work. Other
    tokenizer types receive each text unsplit.
    """

    def __init__(self, file: TokenizerFile):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(file.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(file.id_limit, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        self._no_cut_before = (
            _WHITESPACE_LEAD_BYTES if file.splits_at_spaces else bytes(range(256))
        )
        self._marks = b".," if file.splits_at_spaces else b""
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
            self._no_cut_before += token.content.encode()[:1]
        self._known = pa.array([], pa.large_string())
        self._known_ids = pa.array([], pa.large_list(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and per-text offsets."""
        data, text_bounds = utf8_buffers(texts)
        is_split = np.zeros(len(data) + 1, bool)
        is_split[:-2] = among(data[:-1], b" \n") & ~among(data[1:], self._no_cut_before)
        is_split[text_bounds - 1] = False
        is_whitespace_split = is_split.copy()
        punct_idx = np.flatnonzero(among(data, self._marks))
        is_split[punct_idx[among(data[punct_idx - 1], _ALPHANUMERIC)]] = is_split[
            text_bounds
        ] = True
        split_points = np.flatnonzero(is_split)
        buffers = pa.py_buffer(split_points), pa.py_buffer(data)
        pieces = pa.LargeStringArray.from_buffers(
            len(split_points) - 1, *buffers
        ).dictionary_encode()
        batchable = np.zeros(len(pieces.dictionary), bool)
        batchable[pieces.indices.to_numpy()[is_whitespace_split[split_points[:-1]]]] = (
            True
        )

        encoded = self._recall_or_encode(pieces.dictionary, batchable).take(
            pieces.indices
        )
        bounds = encoded.offsets.to_numpy()[np.searchsorted(split_points, text_bounds)]
        return encoded.values.to_numpy(), bounds

    def _recall_or_encode(self, pieces: pa.Array, batchable: np.ndarray) -> pa.Array:
        positions = pc.index_in(self._known, pieces)
        cache_hits = positions.drop_null().to_numpy()
        is_miss = np.ones(len(pieces), bool)
        is_miss[cache_hits] = False
        new_pieces = pieces.filter(is_miss)
        new_ids = self._encode_distinct(new_pieces, batchable[is_miss])
        ids = pa.concat_arrays([self._known_ids.filter(positions.is_valid()), new_ids])
        if self._known.nbytes + self._known_ids.nbytes < _MAX_CACHE_BYTES:
            self._known = pa.concat_arrays([self._known, new_pieces])
            self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return ids.take(np.argsort(np.append(cache_hits, np.flatnonzero(is_miss))))

    def _encode_distinct(self, pieces: pa.Array, batchable: np.ndarray) -> pa.Array:
        """Return each piece's ids. Pieces split at whitespace can share one tokenizer call."""
        data, bounds = utf8_buffers(pieces.filter(batchable))
        batches = (
            data[bounds[s.start] : bounds[s.stop]]
            for s in batch_slices(np.diff(bounds), _BYTES_PER_CALL)
        )
        ids = np.concatenate(
            [self._ids(""), *(self._ids(str(batch, "utf-8")) for batch in batches)]
        )
        id_bounds = np.searchsorted(bounds_of(self._token_bytes[ids]), bounds)
        batched_ids = pa.LargeListArray.from_arrays(id_bounds, ids)
        unbatched_ids = pa.array(
            map(self._ids, pieces.filter(~batchable).to_pylist()), batched_ids.type
        )
        positions = (
            np.where(
                batchable, batchable.cumsum(), len(batched_ids) + (~batchable).cumsum()
            )
            - 1
        )
        return pa.concat_arrays([batched_ids, unbatched_ids]).take(positions)

    def _ids(self, text: str) -> np.ndarray:
        [encoding] = self._tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(encoding.ids, np.int32)
