"""Encode text with the ``tokenizers`` library for the operators that pack or store token ids."""

import json
import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from ballotlink.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    pack_token_ids,
    iter_slices,
    unpack_token_ids,
)
from ballotlink.llm.memo import TokenCache
from ballotlink.llm.vocabulary import BYTE_ALPHABET, find_letter_punctuation_boundaries

# Config of a tokenizer that drops whitespace and never merges a letter with following punctuation.
_WORD_LEVEL_CONFIG = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}
# Plain words contain only Latin-1 letters, so the config above does nothing but lowercase them.
_PLAIN_WORD = "^[A-Za-zÀ-ÖØ-öø-ÿ]+$"
# Maps the bytes of plain words to the byte-level alphabet, preserving the spaces between words.
_BYTE_TO_CODE_POINT = np.array([*map(ord, BYTE_ALPHABET)], "<u2")
_BYTE_TO_CODE_POINT[ord(" ")] = ord(" ")

_BYTES_PER_CALL = 2**16


def _find_word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's start and end offsets. Punctuation after a letter starts a new word."""
    is_non_space = (data != ord(" ")) & (data - np.uint8(ord("\t")) > 4)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_non_space[:-1] != is_non_space[1:]
    ) | find_letter_punctuation_boundaries(data)
    is_boundary[offsets] = True
    return (
        np.flatnonzero(is_boundary[:-1] & is_non_space),
        np.flatnonzero(is_boundary[1:] & is_non_space) + 1,
    )


class DocumentEncoder:
    """Encode texts as token ids, appending ``end_id`` to each and adding no other special tokens.

    Truncation and padding are disabled. If the tokenizer config guarantees that words are encoded
    independently, each distinct word is encoded once and cached; otherwise whole texts are encoded.
    """

    def __init__(self, tokenizer_path: str | Path, end_id: int):
        self._definition = Path(tokenizer_path).read_text(encoding="utf-8")
        self._end_id = end_id
        config = json.loads(self._definition)
        self._by_word = (
            all(
                config[step] == expected
                for step, expected in _WORD_LEVEL_CONFIG.items()
            )
            and not config["model"].get("dropout")
            and not any(
                token["normalized"]
                or token["single_word"]
                or re.search("[\0-/]", token["content"])
                for token in config["added_tokens"]
            )
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _memo(self) -> TokenCache:
        return TokenCache()

    def _encode_texts(self, texts: pa.Array) -> pa.Array:
        encode = self._tokenizer.encode_batch_fast
        chunks = []
        for batch_slice in iter_slices(texts, _BYTES_PER_CALL):
            encodings = encode(texts[batch_slice].to_pylist(), add_special_tokens=False)
            chunks.append(pack_token_ids([encoding.ids for encoding in encodings]))
        return pa.chunked_array(chunks, pa.binary()).combine_chunks()

    def _encode_plain(self, words: pa.Array) -> pa.Array:
        """Encode plain words directly with the model, bypassing the much slower normalization."""
        word_bytes, _ = to_byte_buffer(
            pc.binary_join_element_wise(pc.utf8_lower(words), "", " ")
        )
        byte_level_words = (
            _BYTE_TO_CODE_POINT[word_bytes].tobytes().decode("utf-16-le").split()
        )
        tokenized = map(self._tokenizer.model.tokenize, byte_level_words)
        return pack_token_ids([[token.id for token in tokens] for tokens in tokenized])

    def _encode_words(self, words: pa.Array) -> pa.Array:
        words = words.cast(pa.string())
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        plain_words = words.filter(is_plain)
        other_words = words.filter(~is_plain)
        encoded = pa.concat_arrays(
            [self._encode_plain(plain_words), self._encode_texts(other_words)]
        )
        positions = np.where(
            is_plain, is_plain.cumsum(), len(plain_words) + (~is_plain).cumsum()
        )
        return encoded.take(positions - 1)

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._by_word:
            data, offsets = to_byte_buffer(texts)
            spans = _find_word_spans(data, offsets)
            encoded = self._memo.encode(data, offsets, spans, self._encode_words)
        else:
            encoded = self._encode_texts(texts)
        token_ids, offsets = unpack_token_ids(encoded)
        terminated_ids = np.insert(token_ids, offsets[1:], self._end_id)
        return to_binary_array(terminated_ids, offsets + np.arange(len(offsets)))
