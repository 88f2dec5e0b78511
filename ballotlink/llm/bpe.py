"""Byte-level BPE encoding and decoding by forced-boundary splitting.

Every merge produces a vocabulary token, so two bytes that are not adjacent in any token can never
be merged, regardless of context. Texts are split at these forced boundaries and at the boundaries
of the pre-tokenizer pattern. The fragments are encoded independently and their ids concatenated,
which matches the output of the ``tokenizers`` library exactly. Fragments are short and repeat
often, so each distinct fragment is encoded once and cached.
"""

import heapq
import json
import re
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from ballotlink.errors import SchemaError
from ballotlink.llm.arrays import (
    to_binary_array,
    to_byte_buffer,
    pack_token_ids,
    unpack_token_ids,
)
from ballotlink.llm.memo import TokenCache
from ballotlink.llm.tasks import make_batched_udf, to_struct_array, sanitize_text
from ballotlink.llm.vocabulary import BYTE_ALPHABET, find_letter_punctuation_boundaries

# Pre-tokenizer pattern of byte-level tokenizers. Merges never cross a match boundary.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Use the library's own regex engine, because engines disagree on recently added Unicode letters.
_SPLITTER = Split(Regex(SPLIT_PATTERN), "isolated")

# Lookup table for the second-to-last UTF-8 byte of non-ASCII whitespace characters.
_IS_WHITESPACE_END_BYTE = np.isin(np.arange(256), [0xC2, 0x9A, 0x80, 0x81])


def _pre_tokenize(text: str) -> list[str]:
    return [match for match, _ in _SPLITTER.pre_tokenize_str(text)]


def _cuts_to_spans(
    is_cut: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    is_boundary = np.ones(offsets[-1] + 1, bool)
    is_boundary[1:-1] = is_cut
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return boundaries[:-1], boundaries[1:]


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the split pattern boundaries detectable from neighbouring bytes alone."""
    is_space = (data == ord(" ")) | (data - np.uint8(ord("\t")) < 5)
    is_non_space = data[:-1] > ord(" ")
    is_non_space[1:] &= (data[1:-1] < 128) | ~_IS_WHITESPACE_END_BYTE[data[:-2]]
    return (is_non_space & is_space[1:]) | find_letter_punctuation_boundaries(data)


def _validate_byte_level_config(config: dict, path: str | Path) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        config["normalizer"]
        or (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or not set(BYTE_ALPHABET) <= set(model["vocab"])
    ):
        raise SchemaError(f"{path} is not a plain byte-level BPE tokenizer")
    for token in config["added_tokens"]:
        has_boundary = _find_word_boundaries(
            np.frombuffer(token["content"].encode(), np.uint8)
        ).any()
        if has_boundary or token["single_word"] or token["lstrip"] or token["rstrip"]:
            raise SchemaError(
                f"the added token {token['content']!r} of {path} is not supported"
            )


class ByteLevelBpe:
    """Batch encoder and decoder that uses the vocabulary and merges from a tokenizer file."""

    def __init__(self, tokenizer_path: str | Path):
        config = json.loads(Path(tokenizer_path).read_text(encoding="utf-8"))
        _validate_byte_level_config(config, tokenizer_path)
        vocab = config["model"]["vocab"]
        self._byte_ids = [vocab[char] for char in BYTE_ALPHABET]
        merges = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        self._ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._merged = [vocab[left + right] for left, right in merges]
        self._added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(map(bytes.decode, self._added), key=len, reverse=True)
        alternation = "|".join(map(re.escape, longest_first)) or "(?!)"
        self._added_pattern = re.compile(f"({alternation})")

        char_to_byte = {ord(char): byte for byte, char in enumerate(BYTE_ALPHABET)}
        tokens = {
            id_: token.translate(char_to_byte).encode("latin-1")
            for token, id_ in vocab.items()
        }
        tokens |= {id_: token for token, id_ in self._added.items()}
        # The last entry is an empty sentinel for all out-of-range ids.
        self._tokens = pa.array(
            [tokens.get(id_, b"") for id_ in range(max(tokens) + 2)]
        )
        self.is_forced_boundary = np.ones((256, 256), bool)
        for pair in {pair for token in tokens.values() for pair in pairwise(token)}:
            self.is_forced_boundary[pair] = False

    @cached_property
    def _known_words(self) -> TokenCache:
        return TokenCache(max_bytes=2**25, slot_bits=22)

    @cached_property
    def _known_fragments(self) -> TokenCache:
        return TokenCache(slot_bits=22)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        data, offsets = to_byte_buffer(texts)
        word_spans = _cuts_to_spans(_find_word_boundaries(data), offsets)
        return self._known_words.encode(
            data, offsets, word_spans, self._encode_by_fragments
        )

    def _encode_by_fragments(self, words: pa.Array) -> pa.Array:
        pre_tokens = []
        for word in words.cast(pa.string()).to_pylist():
            for position, part in enumerate(self._added_pattern.split(word)):
                pre_tokens += [part] if position % 2 else _pre_tokenize(part)
        data, pre_token_offsets = to_byte_buffer(pa.array(pre_tokens, pa.string()))
        fragment_spans = _cuts_to_spans(
            self.is_forced_boundary[data[:-1], data[1:]], pre_token_offsets
        )
        return self._known_fragments.encode(
            data, to_byte_buffer(words)[1], fragment_spans, self._merge_each
        )

    def _merge_each(self, fragments: pa.Array) -> pa.Array:
        return pack_token_ids(
            [self._merge(fragment) for fragment in fragments.to_pylist()]
        )

    def _merge(self, fragment: bytes) -> list[int]:
        """Apply merges in rank order, breaking ties left to right, in ``O(n log n)`` time."""
        if fragment in self._added:
            return [self._added[fragment]]
        get_rank = self._ranks.get
        symbols = [None, *map(self._byte_ids.__getitem__, fragment), None]
        prev_idx = list(range(-1, len(symbols)))
        next_idx = list(range(1, len(symbols) + 1))
        ranks = enumerate(map(get_rank, pairwise(symbols)))
        heap = sorted([(rank, left) for left, rank in ranks if rank is not None])
        while heap:
            rank, left = heapq.heappop(heap)
            right = next_idx[left]
            if get_rank((symbols[left], symbols[right])) != rank:
                continue
            symbols[left], symbols[right] = self._merged[rank], None
            next_idx[left], prev_idx[next_idx[right]] = next_idx[right], left
            for start in (prev_idx[left], left):
                if (
                    rank := get_rank((symbols[start], symbols[next_idx[start]]))
                ) is not None:
                    heapq.heappush(heap, (rank, start))
        return [symbol for symbol in symbols if symbol is not None]

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each sequence of packed token ids to text."""
        ids, offsets = unpack_token_ids(packed_ids)
        data, token_offsets = to_byte_buffer(
            self._tokens.take(ids.clip(max=len(self._tokens) - 1))
        )
        texts = to_binary_array(data, token_offsets[offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def round_trip(self, texts: pa.Array) -> pa.Array:
        """Return a struct array of each text's token ``ids`` and the ``text`` decoded from them."""
        ids = self.encode(texts)
        return to_struct_array(ids=ids, text=self.decode(ids))


def encode(docs: DataFrame, tokenizer: ByteLevelBpe) -> DataFrame:
    """Add an ``ids`` column with the untruncated ``text`` as little-endian uint32 token ids.

    Special tokens are not added, but any that appear in the text are encoded as their ids. Null or
    empty text produces no ids. Rows are encoded independently and are not deduplicated. An existing
    ``ids`` column is replaced and other columns are preserved. Empty input produces empty output.
    """
    encode_udf = make_batched_udf(docs.sparkSession, tokenizer.encode, "binary")
    return docs.withColumn("ids", encode_udf(sanitize_text("text")))


def decode(encoded_df: DataFrame, tokenizer: ByteLevelBpe) -> DataFrame:
    """Add a ``text`` column decoded from ``ids``, including special tokens.

    Null or empty ids decode to an empty string, unknown ids are skipped, and invalid UTF-8 becomes
    U+FFFD. An existing ``text`` column is replaced and other columns are preserved.
    """
    decode_udf = make_batched_udf(encoded_df.sparkSession, tokenizer.decode, "string")
    return encoded_df.withColumn("text", decode_udf(coalesce("ids", lit(b""))))


def round_trip(docs: DataFrame, tokenizer: ByteLevelBpe) -> DataFrame:
    """Apply :func:`encode` then :func:`decode`, using one Python worker per task instead of two."""
    round_trip_udf = make_batched_udf(
        docs.sparkSession, tokenizer.round_trip, "struct<ids: binary, text: string>"
    )
    return docs.withColumn("ids", round_trip_udf(sanitize_text("text"))).withColumns(
        {"ids": col("ids.ids"), "text": col("ids.text")}
    )
