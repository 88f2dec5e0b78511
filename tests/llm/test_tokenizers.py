"""Test both encoders against the ``tokenizers`` library, and test their shared token cache."""

from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ballotlink.errors import SchemaError, MissingInputError
from ballotlink.llm import bpe, queries
from ballotlink.llm.arrays import ID, to_byte_buffer, pack_token_ids, rebatch
from ballotlink.llm.memo import TokenCache
from ballotlink.llm.tokenizing import DocumentEncoder
from ballotlink.llm.vocabulary import (
    BYTE_BPE_FILE,
    WORD_BPE_FILE,
    resolve_tokenizer_path,
)
from tests.llm import samples
from tests.llm.samples import (
    make_documents_df,
    encode_with_library,
    library_tokenizer,
    make_edge_case_rows,
    edge_case_text_strategy,
)
from tests.support import assert_rows_equal, make_df

text_list_strategy = st.lists(edge_case_text_strategy | st.text())


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.ByteLevelBpe(resolve_tokenizer_path(BYTE_BPE_FILE))


@pytest.fixture(scope="module", params=[WORD_BPE_FILE, BYTE_BPE_FILE])
def named_encoder(request):
    return request.param, DocumentEncoder(
        resolve_tokenizer_path(request.param), end_id=7
    )


def unpack_token_ids(packed):
    return [np.frombuffer(ids, ID).tolist() for ids in packed]


@settings(deadline=None, max_examples=300)
@given(texts=text_list_strategy)
def test_byte_level_bpe_matches_library_and_round_trips(tokenizer, texts):
    encoded = tokenizer.encode(pa.array(texts, pa.string()))
    assert unpack_token_ids(encoded.to_pylist()) == [
        encode_with_library(BYTE_BPE_FILE, text) for text in texts
    ]
    assert tokenizer.decode(encoded).to_pylist() == texts


@settings(deadline=None, max_examples=300)
@given(texts=text_list_strategy)
def test_document_encoder_matches_library_and_appends_end_id(named_encoder, texts):
    name, encoder = named_encoder
    encoded = encoder(pa.array(texts, pa.string())).to_pylist()
    assert unpack_token_ids(encoded) == [
        [*encode_with_library(name, text), 7] for text in texts
    ]


@settings(deadline=None)
@given(ids=st.lists(st.integers(0, 300) | st.integers(50_200, 50_300)))
def test_decoding_arbitrary_ids_matches_library(tokenizer, ids):
    expected = library_tokenizer(BYTE_BPE_FILE).decode(ids, skip_special_tokens=False)
    assert tokenizer.decode(pack_token_ids([ids])).to_pylist() == [expected]


def test_forces_boundary_only_between_bytes_never_adjacent_in_a_token(tokenizer):
    assert tokenizer.is_forced_boundary[ord("q"), ord("z")]
    assert not tokenizer.is_forced_boundary[ord("t"), ord("h")]


def test_rejects_unsupported_and_missing_tokenizer_files(tmp_path):
    with pytest.raises(SchemaError):
        bpe.ByteLevelBpe(resolve_tokenizer_path(WORD_BPE_FILE))
    with pytest.raises(MissingInputError):
        resolve_tokenizer_path(BYTE_BPE_FILE, str(tmp_path))


def test_edge_case_rows_round_trip(spark, tokenizer):
    docs = make_documents_df(spark, make_edge_case_rows())
    decoded = bpe.decode(bpe.encode(docs, tokenizer), tokenizer)
    assert decoded.columns == docs.columns
    expected = [
        (
            id_,
            text or "",
            np.array(encode_with_library(BYTE_BPE_FILE, text), ID).tobytes(),
        )
        for id_, text in make_edge_case_rows()
    ]
    assert_rows_equal(decoded.select("doc_id", "text", "ids"), expected)
    assert_rows_equal(bpe.round_trip(docs, tokenizer), decoded.collect())


def test_handles_null_ids_and_invalid_utf8(spark, tokenizer):
    assert_rows_equal(
        bpe.decode(make_df(spark, "ids binary", None), tokenizer), [(None, "")]
    )
    # The text is corrupted on purpose.
    invalid_df = spark.range(1).selectExpr("cast(X'61FF62' AS string) AS text")
    assert (
        bpe.decode(bpe.encode(invalid_df, tokenizer), tokenizer).first().text
        == "a\ufffdb"
    )


def test_job_returns_digests_of_ids_and_decoded_text(spark, tmp_path):
    expected = []
    for id_, text in make_edge_case_rows():
        ids = np.array(encode_with_library(BYTE_BPE_FILE, text), ID)
        digests = sha256(ids).hexdigest(), sha256((text or "").encode()).hexdigest()
        expected.append((id_, len(ids), *digests))
    assert_rows_equal(
        queries.bpe_round_trip(
            spark, samples.write_corpus(tmp_path, make_edge_case_rows())
        ),
        expected,
    )


@given(
    batches=st.lists(
        st.lists(st.text("a\0", min_size=1, max_size=27), max_size=9), max_size=6
    )
)
def test_small_cache_handles_hash_collisions_and_resets(batches):
    def encode_as_bytes(pieces):
        return pack_token_ids([list(piece) for piece in pieces.to_pylist()])

    cache = TokenCache(max_bytes=600, slot_bits=2)
    for pieces in batches:
        data, offsets = to_byte_buffer(pa.array(pieces, pa.string()))
        spans = offsets[:-1], offsets[1:]
        actual = cache.encode(data, offsets, spans, encode_as_bytes)
        assert unpack_token_ids(actual.to_pylist()) == [
            list(piece.encode()) for piece in pieces
        ]


@given(batches=st.lists(st.lists(st.text("a", max_size=12))))
def test_rebatch_preserves_order_and_respects_size_limit(batches):
    input_batches = (
        pa.record_batch({"t": pa.array(batch, pa.string())}) for batch in batches
    )
    actual = [batch["t"].to_pylist() for batch in rebatch(input_batches, "t", 10)]
    assert sum(actual, []) == sum(batches, [])
    assert all(
        len(batch) == 1 or len(batch) + len("".join(batch)) <= 10 for batch in actual
    )
