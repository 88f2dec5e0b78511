"""Test the range coder and token files for lossless round trips and corruption detection."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from ballotlink.errors import JobError, MissingInputError
from ballotlink.llm import queries, range_coder, token_files
from ballotlink.llm.arrays import ID, pack_token_ids
from ballotlink.llm.files import CorruptFileError
from ballotlink.llm.vocabulary import WORD_BPE_FILE, resolve_tokenizer_path
from tests.llm.samples import (
    make_documents_df,
    encode_with_library,
    make_edge_case_rows,
    prose,
    write_corpus,
)
from tests.support import assert_rows_equal


def bits_per_id(ids):
    compressed = range_coder.compress(ids)
    assert (range_coder.decompress(compressed, len(ids)) == ids).all()
    return 8 * len(compressed) / len(ids)


def build_expected_records(rows):
    offset = 0
    for id_, text in sorted(rows, key=lambda row: (row[0] is not None, row[0] or 0)):
        ids = np.array([*encode_with_library(WORD_BPE_FILE, text), 2], ID)
        yield id_, offset, ids.tobytes()
        offset += len(ids)


@settings(deadline=None, max_examples=40)
@given(ids=st.lists(st.integers(0, 3) | st.integers(0, 50_000), max_size=200))
def test_arbitrary_ids_round_trip(ids):
    compressed = range_coder.compress(np.array(ids, ID))
    assert range_coder.decompress(compressed, len(ids)).tolist() == ids


def test_random_and_constant_ids_compress_close_to_entropy():
    assert bits_per_id(np.random.default_rng(0).integers(0, 256, 200_001)) < 8.3
    assert bits_per_id(np.full(100_000, 9)) < 0.3
    assert bits_per_id(np.array([0, range_coder.MAX_IDS - 1, 0]))
    with pytest.raises(ValueError):
        range_coder.compress(np.array([range_coder.MAX_IDS]))


@pytest.mark.parametrize("order", [1, 2])
def test_context_predictable_ids_compress_well_below_unigram_entropy(order):
    rng, ids = np.random.default_rng(1), [0, 0]
    successors = rng.integers(0, 32, (32,) * order)
    for draw in rng.integers(0, 32 * 20, 200_000).tolist():
        ids.append(draw if draw < 32 else successors[tuple(ids[-order:])])
    assert bits_per_id(np.array(ids)) < 1.2


def test_detects_block_corruption_and_truncation_at_every_offset():
    block = token_files.encode_block(
        pa.array([1, None]), pack_token_ids([[5, 6, 2], [2]])
    )
    for offset in range(len(block)):
        # The blocks are corrupted on purpose.
        for corrupted in (
            block[:offset] + bytes([block[offset] ^ 1]) + block[offset + 1 :],
            block[:offset],
        ):
            with pytest.raises(CorruptFileError):
                token_files.decode_block(corrupted)


def test_edge_case_rows_round_trip_in_order_across_blocks_and_files(
    spark, configured, out_dir
):
    configured({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [*[(900 - n, prose(n, 20)) for n in range(60)], *make_edge_case_rows()]
    docs = make_documents_df(spark, rows)
    token_dir = f"{out_dir} with é"
    token_files.write_token_files(
        docs, token_dir, resolve_tokenizer_path(WORD_BPE_FILE), 2, block_ids=200
    )
    assert len(list(Path(token_dir).glob("*.tok"))) > 3
    assert_rows_equal(
        token_files.read_token_files(spark, token_dir), build_expected_records(rows)
    )


def test_job_reads_rows_from_token_files(spark, tmp_path, out_dir):
    rows = [(3, prose(3)), (1, None), (2, "")]
    stored = queries.stored_tokens(spark, write_corpus(tmp_path, rows), out_dir)
    assert_rows_equal(
        stored,
        [
            (*key, len(ids) // 4, zlib.crc32(ids))
            for *key, ids in build_expected_records(rows)
        ],
    )
    file = min(Path(out_dir).glob("*.tok"))
    # The file is corrupted on purpose.
    file.write_bytes(file.read_bytes()[:-9] + bytes(9))
    with pytest.raises(PythonException, match="checksum"):
        stored.collect()


def test_rejects_non_empty_output_directory_and_incomplete_input(spark, tmp_path):
    (tmp_path / "part-00000000.tok").write_bytes(b"earlier")
    with pytest.raises(JobError, match="not empty"):
        tokenizer_path = resolve_tokenizer_path(WORD_BPE_FILE)
        token_files.write_token_files(
            make_documents_df(spark, []), str(tmp_path), tokenizer_path, 2
        )
    with pytest.raises(MissingInputError):
        token_files.read_token_files(spark, str(tmp_path))
