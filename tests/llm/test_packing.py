"""Test sum-of-squares bin packing, document chunking and sequence assembly."""

import zlib
from collections import Counter
from itertools import accumulate, groupby

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from ballotlink.errors import SchemaError
from ballotlink.llm import packing, queries
from ballotlink.llm.arrays import ID
from ballotlink.llm.vocabulary import WORD_BPE_FILE, resolve_tokenizer_path
from tests.llm.samples import (
    make_documents_df,
    encode_with_library,
    make_edge_case_rows,
    prose,
    add_conflicting_columns,
)
from tests.support import assert_rows_equal, make_df


def validate_and_group_pieces(chunks, capacity):
    """Group chunks by sequence in offset order, asserting they are contiguous and within capacity."""
    sorted_chunks = sorted(chunks, key=lambda chunk: (chunk.sequence_id, chunk.offset))
    sequences = [
        list(group)
        for _, group in groupby(sorted_chunks, lambda chunk: chunk.sequence_id)
    ]
    for sequence in sequences:
        *starts, end = accumulate([chunk.length for chunk in sequence], initial=0)
        assert [chunk.offset for chunk in sequence] == starts and end <= capacity
    return sequences


@given(lengths=st.lists(st.integers(1, 12), max_size=40))
def test_each_chunk_placement_minimizes_sum_of_squares(lengths):
    def sum_of_squares(loads):
        return sum(
            count**2 for load, count in Counter(loads.values()).items() if load < 12
        )

    loads = Counter()
    for length, chosen_bin in zip(
        lengths, packing.pack_sum_of_squares(np.array(lengths, int), 12).tolist()
    ):
        feasible_bins = [
            bin_id for bin_id in range(len(loads) + 1) if loads[bin_id] + length <= 12
        ]
        costs = {
            bin_id: sum_of_squares(loads + Counter({bin_id: length}))
            for bin_id in feasible_bins
        }
        assert costs[chosen_bin] == min(costs.values())
        loads[chosen_bin] += length


def test_sequence_count_is_near_lower_bound_for_typical_lengths():
    lengths = np.random.default_rng(0).lognormal(6.5, 1, 4000).astype(int) % 4096 + 1
    loads = np.bincount(packing.pack_lengths(lengths, 4096), lengths)
    assert loads.max() <= 4096 and len(loads) <= 1.003 * lengths.sum() / 4096


def test_splits_only_long_documents_and_packs_every_chunk(spark):
    rows = [
        *make_edge_case_rows(),
        (60, "a " * 4095),
        (61, "a " * 4096),
        (62, "a " * 8191),
    ]
    expected = []
    for doc_id, text in rows:
        token_ids = np.array([*encode_with_library(WORD_BPE_FILE, text), 1], ID)
        for chunk_idx, start in enumerate(range(0, len(token_ids), 4096)):
            chunk = token_ids[start : start + 4096]
            expected.append((doc_id, chunk_idx, start, len(chunk), zlib.crc32(chunk)))
    packed = queries.placed_pieces(make_documents_df(spark, rows)).collect()
    assert_rows_equal([chunk[:5] for chunk in packed], expected)
    assert (
        len(validate_and_group_pieces(packed, 4096))
        <= sum(chunk.length for chunk in packed) // 4096 + 2
    )


def test_assembled_sequences_concatenate_chunks_in_order(spark):
    docs_df = make_documents_df(spark, [(n, prose(n, n)) for n in range(60)])
    chunks_df = packing.chunk_documents(
        docs_df, resolve_tokenizer_path(WORD_BPE_FILE), 1, 64
    )
    packed_df = packing.pack_chunks(chunks_df, 64, shard_pieces=20)
    expected = [
        (sequence[0].sequence_id, b"".join(chunk.ids for chunk in sequence))
        for sequence in validate_and_group_pieces(packed_df.collect(), 64)
    ]
    assert_rows_equal(
        packing.assemble_sequences(packed_df).select("sequence_id", "ids"), expected
    )


def test_duplicate_rows_are_distributed_across_shards(spark):
    duplicates_df = (
        add_conflicting_columns(spark.range(900).drop("id"))
        .drop("length")
        .selectExpr("*", "5 AS length")
    )
    packed = packing.pack_chunks(duplicates_df, 10, shard_pieces=100).collect()
    assert len(packed) == 900 and len(validate_and_group_pieces(packed, 10)) < 460
    assert max(Counter(chunk.sequence_id >> 32 for chunk in packed).values()) < 150


def test_invalid_chunk_lengths_raise_schema_error(spark):
    with pytest.raises(SchemaError, match="3 pieces"):
        packing.pack_chunks(make_df(spark, "length long", 0, 10, 11, None), 10)
