"""Test the pipeline end to end on injected cases, and every job on an empty corpus."""

import numpy as np
import pytest

import corpus_pipeline
from ballotlink.errors import MissingInputError
from ballotlink.llm import queries
from ballotlink.llm.vocabulary import WORD_BPE_FILE
from ballotlink.sources.folders import Location, materialize
from tests.llm.samples import (
    make_documents_df,
    junk,
    encode_with_library,
    make_edge_case_rows,
    prose,
    rude,
    write_corpus,
)
from tests.support import to_multiset


def test_each_stage_removes_expected_documents_from_previous_output(spark, tmp_path):
    text_generators = [rude, junk, prose, prose, prose]
    labelled_rows = [(n, text_generators[n % 5](n)) for n in range(100, 400)]
    labels = [(n, int(n % 5 != 1), int(n % 5 == 0)) for n, _ in labelled_rows]
    long_text = prose(7, 3000)
    injected_rows = [
        (501, rude(501)),
        (502, junk(502)),
        (503, long_text),
        (504, long_text),
        (505, long_text + " ka"),
    ]
    data_dir = write_corpus(tmp_path, labels=labels)
    docs_df = input_df = make_documents_df(
        spark, [*labelled_rows, *injected_rows, *make_edge_case_rows()]
    )
    removed_ids = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_df.columns
        ids_before, docs_df = to_multiset(docs_df.select("doc_id")), materialize(
            stage(spark, docs_df, data_dir)
        )
        removed_ids[name] = {
            id_ for (id_,) in ids_before - to_multiset(docs_df.select("doc_id"))
        }
    assert removed_ids == {
        "toxicity": {*range(100, 400, 5), 501},
        "quality_rules": {*range(101, 400, 5), 502, *range(10)},
        "near_duplicates": {51, 504, 505},
        "packing": set(),
    }


def test_run_writes_token_ids_and_deletes_intermediate_outputs(
    spark, tmp_path, monkeypatch
):
    def spy_materialize(df):
        stage_files.append((materialized_df := materialize(df)).inputFiles()[0])
        return materialized_df

    stage_files = []
    texts = {n: prose(n, 40 + 150 * n) for n in range(20)}
    monkeypatch.setattr(corpus_pipeline, "materialize", spy_materialize)
    data_dir = write_corpus(tmp_path, [*texts.items(), (50, texts[3])])
    out_dir = f"{tmp_path}/out"
    chunks = corpus_pipeline.run(spark, data_dir, out_dir).orderBy("piece").collect()
    output_rows = spark.read.parquet(out_dir).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in output_rows
    }
    tokens_by_doc = {n: [] for n in texts}
    for chunk in chunks:
        tokens_by_doc[chunk.doc_id] += sequences[chunk.sequence_id][chunk.offset :][
            : chunk.length
        ]
    assert tokens_by_doc == {
        n: [*encode_with_library(WORD_BPE_FILE, text), 1] for n, text in texts.items()
    }
    assert sum(map(len, sequences.values())) == sum(map(len, tokens_by_doc.values()))
    assert [Location(spark, file).exists() for file in stage_files] == [
        False,
        False,
        False,
        True,
    ]
    with pytest.raises(MissingInputError, match="input table labels"):
        corpus_pipeline.remove_toxic(spark, make_documents_df(spark, []), out_dir)


@pytest.mark.parametrize(
    "job",
    [
        queries.near_duplicates,
        queries.bpe_round_trip,
        queries.packed_sequences,
        queries.similar_documents,
        queries.stored_tokens,
        queries.archived_pages,
        queries.page_texts,
        queries.toxicity_scores,
        queries.quality_verdicts,
        queries.quality_scores,
        queries.top_collocations,
        queries.jaccard_duplicates,
        queries.benchmark_matches,
        corpus_pipeline.run,
    ],
)
def test_job_returns_empty_result_for_empty_tables(spark, tmp_path, job):
    assert job(spark, write_corpus(tmp_path)).collect() == []
