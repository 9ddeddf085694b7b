from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from skyledger.llm import queries
from skyledger.llm.corpus import read_corpus
from skyledger.sources.scratch import stored
from tests.llm.corpora import (
    DOCUMENTS,
    row_multiset,
    with_conflicting_columns,
    write_table,
)
from tests.llm.test_semantic_duplicates import EMBEDDINGS


def test_each_stage_processes_previous_stage_output(spark, corpus_dir, model_path):
    stage_dfs = [with_conflicting_columns(read_corpus(spark, corpus_dir))]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stored(stage(spark, stage_dfs[-1], corpus_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, lang_filtered, exact_deduped, near_deduped, mixed, encoded = (
        df.collect() for df in stage_dfs
    )

    assert {row[0] for row in row_multiset(raw) - row_multiset(lang_filtered)} == {
        -1,
        -2,
        -3,
        -4,
    }
    assert Counter(row.text for row in exact_deduped) == Counter(
        {row.text for row in lang_filtered}
    )
    assert row_multiset(near_deduped) < row_multiset(exact_deduped) and len(
        near_deduped
    ) > 0.85 * len(exact_deduped)
    assert set(mixed) < set(near_deduped) and set(row_multiset(mixed).values()) == {
        1,
        2,
    }
    token_ids = SentencePieceProcessor(model_file=model_path).encode(
        [row.text for row in mixed]
    )
    expected = row_multiset(
        (row.doc_id, tuple(sequence)) for row, sequence in zip(mixed, token_ids)
    )
    assert row_multiset((row.doc_id, tuple(row.ids)) for row in encoded) == expected


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.repeated_passages,
        queries.document_languages,
        queries.license_mentions,
        queries.embedding_duplicate_groups,
        queries.personal_data,
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    write_table(tmp_path, "embeddings", [], EMBEDDINGS)
    assert (
        query(spark, write_table(tmp_path, "documents", [], DOCUMENTS)).collect() == []
    )
