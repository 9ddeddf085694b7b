import os

import pyarrow.parquet as pq
import pytest

from skyledger.llm.piece_model import DEFAULT_MODEL, load_piece_model
from tests.llm.corpora import DOCUMENTS, EDGE_CASE_DOCUMENTS, write_table


@pytest.fixture(scope="session")
def model_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)


@pytest.fixture(scope="session")
def piece_model(model_path):
    return load_piece_model(model_path)


@pytest.fixture(scope="session")
def corpus_rows(data_dir) -> list[dict]:
    """Return the standard documents followed by the edge-case documents."""
    edge_case_rows = [dict(zip(DOCUMENTS.names, row)) for row in EDGE_CASE_DOCUMENTS]
    return pq.read_table(f"{data_dir}/documents.parquet").to_pylist() + edge_case_rows


@pytest.fixture(scope="session")
def corpus_dir(corpus_rows, tmp_path_factory) -> str:
    return write_table(
        tmp_path_factory.mktemp("corpus"), "documents", corpus_rows, DOCUMENTS
    )
