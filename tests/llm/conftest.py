from random import Random

import pyarrow.parquet as pq
import pytest


@pytest.fixture
def random():
    return Random(7)


@pytest.fixture(scope="session")
def sample_texts(small_data_dir):
    table = pq.read_table(f"{small_data_dir}/documents.parquet").sort_by("doc_id")
    return table["text"].to_pylist()
