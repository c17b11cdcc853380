import os

import pytest

from costlake.llm.jobs import BYTE_TOKENIZER, SENTENCEPIECE_MODEL
from costlake.llm.vocabularies import resolve_vocabulary_path
from costlake.session import overriding


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Use enough partitions to split related rows across them while keeping task overhead low."""
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.sql.leafNodeDefaultParallelism": "2",
    }
    with overriding(spark, settings):
        yield


def _vocabulary_path(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("set TOKENIZER_DIR to the folder that holds the vocabulary files")
    return resolve_vocabulary_path(name)


@pytest.fixture(scope="session")
def piece_model():
    return _vocabulary_path(SENTENCEPIECE_MODEL)


@pytest.fixture(scope="session")
def byte_tokenizer():
    return _vocabulary_path(BYTE_TOKENIZER)
