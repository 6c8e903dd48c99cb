import os

import pytest


@pytest.fixture(scope="session")
def vocabulary_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@pytest.fixture(scope="session")
def docs(spark):
    """Made-up rows: nulls, empty and long texts, repeated rows, and columns with clashing names."""
    def make(texts, first=0):
        rows = [(first + i, t, "x", i) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, length string, _id int")
    return make
