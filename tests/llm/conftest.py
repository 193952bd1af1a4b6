import os

import pytest


@pytest.fixture(scope="session")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@pytest.fixture
def frame(spark):
    """Build a table from rows and a schema, dealt over several partitions."""
    return lambda rows, schema: spark.createDataFrame(rows, schema).repartition(3)


DOCS = "doc_id long, text string, source string, n_chars long"


@pytest.fixture
def docs(frame):
    """A table of documents from texts; ids count up from 1."""
    return lambda texts: frame([(i, t, f"s{i % 3}", len(t or "")) for i, t in enumerate(texts, 1)], DOCS)
