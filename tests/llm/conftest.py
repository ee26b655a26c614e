import os

import pytest

SCHEMA = "doc_id long, text string, score string, id long, root string, row int, element string"


@pytest.fixture(scope="session")
def docs_of(spark):
    """Makes documents from (doc_id, text), with further columns whose names operators use inside."""
    return lambda rows: spark.createDataFrame([(*r, "x", 7, "y", 1, None) for r in rows], SCHEMA)


@pytest.fixture(scope="session")
def ranks():
    from bourse.llm.queries import vocabulary
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return vocabulary()
