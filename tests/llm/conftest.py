import os

import pytest


@pytest.fixture(scope="session")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="session")
def documents(spark):
    """A function for small tables of documents, with a column whose name clashes with inner ones."""

    def table(rows):
        schema = "doc_id bigint, text string, lang string, source string, size string"
        return spark.createDataFrame([(*row, "kept") if len(row) == 4 else (*row, "en", "a", "kept") for row in rows], schema)

    return table
