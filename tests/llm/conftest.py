"""Fixtures for the corpus tests."""

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from stormkin.llm.tokens import Vocabulary
from tests.llm.corpora import DOCS_SCHEMA

# Names that the operators use for output or intermediate columns.
CLASHING_NAMES = (
    "key salt row count digest content size label tokens ids start end spans score predicted kept "
    "rate copies cell shard part n_tokens topic lang_pred component_id formatted section"
).split()


@pytest.fixture
def corpus(table):
    """Build a multi-partition DataFrame with extra columns to test for column name collisions."""

    def build_corpus(rows, schema=DOCS_SCHEMA):
        df = table(schema, rows).repartition(3)
        return df.withColumns(
            {name: lit("extra") for name in CLASHING_NAMES if name not in df.columns}
        )

    return build_corpus


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.load()


@pytest.fixture(scope="session")
def encode(vocabulary):
    """Return a function that encodes text to token IDs by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_str(vocabulary.definition)
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids
