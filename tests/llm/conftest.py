import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from starmart.errors import SettingsError
from starmart.llm.token_ids import vocabulary_path
from tests.llm.support import DOCUMENTS_SCHEMA, edge_case_documents

# Output and intermediate column names used by the operators, plus one that needs quoting.
CONFLICTING_COLUMN_NAMES = """ids decoded n_bytes n_tokens score lang_pred kept n_words shard depth _address _size
    row length offset sequence_id digest node block label draw rank component_id a.b""".split()


@pytest.fixture(scope="session")
def vocabulary():
    """Return a path resolver for public vocabularies, or skip the test if they are unavailable."""
    try:
        vocabulary_path("the vocabularies")
    except SettingsError as error:
        pytest.skip(str(error))
    return vocabulary_path


@pytest.fixture(scope="session")
def tokenizer_path(vocabulary):
    return vocabulary("byte_bpe_50k.json")


@pytest.fixture(scope="session")
def document_ids(tokenizer_path):
    """Return a reference encoder that runs ``tokenizers`` on a full text and appends EOS id 2."""
    tokenizer = Tokenizer.from_file(tokenizer_path)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture(scope="session")
def with_clashes():
    """Return a function that adds sentinel-valued columns whose names collide with operators'."""
    return lambda df: df.select(
        "*", *(F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


@pytest.fixture(scope="session")
def odd_docs(table, with_clashes):
    return with_clashes(table(DOCUMENTS_SCHEMA, edge_case_documents())).repartition(2)


@pytest.fixture(scope="session")
def no_docs(table):
    return table(DOCUMENTS_SCHEMA, [])
