import pytest

from rollcall.llm import settings
from tests.llm.corpus import documents


@pytest.fixture(scope="session")
def tokenizer():
    return settings.load_byte_pair_tokenizer()


@pytest.fixture
def no_documents(spark):
    return documents(spark, [])
