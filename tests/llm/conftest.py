import pytest

from cofollow.llm.vocabulary import Vocabulary
from tests.llm.rows import EDGE_CASE_TABLES, write_corpus


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.read()


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    return write_corpus(
        spark, tmp_path_factory.mktemp("odd-corpus"), **EDGE_CASE_TABLES
    )
