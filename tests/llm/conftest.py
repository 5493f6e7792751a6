import pytest
import tiktoken

from clickwise.llm import byte_bpe, plans
from tests.llm.corpus import documents, make_edge_case_rows


@pytest.fixture(scope="session")
def odd():
    return make_edge_case_rows()


@pytest.fixture(scope="session")
def odd_docs(spark, odd):
    return documents(spark, odd, clashing=True)


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [], clashing=True)


@pytest.fixture(scope="session")
def ranks():
    return byte_bpe.read_ranks(plans.vocabulary_path(plans.RANKS_FILE))


@pytest.fixture(scope="session")
def library_bpe(ranks):
    """Return a reference encoder that tokenizes a single text with tiktoken."""
    encoding = tiktoken.Encoding(
        "test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")
