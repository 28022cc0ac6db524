import pytest
import tiktoken

from meterhouse.llm.fragments import SPLIT_PATTERN, get_tokenizer_path
from meterhouse.llm.queries import RANKS_FILE
from meterhouse.llm.transducers import parse_ranks
from meterhouse.operators.joins import BROADCAST_LIMIT_SETTING


@pytest.fixture(scope="session")
def ranks():
    with open(get_tokenizer_path(RANKS_FILE), "rb") as file:
        return parse_ranks(file.read())


@pytest.fixture(scope="session")
def library_ids(ranks):
    """Return the reference tiktoken function for encoding text as token IDs."""
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.fixture
def no_broadcasts(settings):
    """Disable broadcast joins to simulate tables that are too large to broadcast."""
    settings(BROADCAST_LIMIT_SETTING, "0")
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
