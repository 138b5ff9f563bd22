import base64
import os
from pathlib import Path

import pytest
import tiktoken

from tallyhouse.llm.support.frames import BROADCAST_ROWS_SETTING
from tallyhouse.llm.support.tokenizer import DEFAULT_VOCABULARY, PRE_TOKENIZER_PATTERN


@pytest.fixture(scope="session")
def ranks():
    lines = (
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY).read_bytes().splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="session")
def true_count(ranks):
    """Return a reference token counter that encodes the full text directly with tiktoken."""
    encoding = tiktoken.Encoding(
        "whole", pat_str=PRE_TOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: len(encoding.encode_ordinary(text or ""))


@pytest.fixture
def no_broadcasts(settings):
    """Disable broadcast joins so that small tables use the same join strategies as large ones."""
    settings(BROADCAST_ROWS_SETTING, -1)
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
