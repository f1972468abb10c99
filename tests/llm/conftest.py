"""Spark session fixture that exercises large-corpus code paths with a few kilobytes of text."""

import pytest

from tests.support import create_large_input_session
from tillstream.llm.blocks import BLOCK_BYTES_SETTING
from tillstream.llm.documents import BROADCAST_KEYS_SETTING


@pytest.fixture(scope="session")
def crowded(spark):
    """Return a session with small blocks, small Arrow batches and broadcast joins disabled."""
    session = create_large_input_session(spark)
    session.conf.set(BLOCK_BYTES_SETTING, 2**15)
    session.conf.set(BROADCAST_KEYS_SETTING, -1)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 97)
    return session
