import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from fieldhouse.llm.tokens import DEFAULT_TOKENIZER
from tests.llm.samples import read_column


@pytest.fixture(scope="session")
def corpus(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="session")
def corpus_texts(corpus):
    return read_column(corpus, "documents", "text")


@pytest.fixture(params=["few keys", "many keys"])
def keys_are_few(request, monkeypatch):
    """Run a test twice: with the default broadcast threshold, and with the threshold set to zero."""
    if request.param == "many keys":
        monkeypatch.setattr("fieldhouse.operators.frames.MAX_BROADCAST_ROWS", 0)
    return request.param == "few keys"


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
