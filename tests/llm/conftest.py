import os

import pytest
from tokenizers import Tokenizer

from parcelcast.llm.vocabulary import read_vocabulary


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return Tokenizer.from_str(read_vocabulary())
