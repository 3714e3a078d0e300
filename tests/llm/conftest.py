import os

import pytest


@pytest.fixture(scope="session")
def ranks():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR names no folder of vocabularies")
    from martlet.llm.bpe import read_ranks

    return read_ranks()
