import os

import pytest

from tally.llm import jobs


@pytest.fixture(scope="session")
def word_vocabulary() -> bytes:
    return jobs.vocabulary(jobs.WORD_VOCABULARY)


@pytest.fixture(scope="session")
def byte_vocabulary() -> bytes:
    return jobs.vocabulary(jobs.BYTE_VOCABULARY)


@pytest.fixture(scope="session")
def library():
    """The tokenizers library's reading of a vocabulary file."""
    from tokenizers import Tokenizer

    return lambda name: Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up documents: null, empty, blank, repeated and long texts, a null id, a clashing column."""
    shared = "this line is shared by many documents, so it should be kept only once"
    rows = [(1, None, "x"), (2, "", "x"), (3, " \n\t ", None), (4, "Don't stop <|endoftext|> now", "x"), (5, "é" * 50 + " ÅNGSTRÖM 12345", "x"),
            (6, "word " * 30_000, "x"), (6, "word " * 30_000, "x"), (None, "no id here", "x"), (7, "Under the MIT License. CC BY\nApache License", "x"),
            (8, "!" * 3000, "x")]
    rows += [(i, f"{shared.upper() if i % 2 else shared}  \nown text {i}", "x") for i in range(10, 17)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
