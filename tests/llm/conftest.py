import os

import pytest

SCHEMA = "doc_id long, text string, lang string, spans string, digest int, row int, n_chars long"
LONG = "Rivers carry fine sand to the sea and leave it there in wide flat banks. " * 40


@pytest.fixture(scope="session")
def odd_texts():
    """Made-up texts: null, empty, white space, repeats, a very long one, other scripts and control characters."""
    return [
        None, "", " \t\n", "a", "one two", "One  TWO\n", "été 日本語 \U0001f600 it's we'll 'tis 123,456",
        LONG, LONG, LONG + " end", "x" * 5000, "\x00\x0b<|endoftext|> a b　c", "'s 'x ''re  \n\n  !? ..", "<s> ▁ </s>",
    ]


@pytest.fixture(scope="session")
def docs(spark, odd_texts):
    """The texts under rising ids, then a repeated row and a null id; other columns clash with names used inside."""
    rows = [(i, text, None, "s", i, 1, 0) for i, text in enumerate(odd_texts)]
    rows += [rows[4], (None, "no id here", None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def vocabulary():
    return lambda name: os.path.join(os.environ["TOKENIZER_DIR"], name)
