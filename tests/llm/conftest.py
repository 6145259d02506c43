import os

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import DOCUMENTS, EDGE_CASE_TEXTS, generate_text, table

# Names that collide with the operators' output or intermediate columns.
CLASHING_NAMES = (
    "row label score host host_rate kept n_words sketch fingerprint ids length item bin offset sequence_id "
    "component version notices licence context metadata count rank word phrase block n pieces start"
).split()


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.fail(
            "set TOKENIZER_DIR to the folder of the public vocabulary files",
            pytrace=False,
        )
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Return ``EDGE_CASE_TEXTS`` keyed by index, plus a duplicate row, a duplicate id, null ids and extra columns."""
    rows = [
        (doc_id, text, "en", "a.example", len(text or ""))
        for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    rows += [(100, generate_text("twice", 40), None, None, None)] * 2
    rows += [
        (101, generate_text(seed, 30), "de", "b.example", -1)
        for seed in ("first", "second")
    ]
    rows += [
        (None, generate_text("nameless", 40), "fr", "b.example", 0),
        (None, None, None, None, None),
    ]
    return table(spark, rows, DOCUMENTS).withColumns(
        {name: F.lit("extra") for name in CLASHING_NAMES}
    )


@pytest.fixture(scope="session")
def no_docs(spark):
    return table(spark, [], DOCUMENTS)
