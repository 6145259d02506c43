"""Synthetic texts and pure Python reference implementations for testing the corpus operators."""

import random
import re
import string

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
VOCABULARY = [
    "".join(random.Random(seed).choices(string.ascii_lowercase, k=2 + seed % 7))
    for seed in range(3_000)
]


def generate_text(seed, n_words):
    return " ".join(random.Random(seed).choices(VOCABULARY, k=n_words))


VERY_LONG_TEXT = "\n".join(generate_text(f"long {line}", 100) for line in range(600))

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c",
    "One",
    "ÄÖÜ İstanbul ΟΔΟΣ 世界 🙂 é no break wide space next\x85line unit\x1fseparator",
    "nul\x00inside nul\x00other 'tis it's <|endoftext|> 1234567890 ... ?!",
    "x" * 20_000,
    "tick tock " * 500,
    "same line\n\nsame line\n \n \nsame line\r\nother # * $ % & | < >",
    VERY_LONG_TEXT,
]


def table(spark, rows, schema):
    """Create a small DataFrame coalesced to three partitions, without using Python workers."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        3
    )


def documents(spark, texts, source="a.example"):
    """Create a documents DataFrame with sequential ids starting at 0."""
    return table(
        spark,
        [
            (doc_id, text, "en", source, len(text or ""))
            for doc_id, text in enumerate(texts)
        ],
        DOCUMENTS,
    )


def split_words(text):
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def shingles_of(text):
    words = split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def query_documents(docs, sql):
    """Run a DuckDB query with ``docs`` registered as ``documents`` and return the rows."""
    with duckdb.connect() as connection:
        connection.register("documents", docs.toArrow())
        return connection.sql(sql).to_arrow_table().to_pylist()


def uses_python(df):
    return bool(
        re.search(
            "Python|Arrow|Pandas", df._jdf.queryExecution().executedPlan().toString()
        )
    )
