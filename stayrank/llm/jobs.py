"""Jobs that run the corpus operators on a directory of tables with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrank.llm import (
    byte_pairs,
    chat,
    collocations,
    differencing,
    extraction,
    fingerprints,
    host_rules,
    licences,
    near_duplicates,
    packing,
    pieces,
    quality,
    text_statistics,
    toxicity,
    whitening,
)
from stayrank.sources.catalog import table_path

SCORE_THRESHOLD = 0.3
SEQUENCE_TOKENS, END_OF_DOCUMENT = 4096, 1
PACKING_TOKENIZER = "word_bpe_49k.json"
BYTE_PAIR_RANKS = "byte_bpe_50k.tiktoken"
WINDOW_TOKENS = 2048
WINDOW_TOKENIZER = "byte_bpe_50k.json"
WHITENED_COMPONENTS = 32

# Arrow batches are copied several times off-heap when sent to Python. Spark's default size assumes small rows.
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 8 << 20

# (number of folds, fold held out from training) for each classifier.
QUALITY_HOLD_OUT = (5, 0)
TOXICITY_HOLD_OUT = (4, 2)


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(table_path(data_dir, table))


def use_small_batches(spark: SparkSession) -> None:
    """Reduce the session-wide Arrow batch size to suit large rows, unless it is already configured."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def is_held_out(n_folds: int, fold: int) -> Column:
    """Return whether a row's ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def train_quality_model(
    spark: SparkSession, data_dir: str
) -> quality.FactorisationMachine:
    """Fit the quality classifier on the training folds, with ``n_chars`` as its only metadata feature."""
    labels = read(spark, data_dir, "labels").filter(~is_held_out(*QUALITY_HOLD_OUT))
    return quality.fit_quality_model(
        read(spark, data_dir, "documents"), labels, metadata=["n_chars"]
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality and flag whether its label was held out from training."""
    use_small_batches(spark)
    docs = read(spark, data_dir, "documents")
    return _build_predictions(
        docs,
        quality.quality_score(docs, train_quality_model(spark, data_dir)),
        QUALITY_HOLD_OUT,
    )


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag whether its label was held out from training."""
    use_small_batches(spark)
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels")
    model = toxicity.fit_toxicity_model(
        docs, labels.filter(~is_held_out(*TOXICITY_HOLD_OUT))
    )
    return _build_predictions(
        docs, toxicity.toxicity_score(docs, model), TOXICITY_HOLD_OUT
    )


def scan_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licence and the paragraphs that declare it."""
    docs = read(spark, data_dir, "documents")
    scanned = licences.scan_licences(docs, licences.fit_licence_model(docs))
    return scanned.select("doc_id", "licence", "families", "notices")


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    use_small_batches(spark)
    pages = extraction.extract_main_text(
        read(spark, data_dir, "pages"), keep_html=False
    )
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def check_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, failed rules and verdict, using ``source`` as the host."""
    use_small_batches(spark)
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "source")
    checked_docs = host_rules.apply_host_rules(
        text_statistics.add_text_statistics(docs).drop("text")
    )
    detail_cols = ["failed_rules", "host_rate", "host_verdict"]
    return checked_docs.select(
        "doc_id", *text_statistics.STATISTICS, "base_failed", "kept", *detail_cols
    )


def fingerprint_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's fingerprint and estimated distinct shingle count."""
    docs = fingerprints.fingerprint_documents(read(spark, data_dir, "documents"))
    return docs.select("doc_id", "fingerprint", "estimated_shingles")


def format_conversations(
    spark: SparkSession, data_dir: str, segment_turns: int | None = None
) -> DataFrame:
    """Build one training text and loss mask per conversation, or per range of ``segment_turns`` turn numbers."""
    parts = F.array(chat.content_part("text", text="text"))
    return chat.format_conversations(
        read(spark, data_dir, "conversations"), parts, segment_turns=segment_turns
    )


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group and flag the one to keep."""
    use_small_batches(spark)
    return near_duplicates.find_near_duplicates(read(spark, data_dir, "documents"))


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Assign each document piece a position in a training sequence."""
    use_small_batches(spark)
    return build_packing_plan(read(spark, data_dir, "documents"), tokenizer_dir)


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise, split and pack documents. Each piece's token ids are replaced by a checksum to avoid shuffling them."""
    tokenizer_file = _resolve_tokenizer_path(tokenizer_dir, PACKING_TOKENIZER)
    doc_pieces = pieces.split_into_pieces(
        docs, tokenizer_file, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return packing.pack_pieces(
        doc_pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def build_windows(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into padded training sequences of near-equal length, recording each piece's position."""
    use_small_batches(spark)
    docs = read(spark, data_dir, "documents")
    tokenizer_file = _resolve_tokenizer_path(tokenizer_dir, WINDOW_TOKENIZER)
    return differencing.pack_windows(
        docs, tokenizer_file, WINDOW_TOKENS, END_OF_DOCUMENT
    )


def balance_windows(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Explode the ``build_windows`` sequences into one row per piece, replacing token ids with a checksum."""
    packed_pieces = differencing.explode_pieces(
        build_windows(spark, data_dir, tokenizer_dir)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed_pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top phrases per language with their count ``a``, left and right counts ``l`` and ``r``, and score."""
    use_small_batches(spark)
    top_phrases = collocations.mine_collocations(read(spark, data_dir, "documents"))
    renamed = top_phrases.withColumnsRenamed(
        {"count": "a", "left_count": "l", "right_count": "r"}
    )
    return renamed.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def whiten_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the embeddings onto their leading principal components and scale to unit variance."""
    embeddings = read(spark, data_dir, "embeddings")
    model = whitening.fit_whitening(embeddings, n_components=WHITENED_COMPONENTS)
    return whitening.whiten(embeddings, model).select("vec_id", "whitened")


def encode_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and SHA-256 digests of its token ids and decoded text."""
    use_small_batches(spark)
    merge_table = byte_pairs.MergeTable.read(
        _resolve_tokenizer_path(tokenizer_dir, BYTE_PAIR_RANKS)
    )
    return byte_pairs.round_trip(
        read(spark, data_dir, "documents"), merge_table
    ).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _build_predictions(
    docs: DataFrame, score: Column, hold_out: tuple[int, int]
) -> DataFrame:
    scored = docs.select(
        "doc_id", is_held_out(*hold_out).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= SCORE_THRESHOLD).cast("int")
    )


def _resolve_tokenizer_path(tokenizer_dir: str | None, filename: str) -> str:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"name the folder of {filename} as tokenizer_dir or in TOKENIZER_DIR"
        )
    return os.path.join(directory, filename)
