"""Mine collocations: phrases whose parts co-occur much more often than they occur separately."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrank.functions.common import union_by_name
from stayrank.llm.phrases import count_phrases
from stayrank.operators.ranking import top_per_group
from stayrank.operators.skew import join_summary
from stayrank.sources.scratch import materialize, replace_materialized

SCORE_SCALE = 1_000_000

# Enough precision for any word count, but small enough that the products in a score stay exact.
_COUNT_TYPE = "decimal(15, 0)"

# Hash buckets per stage of the top-k selection, so each task sorts only a small fraction of a language's phrases.
SELECTION_STEPS = (4_096, 64, 1)


def mine_collocations(
    docs: DataFrame,
    top: int = 2_000,
    max_words: int = 3,
    min_count: int = 10,
    subsumption_percent: int = 50,
) -> DataFrame:
    """Return the ``top`` rows of ``score_phrases`` per language, with a one-based ``rank``.

    Ties in ``score`` are broken by descending ``count``, then by ``phrase`` in UTF-8 byte order.
    """
    top_phrases = score_phrases(docs, max_words, min_count, subsumption_percent)
    for n_buckets in SELECTION_STEPS:
        bucketed = top_phrases.withColumn(
            "group", F.pmod(F.xxhash64("phrase"), F.lit(n_buckets))
        )
        top_phrases = top_per_group(
            bucketed,
            ["lang", "group"],
            [F.desc("score"), F.desc("count"), "phrase"],
            top,
        )
    return top_phrases.withColumn("rank", F.col("place").cast("long")).drop(
        "group", "place"
    )


def score_phrases(
    docs: DataFrame,
    max_words: int = 3,
    min_count: int = 10,
    subsumption_percent: int = 50,
) -> DataFrame:
    """Score every ``phrase`` of 2 to ``max_words`` words whose ``count`` in a ``lang`` is at least ``min_count``.

    Each ``text`` is read in full with ASCII letters lowercased. Phrases never cross closing punctuation or line breaks.
    Each two-way split of a phrase gives a ``left_count`` and a ``right_count``, and its ``score`` is
    ``floor(1e6 * count**2 / (left_count * right_count))``. The lowest-scoring split is used, with ties going to the first.
    A phrase is dropped if a longer frequent phrase contains it and has at least ``subsumption_percent`` of its count.
    ``n`` is the language's total word count.

    A null ``lang`` becomes "und". Null and empty texts contribute nothing, a very long text gets its own block, and
    duplicate rows are each counted. Other columns are ignored, and empty input gives empty output.
    """
    if max_words < 2 or min_count < 1:
        raise ValueError("phrases need at least two words and one occurrence")
    (unigrams, *levels), lang_totals = count_phrases(docs, max_words, min_count)
    counts = F.array("count")
    ngrams = unigrams.select(
        "rank",
        "lang",
        F.col("word").alias("phrase"),
        counts.alias("heads"),
        counts.alias("tails"),
    )
    candidates = []
    for pairs, next_level in zip(levels, [*levels[1:], None], strict=True):
        ngrams = _add_phrase_text_and_counts(pairs, ngrams)
        candidates.append(
            ngrams
            if next_level is None
            else _drop_subsumed_phrases(ngrams, next_level, subsumption_percent)
        )
    min_split = F.array_min(
        F.transform(F.sequence(F.lit(1), F.size("heads") - 1), _score_split)
    )
    scored = union_by_name(candidates).select(
        "lang", "phrase", "count", min_split.alias("cut")
    )
    scored = scored.select(
        "lang", "phrase", "count", "cut.left_count", "cut.right_count", "cut.score"
    )
    return join_summary(materialize(scored), lang_totals, ["lang"])


def _add_phrase_text_and_counts(pairs: DataFrame, prev_level: DataFrame) -> DataFrame:
    """Add each phrase's text, its prefix counts as ``heads`` and its suffix counts as ``tails``."""
    prefixes = prev_level.select(F.col("rank").alias("left"), "lang", "phrase", "heads")
    suffixes = prev_level.select(
        F.col("rank").alias("right"),
        F.substring_index("phrase", " ", -1).alias("last"),
        "tails",
    )
    with_prefix = materialize(join_summary(pairs, prefixes, ["left"]))
    phrases = join_summary(with_prefix, suffixes, ["right"]).withColumns(
        {
            "phrase": F.concat_ws(" ", "phrase", "last"),
            "heads": F.array_append("heads", F.col("count")),
            "tails": F.array_prepend("tails", F.col("count")),
        }
    )
    return replace_materialized(with_prefix, phrases.drop("left", "right", "last"))


def _drop_subsumed_phrases(
    phrases: DataFrame, next_level: DataFrame, percent: int
) -> DataFrame:
    """Drop phrases contained in a longer phrase that has at least ``percent`` of their count.

    The most frequent containing phrase is only one word longer, so checking the next n-gram level is sufficient.
    """
    subphrases = next_level.select(
        F.explode(F.array("left", "right")).alias("rank"), "count"
    )
    superphrase_counts = subphrases.groupBy("rank").agg(F.max("count").alias("within"))
    is_subsumed = F.coalesce(
        100 * F.col("within") >= percent * F.col("count"), F.lit(False)
    )
    return phrases.join(superphrase_counts, "rank", "left").filter(~is_subsumed)


def _score_split(n_words: Column) -> Column:
    left = F.col("heads")[n_words - 1]
    right = F.col("tails")[n_words]
    count = F.col("count").cast(_COUNT_TYPE)
    score = F.call_function(
        "div",
        count * count * SCORE_SCALE,
        left.cast(_COUNT_TYPE) * right.cast(_COUNT_TYPE),
    )
    return F.struct(
        score.alias("score"),
        n_words,
        left.alias("left_count"),
        right.alias("right_count"),
    )
