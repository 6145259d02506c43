"""Four-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the input table directory.
The filtering stages pass all columns through unchanged, including extra ones, and accept empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrank.llm import jobs
from stayrank.llm.host_rules import apply_host_rules
from stayrank.llm.near_duplicates import drop_near_duplicates
from stayrank.llm.quality import quality_score
from stayrank.llm.text_statistics import add_text_statistics
from stayrank.sources.scratch import scratch_folder, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``.

    Null text is scored as empty and long text is not truncated. The threshold is inclusive, and duplicate rows
    are either all kept or all dropped.
    """
    jobs.use_small_batches(spark)
    return docs.filter(
        quality_score(docs, jobs.train_quality_model(spark, sf_dir))
        >= jobs.SCORE_THRESHOLD
    )


def keep_within_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality rules, using ``source`` as the host.

    Null and empty texts are dropped as too short. Long text is not truncated, and rule limits are inclusive.
    Duplicate rows each count towards their host's statistics and share its result. Rows with no source are
    evaluated on their own text only.
    """
    jobs.use_small_batches(spark)
    evaluated_df = apply_host_rules(
        add_text_statistics(
            docs.select(F.struct("*").alias("row"), "source"), "row.text"
        )
    )
    return evaluated_df.filter("kept").select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, keeping the row with the smallest id in each group.

    Rows with no words or no id are always kept. Long text is not truncated. Among duplicate rows or rows with the
    same id, one is kept, with the text hash as the tie-breaker.
    """
    jobs.use_small_batches(spark)
    return drop_near_duplicates(docs)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a training sequence.

    Null or empty text yields only the end token. Long text is split into full sequences plus a remainder.
    Duplicate rows and tied chunks get distinct positions.
    """
    jobs.use_small_batches(spark)
    return jobs.build_packing_plan(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("quality_rules", keep_within_rules),
    ("near_duplicates", keep_one_of_each_group),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    docs = jobs.read(spark, sf_dir, "documents")
    scratch_dir = scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{scratch_dir}/{name}")
    return docs
