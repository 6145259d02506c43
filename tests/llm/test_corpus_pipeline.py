from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from stayrank.llm import jobs, jobs_sql
from stayrank.sources.scratch import materialize
from tests.helpers import column
from tests.llm.corpus import DOCUMENTS, generate_text, query_documents, table

# IDs 0 to 3 have at most one word, 4 has 10 words of unusual characters, 5 has 8 words, 6 is one long word,
# 7 is repetitive, 8 has duplicate lines and symbols, and 9 is very long. Row 100 is an exact duplicate and
# ID 101 is a duplicate key. One row with a null ID has text.
EXPECTED_EDGE_CASE_IDS = {
    "quality_classifier": [9, 100, 100, 101, 101, None],
    # IDs 0 to 9 share a source, which is blocked because most of them fail the quality rules.
    "quality_rules": [100, 100, 101, 101, None],
    "near_duplicates": [*range(10), 100, 101, None, None],
    "packing": [*range(10), 100, 100, 101, 101, None, None],
}


def test_each_stage_applies_its_operator_to_previous_output(spark, sample_dir):
    stage_dfs = [jobs.read(spark, sample_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], sample_dir)))
        assert (
            stage_dfs[-1].schema == stage_dfs[0].schema
            and stage_dfs[-1].exceptAll(stage_dfs[-2]).isEmpty()
        )
    raw_ids, high_quality_ids, valid_ids, deduplicated_ids = (
        set(column(df, "doc_id")) for df in stage_dfs
    )
    assert raw_ids > high_quality_ids > valid_ids > deduplicated_ids

    assert high_quality_ids == set(
        column(jobs.score_quality(spark, sample_dir).filter("predicted = 1"), "doc_id")
    )
    assert valid_ids == {
        row["doc_id"]
        for row in query_documents(stage_dfs[1], jobs_sql.CHECK_QUALITY_RULES)
        if row["kept"]
    }
    assert deduplicated_ids == {
        row["doc_id"]
        for row in query_documents(stage_dfs[2], jobs_sql.GROUP_NEAR_DUPLICATES)
        if row["kept"]
    }
    assert (
        set(column(corpus_pipeline.run(spark, sample_dir), "doc_id"))
        == deduplicated_ids
    )


@pytest.fixture(scope="module")
def odd_dir(spark, odd_docs, tmp_path_factory):
    """Write the edge-case rows plus generated documents, labelling synthetic prose as high quality."""
    data_dir = tmp_path_factory.mktemp("odd")
    extra_rows = [
        (200 + seed, generate_text(seed, 30 + seed)) for seed in range(20)
    ] + [(-n, "y" * 3**n) for n in range(4, 11)]
    docs = table(
        spark,
        [(id_, text, "en", "c.example", len(text)) for id_, text in extra_rows],
        DOCUMENTS,
    )
    docs = docs.union(odd_docs.select(docs.columns))
    docs.write.parquet(f"{data_dir}/documents.parquet")
    docs.select(
        "doc_id", (F.col("doc_id") >= 9).cast("int").alias("quality")
    ).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_retains_expected_edge_case_rows_and_extra_columns(
    spark, odd_dir, odd_docs, name, stage
):
    result = materialize(stage(spark, odd_docs, odd_dir))
    if name == "packing":
        result = result.filter(F.col("piece") == 0)
    else:
        assert (
            result.columns == odd_docs.columns and result.exceptAll(odd_docs).isEmpty()
        )
    assert Counter(column(result, "doc_id")) == Counter(EXPECTED_EDGE_CASE_IDS[name])


def test_rows_with_null_source_are_filtered_on_text_only(spark, odd_dir, odd_docs):
    valid_docs = corpus_pipeline.keep_within_rules(
        spark, odd_docs.withColumn("source", F.lit(None).cast("string")), odd_dir
    )
    assert Counter(column(valid_docs, "doc_id")) == Counter(
        [4, 8, 9, *EXPECTED_EDGE_CASE_IDS["quality_rules"]]
    )


def test_empty_input_produces_no_sequences(spark, no_docs, tmp_path):
    no_docs.write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, [], "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
