import pytest

from stayrank.llm import jobs
from stayrank.llm.__main__ import main
from tests.helpers import assert_rows


@pytest.mark.parametrize(
    ("job", "table", "key"),
    [
        ("fingerprint_documents", "documents", "doc_id"),
        ("format_conversations", "conversations", "conv_id"),
    ],
)
def test_job_writes_one_row_per_key(spark, data_root, tmp_path, job, table, key):
    data_dir = str(data_root / "sf0.001")
    output_dir = str(tmp_path / "result")
    main([job, "--data", data_dir, "--out", output_dir])
    assert_rows(
        spark.read.parquet(output_dir).select(key),
        jobs.read(spark, data_dir, table).select(key).distinct().collect(),
    )
