"""Check that results can be recomputed after executor loss."""

import pytest

from stayrank.plans.registry import all_jobs
from tests.helpers import assert_matches_sql, get_reference_sql


def simulate_executor_loss(spark):
    """Invalidate all shuffle output and cached blocks, as the scheduler does when executors are lost."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in list(spark._jsc.getPersistentRDDs().values()):
        spark_env.blockManager().removeRdd(rdd.id())


@pytest.mark.usefixtures("hot_keys")
@pytest.mark.parametrize("name", ["assign_session_id", "impression_outcomes"])
def test_results_match_reference_sql_after_executor_loss(spark, awkward_dir, name):
    job = all_jobs()[name]
    result = job(spark, awkward_dir)
    result.collect()
    simulate_executor_loss(spark)
    assert_matches_sql(result, awkward_dir, get_reference_sql(job))
