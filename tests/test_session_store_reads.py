"""Check that session store reads shuffle only the contexts that may have been revised."""

from pyspark.sql import functions as F

from stayrank.operators.locality import apply_bloom_filter
from stayrank.plans import sessions_sql
from stayrank.sources.catalog import read_table
from stayrank.sources.tables import Load
from stayrank.stores.sessions import SessionStore
from tests.helpers import assert_matches_sql, column, physical_plan, settings
from tests.shuffles import NO_BROADCASTS


def test_unrevised_sessions_bypass_join(spark, awkward_dir, tmp_path):
    log = read_table(spark, awkward_dir, "search_log")
    store = SessionStore(spark, str(tmp_path))
    with settings(spark, NO_BROADCASTS):
        for batch_id in range(2):
            store.merge(
                log.filter(F.pmod(F.hash("eventTime"), 2) == batch_id),
                Load("feed", batch_id),
            )
        sessions = store.read()
        assert "Union" in physical_plan(sessions).split("SortMergeJoin")[0]
        assert_matches_sql(
            sessions, awkward_dir, sessions_sql.SEARCH_SESSIONS_ALL_CITIES
        )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    matched_ids = set(
        column(
            apply_bloom_filter(
                spark.range(20_000), spark.range(0, 20_000, 100), ["id"]
            ),
            "id",
        )
    )
    assert matched_ids >= set(range(0, 20_000, 100)) and len(matched_ids) < 220
