"""Check that a session store load shuffles its pages only once."""

from stayrank.sources.catalog import read_table
from stayrank.sources.tables import Load
from stayrank.stores.sessions import SessionStore
from tests.shuffles import shuffle_keys


def test_sessions_are_written_without_extra_shuffle(
    spark, awkward_dir, tmp_path, written
):
    SessionStore(spark, str(tmp_path)).merge(
        read_table(spark, awkward_dir, "search_log"), Load("feed")
    )
    assert shuffle_keys(*written) == [("trackingId",)]
