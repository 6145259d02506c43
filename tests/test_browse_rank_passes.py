"""Each browse rank iteration shuffles only the state it produces. All views are synthetic."""

from datetime import datetime, timedelta

from stayrank.models.browse_rank import hotel_browse_rank
from stayrank.plans import learning_sql
from stayrank.plans.inputs import JobInputs
from tests import awkward_tables
from tests.helpers import assert_matches_sql
from tests.shuffles import shuffle_keys
from tests.test_graph_models import view


def test_edges_and_previous_states_are_not_reshuffled(spark, tmp_path, written):
    start = datetime(2024, 3, 1)
    views = [
        view("v", hotel, start + timedelta(minutes=step), hotel)
        for step, hotel in enumerate([1, 2, 3, 1, 2])
    ]
    data_dir = awkward_tables.write(tmp_path, {"detail_log": views})
    assert_matches_sql(
        hotel_browse_rank(JobInputs(spark, data_dir).views()),
        data_dir,
        learning_sql.HOTEL_BROWSE_RANK,
    )
    _, *later_iterations = (
        shuffle_keys(plan) for plan in written if "FlatMapCoGroups" in plan
    )
    assert later_iterations and all(
        keys == [("block", "vhid")] for keys in later_iterations
    )
