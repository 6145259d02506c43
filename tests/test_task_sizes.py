"""The labelling task count scales with log volume so that each partition fits in memory."""

from stayrank.operators import outcomes
from stayrank.operators.skew import HOT_KEY_ROWS_SETTING
from stayrank.plans.inputs import JobInputs
from tests import awkward_tables
from tests.helpers import physical_plan, settings
from tests.test_hand_worked import NOW, page


def test_labelling_task_count_scales_with_page_count(spark, tmp_path, monkeypatch):
    pages = [page(NOW, [1, 2]) for _ in range(200)]
    for index, row in enumerate(pages):
        row["inputData"]["trackingId"] = f"visitor{index}"
    monkeypatch.setattr(outcomes, "EVENTS_PER_TASK", 10)
    with settings(spark, {HOT_KEY_ROWS_SETTING: "100"}):
        labelled_df = JobInputs(
            spark, awkward_tables.write(tmp_path, {"search_log": pages})
        ).outcomes()
    assert physical_plan(labelled_df).count(", 20), REPARTITION_BY_NUM") == 3
    assert labelled_df.count() == 400
