"""Blend evaluation needs no session shuffle after the hotel signal lookup. All data is synthetic."""

from datetime import date

from stayrank.models.blend import tune_blend
from tests.helpers import assert_rows, settings
from tests.shuffles import NO_BROADCASTS, make_impressions, shuffle_keys
from tests.test_blend import SIGNALS


def test_blend_evaluation_does_not_shuffle_by_session_or_hotel(spark, written):
    sessions = [{"known": 0, "recent": 1}, {"known": 0}] * 20
    signals = spark.createDataFrame(
        [("c", "known", 1.0, 0.0, 1.0), ("c", "recent", 0.0, 1.0, 0.0)], SIGNALS
    )
    with settings(spark, NO_BROADCASTS):
        result = tune_blend(
            make_impressions(spark, sessions), signals, date(2024, 3, 22), 1
        )
        assert_rows(
            result.select("recency_weight", "n_train_sessions", "train_mrr"),
            [(1.0, 20, 1.0)],
        )
    assert not [
        keys for keys in shuffle_keys(*written) if {"sessionId", "vhid"} & set(keys)
    ]
