"""Tests on small synthetic logs with hand-computed results and events at and just past each boundary."""

from datetime import date, datetime, timedelta
from math import log2

import pytest

from stayrank.plans import logs, quality, recency, responses, traffic
from stayrank.sources.catalog import LogTables, read_table, register_logs
from stayrank.sources.tables import VersionedTable
from tests import awkward_tables
from tests.helpers import assert_rows

NOON = datetime(2024, 3, 5, 12)
LOCAL_NOON = datetime(2024, 3, 5, 17, 30)
NOW = timedelta(0)
TICK = timedelta(microseconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
STAY = {"checkIn": "20240401", "checkOut": "20240402"}


def page(offset, hotels, visitor="v", pid=0, algo="a", city="1"):
    return {
        "day": NOON.date(),
        "eventTime": NOON + offset,
        "currentTime": offset // timedelta(milliseconds=1),
        "vcid_key": city,
        "inputData": {"trackingId": visitor, **STAY},
        "outputData": {
            "configId": f"rank_{algo}",
            "rankList": {"ranks": [hotel and str(hotel) for hotel in hotels]},
        },
        "pid": pid,
    }


def view(offset, hotel, visitor="v"):
    payload = {"trackingID": visitor, "cityId": 1, "hotelId": hotel, **STAY}
    return {"day": NOON.date(), "eventTime": NOON + offset, "detailsDataLog": payload}


def booking(offset, hotel, visitor="v", status="manual"):
    ids = {
        "booking_id": hotel,
        "voyagercityid": 1,
        "voyagerhotelid": hotel,
        "tid": visitor,
    }
    date_fields = {
        "month": 202403,
        "day": NOON.date(),
        "bookingdate": LOCAL_NOON + offset,
    }
    return (
        ids
        | date_fields
        | {"status": status, "checkin": STAY["checkIn"], "checkout": STAY["checkOut"]}
    )


@pytest.fixture
def run(spark, tmp_path):
    def run_job(job, pages=(), views=(), bookings=(), curves=(), **options):
        tables = {
            "search_log": pages,
            "detail_log": views,
            "bookings": bookings,
            "decay_curves": curves,
        }
        return job(spark, awkward_tables.write(tmp_path, tables), **options)

    return run_job


def test_attribution_windows_span_session_start_to_30_minutes_or_24_hours_after_end(
    run,
):
    end = 10 * MINUTE
    pages = [
        page(NOW, [1, None, 2, 1]),
        page(end, [3, 4, 5, 6, 7], pid=1),
        page(NOW, [1], visitor=""),
    ]
    views = [
        view(-TICK, 1),
        view(NOW, 2),
        view(NOW, 2),
        view(end + 30 * MINUTE, 3),
        view(end + 30 * MINUTE + TICK, 4),
    ]
    views += [view(MINUTE, 5), view(MINUTE, 6), view(MINUTE, 7, visitor="V")]
    bookings = [
        booking(-TICK, 1),
        booking(end + 24 * HOUR, 5, status="cancelled"),
        booking(end + 24 * HOUR + TICK, 6),
    ]
    labelled = run(responses.impression_outcomes, pages, views, bookings)
    outcomes = [
        ("1", 1, 0),
        ("2", 3, 1),
        ("3", 5, 1),
        ("4", 6, 0),
        ("5", 7, 2),
        ("6", 8, 1),
        ("7", 9, 0),
    ]
    assert_rows(
        labelled, [("v", "1", "a", None, LOCAL_NOON, *outcome) for outcome in outcomes]
    )


def test_view_is_attributed_to_latest_page_within_30_minutes_then_best_position(run):
    pages = [
        page(NOW, [1, 2, 3]),
        page(MINUTE, [9, 3], algo="a"),
        page(MINUTE, [3], pid=4, algo="z"),
    ]
    views = [
        view(30 * MINUTE, 1),
        view(30 * MINUTE + TICK, 2),
        view(MINUTE, 3),
        view(MINUTE, 3),
        view(NOW, 9),
    ]
    expected = [
        ("v", "1", LOCAL_NOON + 30 * MINUTE, LOCAL_NOON, 0, 1, "a"),
        ("v", "2", LOCAL_NOON + 30 * MINUTE + TICK, None, None, None, None),
        *[("v", "3", LOCAL_NOON + MINUTE, LOCAL_NOON + MINUTE, 4, 1, "z")] * 2,
        ("v", "9", LOCAL_NOON, None, None, None, None),
    ]
    assert_rows(run(responses.attribute_detail_views, pages, views), expected)


def test_booking_is_attributed_to_touchpoints_in_168_hour_lookback(run):
    week = 168 * HOUR
    pages = [
        page(-week - TICK, [1, 2], algo="early"),
        page(-week, [1], algo="first"),
        *[page(-HOUR, [1, 1])] * 2,
    ]
    pages += [
        page(NOW, [1], algo="y"),
        page(NOW, [1], algo="x"),
        page(TICK, [1, 2], algo="late"),
    ]
    attributed = run(
        responses.attribute_bookings, pages, bookings=[booking(NOW, 1), booking(NOW, 2)]
    )
    assert_rows(attributed, [(1, 3, LOCAL_NOON - week, LOCAL_NOON, "first", "x")])


def test_funnel_counts_only_steps_completed_in_order(run):
    pages = [page(NOW, [1], visitor) for visitor in "aabcdef"] + [page(NOW, [], "g")]
    views = [
        view(-TICK, 1, "b"),
        view(MINUTE, 1, "c"),
        *(view(NOW, 1, visitor) for visitor in "ddeg"),
    ]
    bookings = [
        booking(MINUTE - TICK, 1, "c"),
        booking(NOW, 2, "d", "cancelled"),
        booking(NOW, 3, "e"),
    ]
    funnel = run(
        responses.search_funnel, pages, views, [*bookings, booking(NOW, 4, "f")]
    )
    assert_rows(funnel, [("1", 6, 3, 2, 1, 1 / 3)])


def test_ndcg_uses_booking_gain_of_three_and_cutoff_of_ten(run):
    pages = [
        page(NOW, [1, 2, 3], "near"),
        page(NOW, range(1, 12), "deep"),
        page(NOW, [1], "idle"),
    ]
    interactions = [view(NOW, 1, "near"), view(NOW, 11, "deep")], [
        booking(NOW, 3, "near")
    ]
    near_ndcg = (1 + 3 / 2) / (3 + 1 / log2(3))
    assert_rows(
        run(responses.ranking_quality_by_algo, pages, *interactions),
        [("a", None, 2, near_ndcg / 2, 6 / 11)],
    )


def test_ten_requests_in_under_60_seconds_flag_client_as_automated(run):
    def make_pages(visitor, offsets_ms):
        return [
            page(timedelta(milliseconds=offset), [1], visitor, city=str(offset % 2))
            for offset in offsets_ms
        ]

    pages = make_pages("fast", [*range(9), 59_999, 60_000]) + make_pages(
        "slow", [*range(9), 60_000]
    )
    assert_rows(
        run(traffic.automated_clients, pages + make_pages("repeated", [5] * 20)),
        [("fast", 10, 59_999, 11, 2)],
    )


def test_quarantine_stores_full_rows_with_first_rejection_reason(spark, run, tmp_path):
    pages = [
        page(NOW, [], None) | {"day": None},
        page(NOW, [], None, city=None),
        page(NOW, [], None),
        page(NOW, []),
    ]
    views = [view(NOW, 1) | {"detailsDataLog": None}, view(NOW, 1, None)]
    bookings = [booking(NOW, 1, None) | {"month": 202402}, booking(NOW, 2, None)]
    reasons = {
        "search_log": ["no_day", "no_city", "untracked", "no_results"],
        "detail_log": ["no_city", "untracked"],
        "bookings": ["wrong_month", "untracked"],
    }
    inputs = (
        [*pages, page(NOW, [1], "")],
        [*views, view(NOW, None)],
        [*bookings, booking(NOW, 3)],
    )
    report = run(
        quality.quarantine_unusable_rows, *inputs, quarantine_dir=f"{tmp_path}/rejected"
    )
    assert_rows(
        report,
        [
            (name, c, 1, 1 / (len(codes) + 1))
            for name, codes in reasons.items()
            for c in [*codes, "ok"]
        ],
    )
    for name, codes in reasons.items():
        *rejected, _ = read_table(spark, str(tmp_path), name).collect()
        quarantined = VersionedTable(spark, f"{tmp_path}/rejected/{name}").read()
        assert_rows(
            quarantined,
            [(*row, code) for row, code in zip(rejected, codes, strict=True)],
        )


def test_scores_more_than_1000_curves(run):
    curves = [
        (f"half after {days}", "exponential", [(days, 0.5)], None, None)
        for days in range(1, 1_002)
    ]
    stay = booking(NOW, 7) | {"room_nights": 3}
    scores = run(
        recency.hotel_scores_by_curve,
        bookings=[stay],
        curves=curves,
        as_of="2024-03-15",
    )
    assert_rows(
        scores,
        [
            (f"half after {days}", "1", "7", 3 * 0.5 ** (10 / days))
            for days in range(1, 1_002)
        ],
    )


def test_backtest_counts_holdout_nights_once_across_curve_batches(run, monkeypatch):
    monkeypatch.setattr("stayrank.operators.curve_trials.CURVES_PER_PASS", 1)
    curves = [(name, "exponential", [(30, 0.5)], None, None) for name in "ab"]
    stays = [
        booking(dt, hotel) | {"room_nights": hotel}
        for dt, hotel in [(-2_400 * HOUR, 2), (NOW, 2), (NOW, 3)]
    ]
    assert_rows(
        run(recency.backtest_decay_curves, bookings=stays, curves=curves),
        [(c, 1, 2, 5, 0.4) for c in "ab"],
    )


def test_ranking_config_field_path_is_configurable(spark, run):
    tables = run(register_logs, [page(NOW, [1], algo="moved")])
    log = spark.table(tables.searches)
    output_data = log.outputData.withField(
        "rankList.experiment", log.outputData.configId
    ).dropFields("configId")
    log.withColumn("outputData", output_data).createOrReplaceTempView("moved_searches")
    args = (
        "1",
        date(2024, 3, 5),
        date(2024, 3, 5),
        LogTables("moved_searches", tables.details, tables.bookings),
    )
    assert (
        logs.prepare_logs(spark, *args, "outputData.rankList.experiment")
        .searches.first()
        .algo
        == "moved"
    )
    with pytest.raises(ValueError, match="outputData.configId"):
        logs.prepare_logs(spark, *args)
