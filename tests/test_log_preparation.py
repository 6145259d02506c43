from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from stayrank import scope
from stayrank.operators import extracts
from stayrank.operators.filters import filter_city
from stayrank.plans import logs, logs_sql
from stayrank.plans.settings import CITY, END, START
from stayrank.scope import RunScope
from stayrank.sources.catalog import LogTables, register_logs
from tests.helpers import assert_matches_sql, column


def test_prepared_logs_match_reference_sql(spark, awkward_dir):
    prepared = logs.prepare_logs(
        spark, CITY, str(START), str(END), register_logs(spark, awkward_dir)
    )
    assert_matches_sql(prepared.searches, awkward_dir, logs_sql.SEARCH_SESSIONS)
    assert_matches_sql(prepared.details, awkward_dir, logs_sql.DETAIL_VIEWS)
    assert_matches_sql(prepared.bookings, awkward_dir, logs_sql.TRACKED_BOOKINGS)


def test_dates_default_to_today_in_business_timezone(monkeypatch):
    class FrozenDatetime(datetime):
        @classmethod
        def now(cls, tz=None):
            return datetime(2024, 1, 1, 20, tzinfo=UTC).astimezone(tz)

    monkeypatch.setattr(scope, "datetime", FrozenDatetime)
    assert RunScope.parse(7) == RunScope("7", date(2024, 1, 2), date(2024, 1, 2))


@pytest.mark.parametrize(
    "start", ["20240228", "2024-2-28", "2024-02-30", "2024-02-28\n", "", "2025-01-01"]
)
def test_invalid_dates_are_rejected_before_reading_tables(spark, start):
    with pytest.raises(ValueError):
        logs.prepare_logs(
            spark, CITY, start, "2024-12-31", LogTables("missing", "missing", "missing")
        )


def test_schema_validation_reports_missing_fields_and_allows_extra_fields(
    spark, awkward_dir
):
    tables = register_logs(spark, awkward_dir)
    log = spark.table(tables.searches)
    input_data = F.col("inputData")

    extended_log = log.withColumns(
        {
            "extra": F.lit(1),
            "inputData": input_data.withField("filterInput.pool", F.lit("")),
        }
    )
    extended_log.createOrReplaceTempView(tables.searches)
    sessions = logs.prepare_logs(spark, CITY, START, END, tables).searches
    assert ["pool"] in column(sessions, "filters")

    log.drop("pid").withColumn(
        "inputData", input_data.dropFields("pax")
    ).createOrReplaceTempView(tables.searches)
    with pytest.raises(ValueError, match=r"inputData\.pax, pid"):
        logs.prepare_logs(spark, CITY, START, END, tables)


@pytest.mark.parametrize(
    ("city", "matches"), [("7", 1), ("007", 0), (" 7", 0), ("x", 0), ("9" * 20, 0)]
)
def test_integer_city_id_matches_only_canonical_string(spark, city, matches):
    assert filter_city(spark.range(10), "id", city).count() == matches


@pytest.mark.parametrize(
    "time",
    [
        "TIMESTAMP_NTZ '2024-03-09 21:00:00'",
        "TIMESTAMP '2024-03-09 21:00:00Z'",
        "'2024-03-09 21:00:00'",
        "1710018000",
    ],
)
def test_event_times_of_any_type_are_localized(spark, time):
    log = spark.sql(f"SELECT {time} AS eventTime")
    assert column(extracts.localize_event_time(log, "t"), "t") == [
        datetime(2024, 3, 10, 2, 30)
    ]
    assert column(extracts.localize_event_time(log, "t", zone="Europe/Paris"), "t") == [
        datetime(2024, 3, 9, 22)
    ]


def test_extract_sort_param_uses_first_sort_entry(spark):
    cases = [
        ([("s", (["price", "asc"],))], "price"),
        ([None, ("q", (["x"],)), ("s", (["rating"],))], "rating"),
        ([("s", ([],)), ("s", (["x"],))], None),
        ([("s", None)], None),
        ([("q", (["x"],))], None),
        (None, None),
    ]
    schema = "params array<struct<key:string,value:struct<value:array<string>>>>, expected string"
    result = extracts.extract_sort_param(spark.createDataFrame(cases, schema), "params")
    assert column(result, "sort") == column(result, "expected")


def test_filters_are_active_unless_null_or_empty_array(spark):
    rows = [(None,), (([], None, None),), (([None], 0, False),)]
    log = spark.createDataFrame(
        rows, "f struct<stars:array<int>,`max.price`:int,wifi:boolean>"
    )
    assert column(extracts.extract_active_filters(log, "f"), "filters") == [
        [],
        [],
        ["stars", "max.price", "wifi"],
    ]


def test_extract_algo_returns_suffix_after_last_underscore(spark):
    log = spark.createDataFrame(
        [("a_b_c",), ("abc",), ("a_",), (None,)], "config string"
    )
    assert column(extracts.extract_algo(log, "config"), "algo") == [
        "c",
        "abc",
        "",
        None,
    ]
