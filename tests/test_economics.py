import pytest

from stayrank.functions.revenue import RevenueRules
from stayrank.operators.economics import booking_economics
from stayrank.sources.schemas import BOOKINGS

LISTED_HOTEL = 1_234_567_890_123_456_789
OTHER_HOTEL = 1_234_567_890_123_466_789

BOOKING = {
    "status": "to deliver",
    "room_nights": 3,
    "hotel_country": "India",
    "is_akb": 0,
    "vendor": "other",
    "paymode": 2,
    "voyagerhotelid": OTHER_HOTEL,
    "grand_total": 1000.0,
    "netamt": 800.0,
    "bookingcharges": 50.0,
    "vendor_amount": 900.0,
    "totaltaxcharges": 120.0,
    "totaltaxcharges_pah": 30.0,
}


def assert_booking_measures(spark, measures, cases, **options):
    """Check the measures for each case, given as (overrides to the default booking, expected values)."""
    bookings = spark.createDataFrame(
        [BOOKING | overrides for overrides, _ in cases], BOOKINGS
    )
    rows = (
        booking_economics(bookings, [str(LISTED_HOTEL)[:15]], **options)
        .select(*measures)
        .collect()
    )
    for row, (overrides, expected) in zip(rows, cases, strict=True):
        assert tuple(row) == pytest.approx(expected, abs=1e-6), overrides


def test_vendor_terms(spark):
    cases = [
        ({"vendor": "bkg"}, (63.6, 800, 858.5, 35.169492)),
        ({"vendor": "ihg"}, (88, 800, 817, 70.338983)),
        ({"vendor": "exp"}, (82.627119, 800, 825.3, 63.305085)),
        (
            {"vendor": "tbo", "voyagerhotelid": LISTED_HOTEL},
            (127.118644, 800, 817, 70.338983),
        ),
        ({"vendor": "trust"}, (127.118644, 800, 817, 70.338983)),
        (
            {"vendor": "trust", "voyagerhotelid": None},
            (127.118644, 800, 817, 70.338983),
        ),
        (
            {"vendor": "trust", "voyagerhotelid": LISTED_HOTEL},
            (127.118644, 800, 775.5, 105.508475),
        ),
        ({"vendor": "DIRECT", "paymode": 1}, (101.694915, 830, 830, 59.322034)),
        ({"vendor": "direct"}, (127.118644, 800, 800, 84.745763)),
        (
            {"vendor": "direct", "paymode": 5, "totaltaxcharges_pah": None},
            (127.118644, 800, 800, 84.745763),
        ),
        ({"vendor": "BKG", "paymode": 5}, (127.118644, 830, 830, 59.322034)),
        ({"vendor": None, "paymode": 5}, (127.118644, 830, 830, 59.322034)),
    ]
    assert_booking_measures(
        spark, ["supply_margin", "final_amt", "final_net_amt", "margin"], cases
    )


def test_room_nights_by_status(spark):
    nights = {
        (3, 0): ["to deliver", "manual", "hotel reserved"],
        (0, 3): ["cancelled", "partial refund"],
        (3, 3): ["cancel reserved"],
        (0, 0): ["refunded", "Manual", "to deliver ", None],
    }
    cases = [
        ({"status": status}, expected)
        for expected, statuses in nights.items()
        for status in statuses
    ]
    assert_booking_measures(spark, ["confirmed_nights", "cancelled_nights"], cases)


def test_gmv_and_margin_by_market(spark):
    cases = [
        ({"grand_total": 1200.0}, (950, 84.745763)),
        (
            {"grand_total": 1200.0, "hotel_country": "France", "is_akb": 1},
            (1150, 296.610169),
        ),
        ({"is_akb": 1}, (950, 0)),
        ({"hotel_country": None}, (0, 0)),
        ({"status": "cancelled"}, (0, 0)),
        ({"room_nights": 0}, (0, 0)),
    ]
    assert_booking_measures(spark, ["gmv", "margin"], cases)


def test_null_amount_propagates_only_to_dependent_measures(spark):
    cases = [
        ({"vendor": "bkg", "netamt": None}, (63.6, None, 858.5)),
        (
            {"vendor": "bkg", "grand_total": None, "totaltaxcharges": None},
            (None, 800, None),
        ),
    ]
    assert_booking_measures(
        spark, ["supply_margin", "final_amt", "final_net_amt"], cases
    )


def test_revenue_rules_are_configurable(spark):
    rules = RevenueRules(
        commission_percent={"new": 10},
        net_rate={},
        tax_divisor=1.0,
        home_country="France",
    )
    cases = [
        ({"vendor": "new"}, (100, 100)),
        ({"vendor": "bkg", "hotel_country": "FRANCE"}, (150, 100)),
    ]
    assert_booking_measures(spark, ["supply_margin", "margin"], cases, rules=rules)


@pytest.mark.parametrize("terms", [{"tax_divisor": 0}, {"net_rate": {"bkg": -1}}])
def test_invalid_revenue_rules_are_rejected(terms):
    with pytest.raises(ValueError):
        RevenueRules(**terms)
