"""Predict view-to-booking conversions and booking cancellations."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayrank.functions.clock import start_of_day, parse_stay_date
from stayrank.functions.common import is_non_empty
from stayrank.functions.revenue import (
    DEFAULT_RULES,
    RevenueRules,
    is_cancelled,
    is_home,
    is_paid_at_hotel,
)
from stayrank.models.logistic import Features, Predictor
from stayrank.operators.skew import join_summary
from stayrank.sources.scratch import materialize

# A view counts as converted if a booking follows within this window.
CONVERSION_WINDOW = timedelta(days=1)


def predict_cancellations(
    bookings: DataFrame, cutoff: date, rules: RevenueRules = DEFAULT_RULES
) -> DataFrame:
    """Train on bookings made before ``cutoff`` and predict the cancellation probability of the rest."""
    labelled = bookings.dropna(subset=["status", "bookingdate"]).withColumn(
        "cancelled", is_cancelled().cast("int")
    )
    features = Features(
        numeric={
            **_build_trip_features("bookingdate", "checkin", "checkout"),
            "paid_at_hotel": is_paid_at_hotel(rules),
            "signed_in": is_non_empty("uid"),
            "at_home": is_home(rules),
            "log_rooms": F.log1p("rooms"),
            "log_price": F.log1p("grand_total"),
        },
        categorical=["vendor", "flavour"],
    )
    is_train = F.col("bookingdate") < start_of_day(cutoff)
    predictor = Predictor.fit(labelled.filter(is_train), features, "cancelled")
    return predictor.predict(labelled.filter(~is_train)).select(
        "booking_id", "cancelled", "probability"
    )


def predict_bookings(
    views: DataFrame, bookings: DataFrame, cutoff: date, as_of: date
) -> DataFrame:
    """Predict the one-day conversion probability of each visitor's first view of a hotel, from ``cutoff`` on.

    The model trains only on first views whose conversion window closed before ``cutoff``, and uses only features
    of the view itself. Views whose window is still open at ``as_of`` have no final label and are excluded.
    """
    key_cols = ["trackingId", "vhid"]
    first_view = F.min(
        F.struct(
            F.col("detailTime").alias("first_view"),
            "flavour",
            "checkIn",
            "checkOut",
            "userId",
        )
    )
    valid_views = views.filter(is_non_empty("trackingId")).dropna(
        subset=["vhid", "detailTime"]
    )
    first_views = materialize(
        valid_views.groupBy(key_cols)
        .agg(first_view.alias("view"))
        .select(*key_cols, "view.*")
    )
    window_end = F.col("first_view") + F.lit(CONVERSION_WINDOW)
    conversions = (
        join_summary(
            bookings.select(*key_cols, "bookingTime").dropna(), first_views, key_cols
        )
        .filter(F.col("bookingTime").between(F.col("first_view"), window_end))
        .select(*key_cols, F.lit(1).alias("booked"))
        .distinct()
    )
    labelled = materialize(
        first_views.join(conversions, key_cols, "left").fillna(0, "booked")
    )
    features = Features(
        numeric={
            **_build_trip_features("first_view", "checkIn", "checkOut"),
            "signed_in": is_non_empty("userId"),
        },
        categorical=["flavour"],
    )
    train_df = labelled.filter(window_end < start_of_day(cutoff))
    test_df = labelled.filter(
        (F.col("first_view") >= start_of_day(cutoff))
        & (window_end < start_of_day(as_of))
    )
    predictor = Predictor.fit(train_df, features, "booked")
    return predictor.predict(test_df).select(
        *key_cols, "first_view", "booked", "probability"
    )


def _build_trip_features(
    time_col: str, check_in_col: str, check_out_col: str
) -> dict[str, Column]:
    lead_days = F.datediff(parse_stay_date(check_in_col), F.col(time_col).cast("date"))
    return {
        "log_lead_days": F.log1p(lead_days),
        "undated": lead_days.isNull(),
        "log_nights": F.log1p(
            F.datediff(parse_stay_date(check_out_col), parse_stay_date(check_in_col))
        ),
    }
