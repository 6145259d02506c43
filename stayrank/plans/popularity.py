"""Hotel popularity from confirmed stays, from the CSV export to the published signal table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayrank.functions.revenue import DEFAULT_RULES, RevenueRules
from stayrank.operators import distribution, popularity, signals
from stayrank.operators.filters import filter_tracked
from stayrank.operators.popularity import IQR_MULTIPLIER
from stayrank.plans.inputs import JobInputs
from stayrank.plans.settings import AS_OF
from stayrank.scope import DateLike, parse_date
from stayrank.sources import csv, schemas
from stayrank.sources.catalog import read_table
from stayrank.sources.scratch import materialize, scratch_folder, scratch_scope
from stayrank.sources.tables import VersionedTable

CITY, HOTEL, COUNT = schemas.STAY_COUNTS.names
LOG_COUNT = f"{COUNT}_log2"
SCORE = f"{COUNT}_norm"


def export_confirmed_stays(
    spark: SparkSession, data_dir: str, export_dir: str | None = None
) -> DataFrame:
    """Export confirmed room nights per hotel as CSV to ``export_dir``, overwriting the previous export."""
    export_dir = export_dir or scratch_folder(spark, "stay-export")
    csv.export_csv(
        popularity.count_confirmed_stays(read_table(spark, data_dir, "bookings")),
        export_dir,
    )
    return _with_integer_counts(csv.read_stay_counts(spark, export_dir))


def normalize_popularity(
    spark: SparkSession,
    data_dir: str,
    csv_dir: str | None = None,
    k: float = IQR_MULTIPLIER,
    multiline: bool = False,
) -> DataFrame:
    """Normalize confirmed stay counts from a CSV to a score from 0 to 1 within each city, capping outliers.

    ``csv_dir`` is a CSV file or directory; if omitted, the stay count table is exported first. Set ``multiline``
    if values may contain line breaks. Fractional counts are scored as is and rounded in the output.
    """
    path = csv_dir or _export_stay_counts(spark, data_dir)
    stays = materialize(csv.read_stay_counts(spark, path, multiline or not csv_dir))
    scored = popularity.normalize_popularity(stays, CITY, COUNT, k)
    return _with_integer_counts(scored.select(*stays.columns, LOG_COUNT, SCORE))


def scan_csv_typed(
    spark: SparkSession,
    data_dir: str,
    csv_dir: str | None = None,
    multiline: bool = False,
) -> DataFrame:
    """Read a CSV of confirmed stays, keeping IDs as strings and inferring the other column types."""
    path = csv_dir or _export_stay_counts(spark, data_dir)
    id_types = {CITY: schemas.TEXT, HOTEL: schemas.TEXT}
    return _with_integer_counts(
        csv.parse_number(
            csv.scan_csv_typed(spark, path, id_types, multiline or not csv_dir), COUNT
        )
    )


def log_scale_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a log transform to the stay counts."""
    return popularity.log_scale_counts(
        read_table(spark, data_dir, "stay_counts"), COUNT
    )


def describe_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the distribution of log-scaled stay counts in each city."""
    summary = distribution.describe_by_group(
        log_scale_counts(spark, data_dir).dropna(subset=CITY), [CITY], LOG_COUNT
    )
    return summary.withColumnsRenamed(
        {name: f"{name}_log2" for name in ("mean", "std", "min", "max")}
    )


def iqr_upper_fence(
    spark: SparkSession, data_dir: str, k: float = IQR_MULTIPLIER
) -> DataFrame:
    """Compute each city's IQR-based cap on log-scaled stay counts and count the hotels that exceed it."""
    return popularity.count_capped(
        log_scale_counts(spark, data_dir), CITY, LOG_COUNT, k
    )


def cap_upper_outliers(
    spark: SparkSession, data_dir: str, k: float = IQR_MULTIPLIER
) -> DataFrame:
    """Clip each log-scaled stay count to its city's cap."""
    capped = popularity.cap_upper_outliers(
        log_scale_counts(spark, data_dir), CITY, LOG_COUNT, k
    )
    return capped.select(CITY, HOTEL, COUNT, LOG_COUNT, "cap")


def hotel_signal_table(
    spark: SparkSession,
    data_dir: str,
    table_dir: str | None = None,
    as_of: DateLike = AS_OF,
    rules: RevenueRules = DEFAULT_RULES,
) -> DataFrame:
    """Publish each hotel's popularity, recency, margin and exposure signals as one table for the ranker.

    Readers see the previous version until the new one is committed.
    """
    inputs = JobInputs(spark, data_dir)
    table = VersionedTable(spark, table_dir or scratch_folder(spark, "hotel-signals"))
    with scratch_scope():
        booking_signals = signals.booking_signals(
            inputs.raw("stay_counts"), inputs.economics(rules), parse_date(as_of)
        )
        traffic_signals = signals.traffic_signals(
            inputs.pages(), filter_tracked(inputs.views())
        )
        table.overwrite(
            signals.combine_signals(booking_signals + traffic_signals).fillna(
                0, ["n_shown", "n_views"]
            )
        )
    return table.read()


def _export_stay_counts(spark: SparkSession, data_dir: str) -> str:
    """Export stay counts as CSV. IDs may contain line breaks, but the files are small enough to read unsplit."""
    path = f"{scratch_folder(spark, 'stay-counts')}/csv"
    csv.write_csv(
        read_table(spark, data_dir, "stay_counts").select(CITY, HOTEL, COUNT), path
    )
    return path


def _with_integer_counts(stays: DataFrame) -> DataFrame:
    return stays.withColumn(COUNT, F.round(COUNT).cast("long"))
