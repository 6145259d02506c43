"""Required schemas for the raw tables. All fields are nullable, and extra fields are allowed."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from stayrank.functions.clock import to_timestamp_ntz
from stayrank.functions.search import CONFIG_FIELD

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE, TIME = DateType(), TimestampNTZType()


def _struct(*base_fields: StructField, **fields: DataType) -> StructType:
    return StructType(
        [
            *base_fields,
            *(StructField(name, data_type) for name, data_type in fields.items()),
        ]
    )


def _with_field(struct: StructType, path: str, data_type: DataType) -> StructType:
    """Add a field at a dotted path, placing it first in its parent struct."""
    name, _, subpath = path.partition(".")
    fields = {field.name: field.dataType for field in struct.fields}
    new_field = {
        name: (
            _with_field(fields.get(name, _struct()), subpath, data_type)
            if subpath
            else data_type
        )
    }
    return _struct(**(fields | new_field if name in fields else new_field | fields))


def search_log_schema(
    config_field: str = CONFIG_FIELD, **filters: DataType
) -> StructType:
    """Build the search log schema with the ranking configuration at ``config_field`` and the given filter fields."""
    schema = _struct(
        day=DATE,
        eventTime=TIME,
        currentTime=LONG,
        vcid_key=TEXT,
        inputData=_struct(
            flavour=TEXT,
            checkIn=TEXT,
            checkOut=TEXT,
            pax=TEXT,
            userId=TEXT,
            email=TEXT,
            trackingId=TEXT,
            params=ArrayType(_struct(key=TEXT, value=_struct(value=ArrayType(TEXT)))),
            filterInput=_struct(**filters),
        ),
        outputData=_struct(rankList=_struct(ranks=ArrayType(TEXT))),
        pid=INT,
    )
    return _with_field(schema, config_field, TEXT)


SEARCH_LOG = search_log_schema(
    stars=ArrayType(INT), maxPrice=INT, payAtHotel=BooleanType()
)

# Batch jobs discover filter fields from the table, so no specific filters are required.
SEARCH_EXTRACT = search_log_schema()

DETAIL_LOG = _struct(
    day=DATE,
    eventTime=TIME,
    detailsDataLog=_struct(
        cityId=LONG,
        flavour=TEXT,
        checkIn=TEXT,
        checkOut=TEXT,
        pax=TEXT,
        userId=TEXT,
        email=TEXT,
        trackingID=TEXT,
        hotelId=LONG,
    ),
)

# The booking extract does not require the monetary columns.
BOOKING_EXTRACT = _struct(
    month=INT,
    day=DATE,
    bookingdate=TIME,
    voyagercityid=LONG,
    voyagerhotelid=LONG,
    flavour=TEXT,
    checkin=TEXT,
    checkout=TEXT,
    rooms=INT,
    adults=INT,
    children=INT,
    uid=TEXT,
    email=TEXT,
    tid=TEXT,
    status=TEXT,
    paymode=INT,
)

BOOKINGS = _struct(
    StructField("booking_id", LONG),
    *BOOKING_EXTRACT.fields,
    vendor=TEXT,
    hotel_country=TEXT,
    room_nights=INT,
    is_akb=INT,
    grand_total=DOUBLE,
    netamt=DOUBLE,
    bookingcharges=DOUBLE,
    vendor_amount=DOUBLE,
    totaltaxcharges=DOUBLE,
    totaltaxcharges_pah=DOUBLE,
)

BOOKING_UPDATES = _struct(
    StructField("update_id", LONG), StructField("updated_at", TIME), *BOOKINGS.fields
)

STAY_COUNTS = _struct(voyagercityid=TEXT, hotel=TEXT, confirmedbookings=LONG)

SIGNAL_AGES = _struct(id=LONG, age=DOUBLE, algo=TEXT)

TRUST_PREFIXES = _struct(prefix=TEXT)

DECAY_CURVES = _struct(
    curve=TEXT,
    kind=TEXT,
    anchors=ArrayType(_struct(age=DOUBLE, weight=DOUBLE)),
    min_weight=DOUBLE,
    max_age=DOUBLE,
)

REQUIRED_FIELDS = {
    "search_log": SEARCH_EXTRACT,
    "detail_log": DETAIL_LOG,
    "bookings": BOOKINGS,
    "booking_updates": BOOKING_UPDATES,
    "stay_counts": STAY_COUNTS,
    "signal_ages": SIGNAL_AGES,
    "trust_prefixes": TRUST_PREFIXES,
    "decay_curves": DECAY_CURVES,
}


def conform_to_schema(
    df: DataFrame, required_schema: StructType, table_name: str
) -> DataFrame:
    """Raise an error listing any missing fields, and convert required timestamp columns to ``TIMESTAMP_NTZ``."""
    missing = list(_missing_paths(df.schema, required_schema, ()))
    if missing:
        raise ValueError(f"table {table_name} lacks the fields {', '.join(missing)}")
    timestamp_cols = {
        field.name.lower() for field in required_schema.fields if field.dataType == TIME
    }
    converted_cols = {
        field.name: to_timestamp_ntz(field.name, field.dataType)
        for field in df.schema.fields
        if field.name.lower() in timestamp_cols and field.dataType != TIME
    }
    return df.withColumns(converted_cols) if converted_cols else df


def _missing_paths(
    actual: DataType, required: DataType, path: tuple[str, ...]
) -> Iterator[str]:
    if isinstance(required, ArrayType) and isinstance(actual, ArrayType):
        yield from _missing_paths(actual.elementType, required.elementType, path)
    elif isinstance(required, StructType):
        fields = actual.fields if isinstance(actual, StructType) else []
        actual_types = {field.name.lower(): field.dataType for field in fields}
        for field in required.fields:
            if field.name.lower() in actual_types:
                yield from _missing_paths(
                    actual_types[field.name.lower()],
                    field.dataType,
                    (*path, field.name),
                )
            else:
                yield ".".join((*path, field.name))
