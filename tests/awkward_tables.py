"""Small raw tables covering edge cases: nulls, duplicates, ties and boundary values.

All ids, addresses and malformed values are synthetic. Timestamps are coarse-grained and ids have low
cardinality, so collisions are common. The data is skewed: one visitor and one hotel each hold a third of the rows.
"""

import math
import random
from datetime import date, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from stayrank.functions.clock import LOCAL_OFFSET
from stayrank.plans.settings import CITY
from stayrank.sources import schemas
from stayrank.sources.catalog import table_path

SCHEMAS = schemas.REQUIRED_FIELDS | {"search_log": schemas.SEARCH_LOG}

CRAWLER = "crawler"
CITIES = [int(CITY), int(CITY), int(CITY), 7, 912345678901234567]
HOTELS = [999, *(1_500_000_000_000_000_000 + 4_001 * index for index in range(24))]

# The last hours of 31 March UTC fall in April local time, and 10 March is a US daylight saving transition.
DAY_STARTS = [
    datetime(2024, 2, 27, 17),
    datetime(2024, 3, 9, 20),
    datetime(2024, 3, 10, 1),
    datetime(2024, 3, 17, 1),
    datetime(2024, 3, 24, 17),
    datetime(2024, 3, 25, 17),
    datetime(2024, 3, 31, 17),
]

STAYS = [
    *[("20240401", "20240403")] * 8,
    ("20240402", "20240410"),
    ("20240403", "20240404"),
    ("20240501", "20240901"),
    ("20240405", "20240401"),
    ("20240401", "20240401"),
    ("2024-04-01", "20240403"),
    ("20240230", "20240303"),
    ("19991231", "20000102"),
    ("20240401\n", "20240403"),
    ("", None),
]

FILTERS = [
    *[None] * 8,
    {"stars": None, "maxPrice": None, "payAtHotel": None},
    {"stars": [], "maxPrice": None, "payAtHotel": None},
    {"stars": [None], "maxPrice": 0, "payAtHotel": False},
    {"stars": [4, 5], "maxPrice": None, "payAtHotel": True},
]

PARAMS = [
    *[None] * 8,
    [],
    [None, {"key": "s", "value": {"value": ["price", "asc"]}}],
    [
        {"key": "s", "value": {"value": []}},
        {"key": "s", "value": {"value": ["rating"]}},
    ],
    [{"key": "s", "value": None}],
    [{"key": None, "value": None}, {"key": "S", "value": {"value": ["price"]}}],
    [{"key": "s", "value": {"value": [""]}}],
]

STATUSES = [
    *["to deliver", "manual", "hotel reserved"] * 3,
    *[
        "cancelled",
        "partial refund",
        "cancel reserved",
        "refunded",
        "Manual",
        "to deliver ",
        "CANCELLED",
        "",
    ],
]

# Ids that differ only after a NUL character, where some libraries stop comparing.
NUL_VIEWS = [
    {
        "eventTime": DAY_STARTS[0],
        "detailsDataLog": {
            "trackingID": tracking_id,
            "userId": user_id,
            "cityId": 7,
            "hotelId": 999,
        },
    }
    for tracking_id, user_id in [("x\0a", "u\0a"), ("x\0b", "u\0b"), ("y", "u\0b")]
]

AGES = [
    -math.inf,
    -1e19,
    -1e6,
    -10,
    -1,
    -0.5,
    0,
    0.5,
    1,
    2,
    2.9,
    7,
    7.5,
    8,
    30,
    2e4,
    2.0**63,
    math.inf,
    math.nan,
]

CURVES = [
    ("plain", "exponential", [(30, 0.5)], None, None),
    ("floored", "exponential", [(30, 0.5)], 0.2, 5),
    ("growing", "exponential", [(30, 2)], None, None),
    ("fading", "logistic", [(100, 0.8), (400, 0.3)], None, None),
    ("frozen", "logistic", [(100, 0.8), (400, 0.3)], 0.9, 200),
    ("frozen_before_zero", "logistic", [(100, 0.8)], None, -5),
    ("unordered", "piecewise", [(200, -0.5), (0, 2), (20, 1)], None, None),
    ("flat", "piecewise", [(0, 0.5)], None, 20000),
    ("bad_two_anchors", "exponential", [(1, 0.5), (2, 0.25)], None, None),
    ("bad_floor", "piecewise", [(1, 0.5)], math.nan, None),
    ("bad_horizon", "logistic", [(9999, 0.5)], None, None),
    ("bad_infinite", "piecewise", [(math.inf, 0.5)], None, None),
    ("bad_null_anchor", "piecewise", [None], None, None),
    ("bad_no_anchors", "logistic", None, None, None),
    ("bad_kind", "Piecewise", [(1, 0.5)], None, None),
    ("bad_no_kind", None, [(1, 0.5)], None, None),
]


class _RowGenerator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def maybe(self, value, null_rate=0.04):
        return None if self.random.random() < null_rate else value

    def hotel(self):
        return HOTELS[1] if self.random.random() < 0.3 else self.pick(HOTELS)

    def time(self):
        return self.pick(DAY_STARTS) + timedelta(
            minutes=15 * self.random.randrange(10),
            microseconds=self.pick([0, 0, 0, 0, 1, 1000]),
        )

    def load_day(self, event_time):
        return self.maybe(
            (event_time + LOCAL_OFFSET).date()
            + timedelta(days=self.pick([0, 0, 0, 0, 1, 4, -1]))
        )

    def visitor(self):
        tracking_id = (
            CRAWLER
            if self.random.random() < 0.4
            else self.pick(["a", "b", "c", "B", "é", "u1", "", None])
        )
        user_id = {"a": "u1", "b": "u1", "c": "a", None: "u3"}.get(
            tracking_id, self.pick([None, ""])
        )
        email = {
            "c": " X@Mail.test ",
            "B": "x@mail.test",
            "é": "É@mail.test",
            "u1": "é@mail.test",
        }.get(tracking_id)
        return tracking_id, user_id, email

    def request(self):
        tracking_id, user_id, email = self.visitor()
        check_in, check_out = self.pick(STAYS)
        common_fields = {
            "flavour": self.maybe("web"),
            "checkIn": check_in,
            "checkOut": check_out,
        }
        return tracking_id, common_fields | {
            "pax": self.maybe("1-2-0"),
            "userId": user_id,
            "email": email,
        }

    def search(self, event_time=None):
        event_time = event_time or self.time()
        tracking_id, request = self.request()
        request |= {
            "trackingId": tracking_id,
            "params": self.pick(PARAMS),
            "filterInput": self.pick(FILTERS),
        }
        city = self.pick([*map(str, CITIES), "007", None])
        config_id = self.pick(
            ["rank_v1", "rank_v1", "a_rank_v2", "plain", "rank_", None]
        )
        if tracking_id == CRAWLER or self.random.random() < 0.3:
            city, config_id = CITY, "rank_v1"
            request = {
                "trackingId": tracking_id,
                "checkIn": STAYS[0][0],
                "checkOut": STAYS[0][1],
            }
        ranks = [
            self.maybe(str(self.hotel()), 0.1)
            for _ in range(self.pick([0, 1, 2, 4, 6, 12]))
        ]
        return {
            "day": self.load_day(event_time),
            "eventTime": self.maybe(event_time),
            "currentTime": self.maybe(
                (event_time - datetime(1970, 1, 1)) // timedelta(milliseconds=1)
            ),
            "vcid_key": city,
            "inputData": self.maybe(request, 0.02),
            "outputData": self.maybe(
                {
                    "configId": config_id,
                    "rankList": self.maybe({"ranks": self.maybe(ranks)}),
                }
            ),
            "pid": self.pick([None, 0, 0, 0, 1, 1, 2, 3, -1]),
        }

    def view(self):
        event_time = self.time()
        tracking_id, request = self.request()
        ids = {
            "cityId": self.maybe(self.pick(CITIES)),
            "hotelId": self.maybe(self.hotel()),
        }
        payload = self.maybe(request | ids | {"trackingID": tracking_id})
        return {
            "day": self.load_day(event_time),
            "eventTime": self.maybe(event_time),
            "detailsDataLog": payload,
        }

    def booking(self, booking_id):
        booking_time = (
            self.time()
            + LOCAL_OFFSET
            - timedelta(days=self.pick([0, 0, 0, 0, 0, 84, 91, 365, 900, 12000]))
        )
        tracking_id, user_id, email = self.visitor()
        check_in, check_out = self.pick(STAYS)
        amount_columns = [
            field.name
            for field in schemas.BOOKINGS.fields
            if field.dataType == schemas.DOUBLE
        ]
        row = {
            "month": self.pick(
                [booking_time.year * 100 + booking_time.month] * 9 + [202401]
            ),
            "day": booking_time.date(),
            "bookingdate": booking_time,
            "voyagercityid": self.pick(CITIES),
            "voyagerhotelid": self.hotel(),
            "flavour": "web",
            "checkin": check_in,
            "checkout": check_out,
            "rooms": self.pick([1, 2, 0]),
            "adults": 2,
            "children": 0,
            "uid": user_id,
            "email": email,
            "tid": tracking_id,
            "status": self.pick(STATUSES),
            "paymode": self.pick([1, 2, 5]),
            "vendor": self.pick(
                [
                    "bkg",
                    "ihg",
                    "exp",
                    "tbo",
                    "trust",
                    "trust",
                    "direct",
                    "DiRect",
                    "BKG",
                    "exp ",
                ]
            ),
            "hotel_country": self.pick(
                ["India", "INDIA", "india", "India ", "İndia", "France", ""]
            ),
            "room_nights": self.pick([1, 1, 2, 3, 40, 0, -2]),
            "is_akb": self.pick([0, 0, 0, 1]),
        } | {name: self.random.randrange(4000) / 4 for name in amount_columns}
        return {"booking_id": booking_id} | {
            name: self.maybe(value) for name, value in row.items()
        }

    def with_copies(self, rows):
        duplicates = [self.pick(rows) for _ in range(len(rows) // 5)]
        redelivered = [row | {"day": date(2024, 3, 30)} for row in duplicates[::3]]
        return self.random.sample(
            rows + duplicates + redelivered,
            len(rows) + len(duplicates) + len(redelivered),
        )


def generate(seed=7):
    """Generate rows for every raw table, keyed by table name."""
    generator = _RowGenerator(seed)
    burst_searches = [
        generator.search(DAY_STARTS[1] + timedelta(seconds=offset))
        for offset in range(90)
    ]
    searches = [generator.search() for _ in range(700)] + burst_searches
    crawler_searches = [
        row for row in searches if (row["inputData"] or {}).get("trackingId") == CRAWLER
    ]
    updates = [
        {
            "update_id": update_id,
            "updated_at": datetime(2024, 4, 1 + generator.random.randrange(3)),
        }
        | generator.booking(generator.random.randrange(440, 520))
        for update_id in range(200)
    ]
    updates += updates[::7]
    counts = [0, 1, 2, 3, 3, 5, 7, 8, 12, 90000, -1, -3, None]
    stay_counts = [
        *(
            (
                generator.pick([CITY, CITY, "7", "007", "", None]),
                str(generator.pick(HOTELS)),
                count,
            )
            for count in counts * 6
        ),
        *(("quiet", f"h{index}", count) for index, count in enumerate([0, 0, 0, 0, 7])),
        *(
            (' say "hi", twice\n', hotel, 2**62)
            for hotel in (" padded ", "back\\slash", "a\r\nb\rc", "", None)
        ),
        ("#1", "voyagercityid", 1),
        ("uncounted", "h", None),
        ("single", "h", 4),
        (None, None, None),
    ]
    algos = ["current", "pld", "PLD", "pld ", "", None]
    signals = [
        (algo, None if age is None else float(age))
        for algo in algos
        for age in [*AGES, None]
    ]
    return {
        "search_log": generator.with_copies(searches + crawler_searches[:12] * 5),
        "detail_log": generator.with_copies([generator.view() for _ in range(600)])
        + NUL_VIEWS,
        "bookings": [generator.booking(booking_id) for booking_id in range(500)],
        "booking_updates": generator.random.sample(updates, len(updates)),
        "stay_counts": stay_counts,
        "signal_ages": [
            (signal_id, age, algo) for signal_id, (algo, age) in enumerate(signals)
        ],
        "trust_prefixes": [(str(hotel)[:15],) for hotel in HOTELS[:9]],
        "decay_curves": CURVES,
    }


def write(folder, tables):
    """Write all raw tables as Parquet and return the folder. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        write_rows(table_path(folder, name), name, tables.get(name, []))
    return str(folder)


def write_rows(path, table_name, rows):
    """Write rows of one raw table, given as dicts or tuples, to a Parquet file."""
    schema = to_arrow_schema(SCHEMAS[table_name])
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    pq.write_table(pa.Table.from_pylist(records, schema), path)
