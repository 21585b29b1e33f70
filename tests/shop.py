"""Builders for raw test tables. All visitors, products and notes are synthetic."""

import random
import uuid
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

VIEW = "Quickview Click"
CLICK = "Product Click"
CART = "Add to Cart"
SECONDS_PER_DAY = 86_400
MAY_FIRST = 1_682_899_200  # Monday 2023-05-01 00:00:00 UTC
NAN = float("nan")

_TEXT = pa.string()
_LONG = pa.int64()
_INT = pa.int32()
_DOUBLE = pa.float64()
_TIME = pa.timestamp("us")


def _string_fields(names: str) -> list[tuple]:
    return [(name, _TEXT) for name in names.split()]


_PRODUCT = pa.struct(
    [
        *_string_fields("productSKU v2ProductName v2ProductCategory"),
        ("productPrice", _LONG),
        ("productQuantity", _LONG),
    ]
)
_HIT = pa.struct(
    [
        ("type", _TEXT),
        (
            "eventInfo",
            pa.struct(_string_fields("eventCategory eventAction eventLabel")),
        ),
        (
            "transaction",
            pa.struct([("transactionId", _TEXT), ("transactionRevenue", _LONG)]),
        ),
        ("product", pa.list_(_PRODUCT)),
        ("page", pa.struct(_string_fields("pagePath"))),
    ]
)
SCHEMAS = {
    "web_sessions": [
        *[("fullVisitorId", _TEXT), ("visitId", _LONG), ("visitStartTime", _LONG)],
        ("trafficSource", pa.struct(_string_fields("source medium"))),
        ("geoNetwork", pa.struct(_string_fields("country"))),
        ("device", pa.struct(_string_fields("deviceCategory"))),
        *[("hits", pa.list_(_HIT)), ("shard_date", pa.date32())],
    ],
    "transactions": [
        *_string_fields(
            "event_timestamp_utc event_category event_action event_label item_sku item_name item_category"
        ),
        *_string_fields("item_category_l1 item_category_l2 item_category_l3"),
        *[
            ("item_price", _LONG),
            ("item_quantity", _LONG),
            ("visitor_id", _TEXT),
            ("visit_id", _LONG),
        ],
        *_string_fields("traffic_source traffic_medium transaction_id"),
        *[
            ("transaction_revenue_currency", _LONG),
            *_string_fields("user_country device_category"),
            ("loaded_at", _TIME),
        ],
    ],
    "order_details": [
        *[
            ("Line_ID", _LONG),
            ("Order_ID", _DOUBLE),
            ("Customer_ID", pa.decimal128(20, 0)),
        ],
        *[
            *_string_fields("Product_ID Quantity"),
            ("Total_Amount", _DOUBLE),
            ("Updated_At", _TIME),
        ],
        *[
            *_string_fields("Paid_At Note"),
            ("Tax_Rate", _DOUBLE),
            ("Legacy_Code", _TEXT),
        ],
    ],
    "import_logs": [
        *[*_string_fields("source query"), ("row_count", _LONG), ("col_count", _INT)],
        *[("data_mb", _DOUBLE), ("time_sec", _DOUBLE), ("timestamp", _TIME)],
    ],
    "join_logs": [
        *[
            ("df1_rows", _LONG),
            ("df1_cols", _INT),
            ("df2_rows", _LONG),
            ("df2_cols", _INT),
        ],
        *[("join_columns", pa.list_(_TEXT)), ("output_columns", pa.list_(_TEXT))],
        *[
            ("result_rows", _LONG),
            ("result_cols", _INT),
            ("duplicated_rows", _LONG),
            ("timestamp", _TIME),
        ],
    ],
}


def write_shop(folder: Path, **tables: list[dict]) -> str:
    """Append the rows to each named table as a new Parquet file and return the data directory."""
    for table, rows in tables.items():
        table_dir = Path(folder) / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(SCHEMAS[table])),
            table_dir / f"{uuid.uuid4().hex}.parquet",
        )
    return str(folder)


def at(offset_seconds: int) -> datetime:
    """Return the timestamp `offset_seconds` after 2023-05-01 00:00:00."""
    return datetime(2023, 5, 1) + timedelta(seconds=offset_seconds)


def product(
    sku, price=10, category="Home/Toys/Kites/", name="Kite", quantity=None
) -> dict:
    return dict(
        zip((field.name for field in _PRODUCT), (sku, name, category, price, quantity))
    )


def hit(action, *products, type="EVENT", transaction=None) -> dict:
    """Build a hit record. Each product is a record or a SKU, and `transaction` is an (id, revenue) tuple."""
    return {
        "type": type,
        "eventInfo": {"eventAction": action},
        "transaction": transaction
        and dict(zip(("transactionId", "transactionRevenue"), transaction)),
        "product": [
            product(item) if isinstance(item, str) else item for item in products
        ],
    }


def session(
    visitor,
    offset_seconds,
    *hits,
    visit=None,
    medium="organic",
    source="search",
    days_late=0,
) -> dict:
    """Build a session record starting `offset_seconds` after 2023-05-01. The visit ID defaults to that offset."""
    return {
        "fullVisitorId": visitor,
        "visitId": offset_seconds if visit is None else visit,
        "visitStartTime": (
            None if offset_seconds is None else MAY_FIRST + offset_seconds
        ),
        "trafficSource": {"source": source, "medium": medium},
        "hits": list(hits),
        "shard_date": at(offset_seconds or 0).date() + timedelta(days_late),
    }


def make_feed_row(
    visitor,
    visit,
    sku,
    action=CART,
    price=10,
    time="2023-05-01 12:00:00 UTC",
    load=1,
    **overrides,
) -> dict:
    """Build an event feed row with `loaded_at` set to `load` days after 2023-05-01."""
    return {
        "event_timestamp_utc": time,
        "event_action": action,
        "item_sku": sku,
        "item_category_l1": "Home",
        "item_price": price,
        "visitor_id": visitor,
        "visit_id": visit,
        "transaction_revenue_currency": price,
        "loaded_at": at(load * SECONDS_PER_DAY),
        **overrides,
    }


# Edge-case strings: inconsistent case and whitespace, null-like values, and characters whose UTF-16
# sort order differs from their code point order.
_SKUS = [
    None,
    "",
    "A",
    "A",
    "A",
    "a",
    "A ",
    "B",
    "B",
    "C",
    "D",
    "E",
    "None",
    "Ａ",
    "\U0001f600",
]
_VISITORS = [
    None,
    "",
    "7",
    "007",
    "0000000000000000007",
    "9999999999999999999",
    *["hot"] * 8,
    *"bcdefghijk",
]
_ACTIONS = [
    None,
    "",
    VIEW,
    VIEW,
    VIEW,
    CLICK,
    CLICK,
    CART,
    CART,
    "add to cart",
    "Add to Cart ",
    "Checkout Complete",
]
_MEDIUMS = [
    None,
    "",
    "cpc",
    " CPC ",
    "\tcpc",
    "social",
    "organic",
    "organic",
    "(unknown)",
    "cpc > organic",
]
_PATHS = [
    None,
    "",
    "(not set)",
    "/",
    "/Toys/",
    "Home",
    "Home/Toys/",
    "Home/Toys/Kites/Big",
    "Home/ Pets",
    "Sale/Toys",
]
_NAMES = [None, "", "(not set)", "Kite", "kite", 'Mug, "large"']
_PRICES = [None, 0, -5, 10, 10, 20, 3_000_000_000]
EDGE_CASE_NOTES = [
    None,
    "",
    " ",
    "NULL",
    "nan",
    "a,b",
    'say "hi"',
    '"',
    "\\",
    'ends in \\"',
    "one\ntwo",
    "one\r\ntwo",
    "cr\rcr",
]
EDGE_CASE_NOTES += [
    "  padded  ",
    "#hash",
    "\ttab\t",
    "Crème \U0001f600",
    "\n",
    "x" * 30_000,
]
_RAW_QUANTITIES = [
    None,
    "",
    "2",
    " 2 ",
    "\t+2\n",
    "02",
    "-1",
    "2.0",
    "1,002",
    "2 pcs",
    "٢",
    " 2",
    "+",
    "1e3",
]
_RAW_QUANTITIES += [
    "9223372036854775807",
    "9223372036854775808",
    "-9223372036854775808",
    "2\x00",
    "2L",
]
_RAW_PAID_TIMESTAMPS = [
    None,
    "",
    "2023-05-01",
    "2023-05-01Z",
    "2023-02-30",
    "2024-02-29T23:59:59.999999Z",
    "2023-03-12 02:30:00",
]
_RAW_PAID_TIMESTAMPS += [
    "2023-05-01t10:00:00",
    "2023-05-01T24:00:00",
    "2023-05-01T10:00:60",
    "2023-05-01T10:00",
    " 2023-05-01",
]
_RAW_PAID_TIMESTAMPS += [
    "2023-05-01T10:00:00.9-07:00",
    "2023-05-01T10:00:00.1234567",
    "2023-05-01\n",
    "31/05/2023",
    "2023-5-1",
]


def generate_edge_case_shop(seed: int = 1) -> dict[str, list[dict]]:
    """Generate a small, dense dataset with nulls in all nullable fields, duplicates, ties and boundary timestamps."""
    rng = random.Random(seed)
    pick = rng.choice

    def maybe_null(value):
        return None if rng.random() < 0.07 else value

    def random_offset_seconds() -> int:
        day = pick([-2, -1, 0, 0, 1, 2, 6, 7, 8, 14, 30, 31, 40, 55, 56, 60])
        return day * SECONDS_PER_DAY + pick([0, 0, 1, 3600, 7200, SECONDS_PER_DAY - 1])

    def random_product():
        return maybe_null(
            product(
                pick(_SKUS),
                pick(_PRICES),
                pick(_PATHS),
                pick(_NAMES),
                pick([None, 1, 3]),
            )
        )

    def random_hit():
        return maybe_null(
            {
                "type": pick(["EVENT"] * 7 + ["PAGE", "event", None]),
                "eventInfo": maybe_null(
                    {"eventAction": pick(_ACTIONS), "eventLabel": pick([None, "é"])}
                ),
                "transaction": pick(
                    [
                        None,
                        None,
                        {},
                        {"transactionId": "T", "transactionRevenue": pick(_PRICES)},
                    ]
                ),
                "product": maybe_null(
                    [random_product() for _ in range(pick([0, 1, 1, 1, 3]))]
                ),
                "page": maybe_null({"pagePath": pick([None, "/"])}),
            }
        )

    def random_session() -> dict:
        start = random_offset_seconds()
        return {
            "fullVisitorId": pick(_VISITORS),
            "visitId": maybe_null(rng.randrange(3)),
            "visitStartTime": maybe_null(MAY_FIRST + start),
            "trafficSource": maybe_null(
                {"source": pick([None, "", "ads", "search"]), "medium": pick(_MEDIUMS)}
            ),
            "geoNetwork": maybe_null({"country": pick([None, "", "Norway"])}),
            "device": maybe_null({"deviceCategory": pick([None, "mobile", "desktop"])}),
            "hits": maybe_null([random_hit() for _ in range(pick([0, 1, 3, 5, 9]))]),
            "shard_date": at(start).date() + timedelta(pick([0, 0, 0, 1, 9, -1])),
        }

    def random_feed_row() -> dict:
        zone, utc_offset_hours = pick(
            [("UTC", 0), ("UTC", 0), ("PDT", -7), ("CEST", 2)]
        )
        start, sku = random_offset_seconds(), pick(_SKUS)
        return {
            "event_timestamp_utc": maybe_null(
                f"{at(start + utc_offset_hours * 3600)}{pick(['', '.000000'])} {zone}"
            ),
            "event_action": pick(_ACTIONS + [CART] * 2),
            "item_sku": sku,
            "item_name": pick(
                _NAMES if sku in ("A", "B") else [None, "", f"name {len(sku or '')}"]
            ),
            "item_category_l1": pick([None, "", " ", "(not set)", "Home", "Home"]),
            "item_category_l2": pick([None, "", "Toys", "Pets"]),
            "item_price": pick(_PRICES[:4]),
            "item_quantity": pick([None, -1, 1, 2]),
            "visitor_id": pick(_VISITORS),
            "visit_id": maybe_null(rng.randrange(3)),
            "traffic_medium": pick(_MEDIUMS[:3]),
            "transaction_id": pick([None, None, "", f"T{rng.randrange(90)}"]),
            "transaction_revenue_currency": pick(_PRICES),
            "user_country": pick([None, "", "Norway"]),
            "device_category": pick([None, "mobile"]),
            "loaded_at": at(
                (start // SECONDS_PER_DAY + pick([0, 1, 7])) * SECONDS_PER_DAY
                + pick([0, 0, 1])
            ),
        }

    def random_order_detail() -> dict:
        return {
            "Line_ID": rng.randrange(40) * pick([1, 1, -1, 10**7]),
            "Order_ID": pick([None, NAN, 0.0, -0.0, 1.0, 2.0, 1.5, 1e300]),
            "Customer_ID": pick([None, Decimal(7), Decimal(9999999999999999999)]),
            "Product_ID": pick(_SKUS),
            "Quantity": pick(_RAW_QUANTITIES),
            "Total_Amount": pick(
                [None, NAN, -1.5, 0.1 + 0.2, 1e-9, 1e22, float("inf")]
            ),
            "Updated_At": pick(
                [
                    None,
                    datetime(2023, 3, 12, 2, 30),
                    at(31 * SECONDS_PER_DAY),
                    datetime(2023, 7, 1, 1, 2, 3, 999_999),
                ]
            ),
            "Paid_At": pick(_RAW_PAID_TIMESTAMPS),
            "Note": pick(EDGE_CASE_NOTES),
            "Tax_Rate": pick([None, NAN]),
        }

    def random_import_log() -> dict:
        return {
            "source": pick(["event_warehouse", "order_warehouse"]),
            "query": pick(
                [
                    "SELECT 1",
                    "SELECT 1",
                    " SELECT\t\x0b1\r\n",
                    "select 1",
                    "SELECT 1",
                    "",
                ]
            ),
            "row_count": pick([0, 50, 100, 100, 100, 200, 1000]),
            "col_count": 3,
            "data_mb": pick([None, NAN, 0.0, 12.5]),
            "time_sec": pick([NAN, 1.0, *(rng.random() for _ in range(20))]),
            "timestamp": at(random_offset_seconds())
            + timedelta(microseconds=pick([0, 0, 1])),
        }

    def random_join_log() -> dict:
        row_counts = {
            name: pick([0, 5, 10])
            for name in ("df1_rows", "df2_rows", "result_rows", "duplicated_rows")
        }
        keys = [pick([None, "a", "A", "b", ""]) for _ in range(rng.randrange(4))]
        column_counts = {"df1_cols": 2, "df2_cols": 2, "result_cols": 3}
        return {
            **row_counts,
            **column_counts,
            "join_columns": keys,
            "output_columns": keys[::-1],
            "timestamp": at(random_offset_seconds()),
        }

    def generate_with_duplicates(row_factory, count: int) -> list[dict]:
        rows = [row_factory() for _ in range(count)]
        return rows + rng.choices(rows, k=count // 8)

    feed = generate_with_duplicates(random_feed_row, 700)
    feed += [
        {**row, "loaded_at": row["loaded_at"] + timedelta(1)}
        for row in rng.choices(feed, k=40)
    ]
    sessions = generate_with_duplicates(random_session, 300)
    sessions += [
        {**row, "hits": [], "shard_date": date(2023, 5, 9)}
        for row in rng.choices(sessions, k=20)
    ]
    return {
        "web_sessions": sessions,
        "transactions": feed,
        "order_details": generate_with_duplicates(random_order_detail, 200),
        "import_logs": generate_with_duplicates(random_import_log, 400),
        "join_logs": generate_with_duplicates(random_join_log, 100),
    }
