"""Synthetic shop data that covers edge cases and data quality issues.

Values are sampled from short lists, so ties, equal timestamps and boundary values are common. The
tables contain nulls, orphan keys and duplicates, and are skewed: for each kind of key, a single
value accounts for a third of the rows.
"""

import csv
import io
import math
import random
from datetime import datetime, timedelta
from decimal import Decimal

from tallyshop.schemas import ID, INTEGER, SALES_SCHEMA, TEXT, TIME

EDGE_CASE_LABELS = [
    "Knits",
    "knits",
    "Knits ",
    "",
    'A, "B"',
    "Äpfel",
    "😀",
    "Ａ",
    "a\\",
    "two\nlines",
]
STATUSES = ["Returned", "RETURNED", " returned", "Complete", "Cancelled", ""]
EVENT_TYPES = [
    "product",
    "PRODUCT",
    "cart",
    "Cart",
    "purchase",
    "PURCHASE",
    " purchase",
    "home",
]
PRICES = [
    "0",
    "-1",
    "-3.5",
    "10",
    "10",
    "12.25",
    "20",
    "20.000000000001",
    "35",
    "999.5",
]

# Month starts, cutoffs, a leap day, and an hour that daylight saving skips in North America.
BASE_TIMESTAMPS = [
    "2019-12-31 23:59:59.999999",
    "2020-01-01",
    "2020-02-29 12:00",
    "2021-01-01",
    "2022-10-03",
    "2023-02-01",
    "2023-03-12 02:30",
    "2023-11-05 01:30",
    "2024-01-01",
    "2024-07-01",
    "2024-12-28",
]
TIME_OFFSETS = [
    timedelta(seconds=s)
    for s in (0, 0, 1e-6, -1e-6, 60, 600, 1800, 3600, 86400, 30 * 86400)
]

# A mix of valid and deliberately malformed CSV values.
CSV_INTEGERS = [
    "1",
    "2",
    "3",
    " 4 ",
    "+5",
    "-6",
    "007",
    "1.0",
    "1e2",
    "x",
    "9" * 20,
    "3000000000",
]
CSV_NUMBERS = [
    "12.5",
    " 7 ",
    "1e2",
    "-.5",
    "5.",
    "0.0000000000005",
    "NaN",
    "$1",
    "1,5",
    "1e400",
]
CSV_TIMES = [
    "2023-03-12 02:30:00",
    "2023-01-31T23:30:00-00:45",
    " 2023-04-05 06:07:08.25 UTC ",
    "2023-05-01T00:00:00+05:30",
    "2024-02-29",
    "2023-06-01T10:00:00Z",
    "2023-02-29",
    "2023-04-05 24:00:00",
    "2023-04-05Z",
    "2023-4-5",
    "soon",
]


class _RandomDataGenerator:
    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def one_of(self, values, missing=0.08):
        return None if self.random.random() < missing else self.random.choice(values)

    def key(self, max_id: int, missing=0.04):
        """Sample an id up to ``max_id``: 1 a third of the time, occasionally an orphan or null."""
        return self.one_of([1] * (max_id // 2) + [*range(1, max_id + 2)], missing)

    def time(self, missing=0.08):
        base_ts = self.one_of(BASE_TIMESTAMPS, missing)
        return base_ts and datetime.fromisoformat(base_ts) + self.random.choice(
            TIME_OFFSETS
        )

    def money(self):
        return self.one_of([Decimal(price) for price in PRICES])

    def place(self) -> dict:
        return {
            "latitude": self.one_of(
                [-90.0, -12.5, 0.0, 48.25, 48.2501, 999.0, math.nan]
            ),
            "longitude": self.one_of([-180.0, -70.125, 11.5, 179.9, 999.0]),
        }

    def lifecycle(self) -> dict:
        null_rates = {
            "created_at": 0.08,
            "shipped_at": 0.3,
            "delivered_at": 0.4,
            "returned_at": 0.7,
        }
        return {
            "status": self.one_of(STATUSES),
            **{k: self.time(p) for k, p in null_rates.items()},
        }

    def item_state(self) -> dict:
        max_ids = {
            "order_id": 200,
            "user_id": 42,
            "product_id": 40,
            "inventory_item_id": 80,
        }
        return {
            name: self.key(max_id) for name, max_id in max_ids.items()
        } | self.lifecycle()

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.random.choices(rows[1:], k=len(rows) // 10)
        self.random.shuffle(rows)
        return rows

    def csv_line(self) -> str:
        choices = {
            ID: CSV_INTEGERS,
            INTEGER: CSV_INTEGERS,
            TIME: CSV_TIMES,
            TEXT: EDGE_CASE_LABELS[:-1],
        }
        fields = [
            self.one_of(choices.get(field.dataType, CSV_NUMBERS))
            for field in SALES_SCHEMA
        ]
        buffer = io.StringIO()
        quoting = self.random.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(buffer, quoting=quoting, lineterminator="").writerow(fields)
        line = buffer.getvalue()
        malformed_lines = [
            "",
            line + ",1",
            line[: len(line) // 2],
            ",".join(SALES_SCHEMA.names),
        ]
        return self.random.choice([line] * 20 + malformed_lines)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every table, keyed by table name."""
    gen = _RandomDataGenerator(seed)
    users = [
        {
            "id": user_id,
            "email": gen.one_of(["a@mail.example", ""]),
            "age": gen.one_of([-1, 0, 9, 10, 35, 70]),
            "gender": gen.one_of(
                ["m", "MALE", "F", "female", "", "  ", " m ", "\t", "x"]
            ),
            "created_at": gen.time(),
            **{
                name: gen.one_of(EDGE_CASE_LABELS[:4])
                for name in ("city", "state", "traffic_source")
            },
            "country": gen.one_of(["Unknown", "Here"]),
            **gen.place(),
        }
        for user_id in range(1, 43)
    ]
    products = [
        {
            "id": product_id,
            **{
                name: gen.one_of(EDGE_CASE_LABELS)
                for name in ("name", "brand", "department", "sku")
            },
            "category": "Knits" if product_id == 1 else gen.one_of(EDGE_CASE_LABELS),
            "cost": gen.money(),
            "retail_price": gen.money(),
            "distribution_center_id": gen.key(8),
        }
        for product_id in range(1, 41)
    ]
    events = [
        {
            "id": 2**40 + event_index,
            "user_id": gen.key(42, missing=0.45),
            "session_id": gen.one_of(["s"] * 40 + [f"s{n}" for n in range(80)]),
            "device_id": gen.key(400),
            "created_at": gen.time(),
            "received_at": gen.time(),
            "event_type": gen.one_of(EVENT_TYPES),
            "product_id": gen.key(40),
            "traffic_source": gen.one_of(["Mail", "Search", ""]),
            "uri": gen.one_of(["/", "/cart"]),
        }
        for event_index in range(1500)
    ]
    updates = [
        {
            "update_id": update_id,
            "item_id": gen.key(60, missing=0) + gen.random.choice([0, 670]),
            "change_type": gen.random.choice(["upsert", "upsert", "delete", "Delete"]),
            "changed_at": datetime(2025, 1, gen.random.randint(1, 4)),
            "received_at": datetime(2025, 1, gen.random.choice([5, 6, 12, 13])),
            **gen.item_state(),
        }
        for update_id in range(300)
    ]
    orders = [
        {"order_id": n, "user_id": gen.key(42), **gen.lifecycle()}
        for n in range(1, 201)
    ]
    orders[0]["user_id"] = 1
    inventory = [
        {
            "id": n,
            "product_id": gen.key(40),
            "created_at": gen.time(),
            "sold_at": gen.time(0.4),
        }
        for n in range(1, 81)
    ]
    return {
        "shop_users": gen.with_copies(users),
        "products": products,
        "distribution_centers": [
            {"id": n, "name": gen.one_of(EDGE_CASE_LABELS), **gen.place()}
            for n in range(1, 9)
        ],
        "shop_orders": gen.with_copies(orders),
        "order_items": gen.with_copies(
            [{"id": n, **gen.item_state()} for n in range(1, 701)]
        ),
        "inventory_items": gen.with_copies(inventory),
        "web_events": gen.with_copies(events),
        "order_item_updates": gen.with_copies(updates),
        "sales_csv_lines": [
            {
                "line_id": n,
                "file_name": f"part_{n // 70}.csv",
                "line_text": gen.csv_line(),
            }
            for n in range(200)
        ],
    }
