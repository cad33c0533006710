"""Test data for a small hotel chain, in which every permitted data quality issue occurs frequently.

All people, addresses, phone numbers, card numbers and other identifiers are made up for the tests.
Values are sampled from short lists to produce many ties, name collisions and duplicates. Keys are
skewed: the first entry of each key list is used for at least a third of the rows.
"""

import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from typing import Any

Rows = list[dict[str, Any]]

HOTEL_IDS = [0, *range(1, 19), 2**40]
CUSTOMER_IDS = [7, 0, -3, *range(100, 150), 2**62 + 1]
BILL_IDS = [2**33, *range(220)]
UNKNOWN_ID = 999_999

HOTEL_NAMES = [
    "Pine Lodge",
    "Pine Lodge",
    "pine lodge",
    "Ångström Inn",
    "😀 Suites",
    "Ａ House",
    "O'Hara's",
]
FIRST_NAMES = [
    "Ann",
    " ann ",
    "Anne",
    "An",
    "Ann Lee",
    "Zoé",
    "Zoé",
    "Bo😀",
    "Bo😁",
    "",
    "\t",
]
LAST_NAMES = ["Lee Moss", "Moss", "MOSS　", "Mos", "Most", "Жуков", "жуков", ""]
STATES = ["QA", "qa ", "QB", ""]
EMAILS = [
    "",
    "none",
    "@",
    " A@example.test",
    "a@example.test",
    *[f"p{n}@example.test" for n in range(40)],
]
CHARGES = [
    "Room",
    "ROOM",
    "Room ",
    "",
    'Menu "du jour"\\',
    "Café",
    "Café",
    "茶😀",
    "line\nbreak ",
    "call 555-010-0000 or x@example.test",
    "card 0000 1111 2222 3333, id 000-00-0000",
]
GIFTS = ["Mug", "mug", "Scarf", "Unknown", "", None, 'Cap "XL" 😀']
AMOUNTS = ["12.99", "-12.99", "0.50", "0.00", "100.00", "100.00", "250.25", "0.01"]
DOUBLES = [
    1.005,
    2.675,
    -0.125,
    19.99,
    19.99,
    0.0,
    1e-7,
    99999999.995,
    None,
    float("nan"),
    float("-inf"),
]
TIMES = [
    datetime(2015, 6, 1),
    datetime(2019, 12, 31, 23, 59, 59, 999999),
    datetime(2020, 1, 1),
    datetime(2022, 12, 31, 23, 59),
    datetime(2023, 1, 1),
    datetime(2024, 2, 29, 12, 0, 0, 123456),
    datetime(2024, 3, 10, 0, 30),
    datetime(2024, 12, 31, 13),
    datetime(2025, 1, 1),
    datetime(2025, 11, 15),
    datetime(2025, 12, 31, 23, 59, 59),
    datetime(2026, 1, 1),
    datetime(2030, 12, 31, 8),
    datetime(2031, 1, 1),
    *[datetime(2024, 3, 5) + timedelta(days=day) for day in range(10)],
]
DAYS = [time.date() for time in TIMES]


class RandomDataGenerator(random.Random):
    def skewed(self, keys: Sequence[Any]) -> Any:
        """Sample a key, skewed toward the first one. Occasionally return the orphan key ``UNKNOWN_ID``."""
        return self.choices([keys[0], UNKNOWN_ID, self.choice(keys)], [35, 5, 60])[0]

    def maybe(self, value: Any) -> Any:
        return None if self.random() < 0.15 else value

    def money(self) -> Decimal:
        return Decimal(self.choice(AMOUNTS))

    def person(self) -> dict[str, str]:
        values_by_field = {
            "first_name": FIRST_NAMES,
            "last_name": LAST_NAMES,
            "state": STATES,
            "email": EMAILS,
        }
        return {field: self.choice(values) for field, values in values_by_field.items()}


def generate_edge_case_tables(seed: int = 1) -> dict[str, Rows]:
    rng = RandomDataGenerator(seed)
    contact = {
        "phone": "(555) 010-0001",
        "address": "1 Test Way",
        "city": "Testville",
        "zip": "00001",
    }
    bills, lines = _generate_bills_and_lines(rng)
    return {
        "hotel_property": _generate_hotels(rng),
        "hotel_customer": [
            {"id": customer_id, **rng.person(), **contact}
            for customer_id in CUSTOMER_IDS
        ],
        "hotel_event": [
            {
                "id": event_id,
                "customer_id": rng.skewed(CUSTOMER_IDS[:12]),
                "event_code": rng.choices(
                    ["checkin", "checkout", "CHECKIN"], [10, 10, 1]
                )[0],
                "property_id": rng.skewed(HOTEL_IDS),
                "event_date": rng.choice(DAYS),
            }
            for event_id in range(600)
        ],
        "transact": bills,
        "transaction_line": lines,
        "employee": [
            {
                "id": employee_id,
                **rng.person(),
                **contact,
                "job_title": "Porter",
                "base_salary": 2**31 - 1,
                "ssn": "000-00-0000",
                "property_id": rng.skewed(HOTEL_IDS),
                "employment_type": "full_time",
            }
            for employee_id in range(8)
        ],
        "payroll": _generate_paychecks(rng),
        "gift_shops": [
            {
                "doc_id": doc_id,
                "id": rng.maybe(doc_id % 9),
                "name": rng.maybe("Kiosk"),
                "city": rng.maybe("Testville"),
                "located_at": rng.maybe(rng.skewed(HOTEL_IDS)),
                "date_opened": rng.maybe(rng.choice(TIMES)),
            }
            for doc_id in range(14)
        ],
        "gift_products": [
            {
                "doc_id": doc_id,
                "id": rng.maybe(doc_id % 14),
                "name": rng.choice([name for name in GIFTS if name != "Unknown"]),
                "price": rng.choice(DOUBLES),
                "category": rng.choice(["Home", "home", "Wear", None]),
            }
            for doc_id in range(20)
        ],
        "gift_customers": [
            {
                "doc_id": doc_id,
                "id": rng.maybe(doc_id % 30),
                **{field: rng.maybe(value) for field, value in rng.person().items()},
            }
            for doc_id in range(-2, 70)
        ],
        "gift_transactions": _generate_receipts(rng),
        "etl_log": _generate_run_log(rng),
    }


def _generate_hotels(rng: RandomDataGenerator) -> Rows:
    def generate_room() -> dict[str, Any]:
        return {
            "description": rng.maybe(rng.choice(["Twin", "twin", "Loft"])),
            "room_count": rng.choice([0, 3, 40, None, 2**31 - 1]),
            "price": rng.maybe(rng.money()),
        }

    def generate_amenity() -> dict[str, Any]:
        return {
            "amenity_id": rng.maybe(rng.choice([0, 2, 9, 10])),
            "amenity_code": rng.maybe("code"),
            "display_name": rng.choice(["Pool", "Sauna", None]),
        }

    return [
        {
            "id": hotel_id,
            "name": (
                HOTEL_NAMES[index] if index < len(HOTEL_NAMES) else f"Hotel {index}"
            ),
            **dict.fromkeys(
                ["street_address", "city", "zip", "email", "website", "phone"], "x"
            ),
            "state": rng.choice(STATES),
            "rooms": [rng.maybe(generate_room()) for _ in range(rng.randrange(4))],
            "amenities": [
                rng.maybe(generate_amenity()) for _ in range(rng.randrange(6))
            ],
        }
        for index, hotel_id in enumerate(HOTEL_IDS)
    ]


def _generate_bills_and_lines(rng: RandomDataGenerator) -> tuple[Rows, Rows]:
    bills = [
        {
            "id": bill_id,
            "transaction_date": rng.choice(TIMES),
            "customer_id": rng.skewed(CUSTOMER_IDS),
            "hotel_id": rng.skewed(HOTEL_IDS),
            "amount": rng.money(),
            "payment_method": rng.choice(
                ["American", "Discover", "Discover ", "AMERICAN", "Cash", ""]
            ),
            "payment_card_stub": rng.maybe("xxxx-0000"),
        }
        for bill_id in BILL_IDS
    ]
    bills[0] |= {
        "transaction_date": datetime(2023, 1, 1),
        "customer_id": 7,
        "hotel_id": 0,
    }
    lines = [
        {
            "id": 3 * index,
            "transaction_id": rng.skewed(BILL_IDS),
            "description": rng.choice(CHARGES) if index % 9 else f"one-off {index}",
            "amount_per": rng.money(),
            "quantity": rng.choice([1, 1, 1, 3, 0, -1]),
        }
        for index in range(700)
    ]
    lines[5] |= {"amount_per": Decimal("99999999.99"), "quantity": 100_000}
    return bills, lines


def _generate_paychecks(rng: RandomDataGenerator) -> Rows:
    return [
        {
            "id": paycheck_id,
            "employee_id": rng.skewed(range(7)),
            "property_id": rng.skewed(HOTEL_IDS),
            "pay_period_start": rng.choice(DAYS),
            "pay_period_end": date(2024, 3, 10),
            "pay_date": rng.choice(DAYS),
            "hours_regular": Decimal(rng.choice(["80.10", "336.00", "-1.00"])),
            "hours_overtime": Decimal(rng.choice(["0.00", "0.01"])),
            "gross_pay": rng.choices(
                [2500, 3500, 3000, -2500, 2**31 - 1], [9, 9, 9, 3, 1]
            )[0],
            **dict.fromkeys(
                ["federal_tax", "state_tax", "social_security", "medicare"],
                rng.choice([100, 2**31 - 1]),
            ),
            "net_pay": 2100,
        }
        for paycheck_id in range(90)
    ]


def _generate_receipts(rng: RandomDataGenerator) -> Rows:
    def generate_line_item() -> dict[str, Any]:
        quantity = rng.choice([1, 2, 5, 0, -1, None])
        return {
            "description": rng.choice(GIFTS),
            "amount_per": rng.choice(DOUBLES),
            "quantity": quantity,
        }

    receipts = [
        {
            "doc_id": doc_id,
            "id": rng.maybe(doc_id // 2),
            "store_id": rng.maybe(rng.skewed(range(9))),
            "customer_id": rng.maybe(rng.choice(range(32))),
            "sold_at": rng.maybe(rng.choice(TIMES)),
            "total": rng.choice(DOUBLES),
            "payment": rng.maybe(
                {"method": rng.maybe("tap"), "status": rng.maybe("returned")}
            ),
            "line_items": rng.maybe(
                [rng.maybe(generate_line_item()) for _ in range(rng.randrange(5))]
            ),
        }
        for doc_id in range(400)
    ]
    return receipts + [
        receipts[rng.choice([11, 11, rng.randrange(400)])] for _ in range(200)
    ]


def _generate_run_log(rng: RandomDataGenerator) -> Rows:
    metric_columns = ["records_processed", "records_rejected", "rows_loaded", "max_id"]
    metric_columns += ["records_checked", "records_passed", "records_failed"]
    return [
        {
            "entry_id": entry_id,
            "run_id": rng.skewed(range(40)),
            "kind": rng.choice(
                ["start", "end", "load", "validation", "validation", "Start"]
            ),
            "logged_at": rng.choice(TIMES),
            "job_name": rng.choice(["nightly", "hourly", None]),
            "status": rng.choice(["Success", "Failure", None]),
            "notes": rng.choice(["", " ", "two\nlines", f"note {entry_id}", None]),
            "source_table": rng.choice(["transact", "Transact", "payroll", None]),
            "target_table": rng.choice(["fact", "dim", "", None]),
            "max_date": rng.choice([None, rng.choice(TIMES)]),
            "rule_name": rng.choice(
                ["nulls", "Nulls", "keys", f"rare {entry_id % 20}", None]
            ),
            **{column: rng.choice([0, 1, 3, 9, None]) for column in metric_columns},
        }
        for entry_id in range(300)
    ]
