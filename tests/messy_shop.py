"""Randomly generated test tables with frequent data quality issues.

Values come from small pools, so ties, duplicates and orphaned foreign keys are common. Keys are skewed: one hot key
of each kind holds about a third of the rows. All people, addresses and corrupted texts are synthetic.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from mailroster.schemas import ATTRIBUTES

EDGE_CASE_EMAILS = [
    *(
        "",
        "  ",
        "a@post.test",
        "A@Post.test",
        " a@post.test ",
        "a@post.test\n",
        "b+tag/ü ~*@post.test",
        "no-at",
    ),
    *(
        "two@at@post.test",
        ".dot@post.test",
        "c@post",
        "c@",
        "d@pest.test",
        "d@pos.test",
        "d@po🌿st.test",
    ),
    *(
        "m@marketplace.amazon.de.test",
        " M@MarketPlace.Amazon.DE.test",
        "n@marketplace.amazon.de.test",
    ),
]
EMAILS = [*EDGE_CASE_EMAILS, *(f"p{number}@post.test" for number in range(40))]
TEXTS = [
    "",
    " ",
    "Anna",
    " anna ",
    "Müller",
    "MÃ¼ller",
    "MÃ\x83Â¼ller",
    "Ã¼ß",
    "Ã¼€",
    'q"\\\n\t',
    "🌿",
    "Ａ",
    " ",
]
HTTP_STATUSES = [
    200,
    200,
    200,
    201,
    204,
    299,
    199,
    300,
    400,
    401,
    404,
    404,
    409,
    429,
    500,
    503,
]
RESPONSE_BODIES = [
    *(
        "",
        "{}",
        "<html>",
        '"text"',
        '{"error":"plain"}',
        '{"error":{"message":"f\\u00fcr \\"zip\\""}}',
    ),
    *(
        '{"error":{"message":""}}',
        '{"error":{"message":5}}',
        '{"error":{"message":null}}',
        '{"error":{"mess',
    ),
    *(
        '{"error":{"message":{"a":"b"}}}',
        '{"error":{"message":"x"}} tail',
        '{"error":{"message":"x"}}]',
    ),
    *(
        '{"error":{"message":"x"}}}',
        "{'error':{'message':'x'}}",
        '[{"error":{"message":"x"}}]',
    ),
]
TIMES = [
    *(
        datetime(2021, 3, 14, 2, 30),
        datetime(2021, 3, 28, 2, 30),
        datetime(2021, 10, 31, 2, 30, 0, 500),
    ),
    *(
        datetime(2022, 11, 14, 23, 59, 59),
        datetime(2022, 11, 15),
        datetime(2022, 12, 15),
        datetime(2023, 5, 1),
    ),
    *(
        datetime(2023, 10, 14, 23, 59, 59, 999_999),
        datetime(2023, 10, 15),
        datetime(2023, 11, 15),
    ),
]
RAW_TEXTS = [
    b"",
    b"abc",
    b"M\xfcller",
    b"M\xc3\xbcller",
    b"\x80\x9f",
    b"\xed\xa0\x80",
    b"\xc3",
    b"\xf0\x9f\x8c\xbf",
]
RAW_TIMES = [
    *(
        "2021-03-28 02:30:00",
        "0001-01-01 00:00:00",
        "1582-10-10 00:00:00",
        "1969-12-31 23:59:59",
        "13.12.2019",
        "",
    ),
    *(
        "0000-00-00 00:00:00",
        "0000-01-01 00:00:00",
        "2021-02-30 10:00:00",
        "2021-01-01 24:00:00",
    ),
    *(
        "2021-01-01 00:00:60",
        "2021-1-1 00:00:00",
        "2021-01-01 00:00:00\n",
        "2021-01-01T00:00:00",
    ),
]
RAW_NUMBERS = [
    "1",
    "-0",
    "007",
    "1.5",
    "1.23456",
    "1,5",
    " 2",
    "2\n",
    "999999999",
    "99999999999.9999",
    "1e3",
    "٣",
    "",
]


def generate_messy_tables(seed: int) -> dict[str, list]:
    """Generate rows for every table. Only primary keys are guaranteed to be valid."""
    rng = random.Random(seed)

    def pick(values, null_rate: float = 0.08, hot_value=None):
        if hot_value is not None and rng.random() < 1 / 3:
            return hot_value
        return None if rng.random() < null_rate else rng.choice(values)

    def add_duplicates(rows: list) -> list:
        rows = rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * 12
        return rng.sample(rows, len(rows))

    def pick_timestamp():
        regular_timestamp = datetime(2021, 1, 1) + timedelta(
            days=rng.randrange(0, 720, 9)
        )
        return pick(TIMES, 0.2) if rng.random() < 0.3 else regular_timestamp

    def pick_customer_id():
        return pick([0] * 6 + list(range(1, 60)), hot_value=7)

    def pick_email(customers_id=None):
        use_customer_email = customers_id and rng.random() < 0.6
        return (
            EMAILS[customers_id % len(EMAILS)]
            if use_customer_email
            else pick(EMAILS, hot_value="a@post.test")
        )

    def pick_texts(count: int) -> list:
        return [pick(TEXTS, hot_value="Anna") for _ in range(count)]

    def make_order_line() -> tuple:
        price = pick(
            [Decimal("1.5"), Decimal("-2"), Decimal(0), Decimal("99999999999.9999")]
        )
        orders_id = pick(range(1, 230), 0.03, hot_value=5)
        products_id = pick(range(14), hot_value=3)
        return (
            orders_id,
            products_id,
            *pick_texts(1),
            price,
            pick([1, 2, 0, -1, 2**31 - 1]),
        )

    def make_order(orders_id: int) -> tuple:
        customers_id = 7 if orders_id == 5 else pick_customer_id()
        return (
            orders_id,
            customers_id,
            pick_email(customers_id),
            *pick_texts(7),
            pick_timestamp(),
            pick([1, 3, 3, 4, 8, 99]),
        )

    def make_subscription() -> tuple:
        customers_id = pick_customer_id()
        return (
            customers_id,
            pick_email(customers_id),
            *pick_texts(2),
            pick_timestamp(),
            pick([1, 1, 1, 1, 0, 2, 3]),
        )

    def make_customer(customers_id: int) -> tuple:
        birth_date = pick(
            [
                date(1990, 11, 14),
                date(1990, 11, 15),
                date(1980, 12, 14),
                date(2000, 2, 29),
                date(2023, 11, 20),
            ]
        )
        default_address_id = pick([customers_id] * 5 + [1, 999])
        return (
            customers_id,
            pick_email(customers_id),
            *pick_texts(1),
            birth_date,
            pick_timestamp(),
            default_address_id,
        )

    def make_receiver(group_id: str, email: str) -> tuple:
        attributes = dict(zip(ATTRIBUTES, pick_texts(len(ATTRIBUTES)), strict=True))
        purchased_lines = rng.sample(order_lines, rng.randrange(9))
        items = [
            pick([(*line[:4], "EUR", line[4], "Demo")]) for line in purchased_lines
        ]
        scalar_fields = (
            *(pick([0, 5, 1_600_000_000]) for _ in range(3)),
            pick([True, False], 0.3),
            pick(["Demo", ""]),
        )
        return group_id, email, *scalar_fields, pick([attributes]), pick([items])

    def make_service_call(call_id: int) -> tuple:
        start_time = rng.choice(
            [datetime(2022, 3, 13, 2), datetime(2022, 3, 27, 2), datetime(2023, 10, 15)]
        )
        sent_at = start_time + timedelta(
            seconds=rng.randrange(0, 1500, 30), microseconds=rng.choice([0, 0, 0, 1])
        )
        call_type = rng.choice(
            ["lookup", "lookup", "lookup", "insert", "update", "login"]
        )
        status = (
            pick([500, 429])
            if sent_at.minute % 15 < 10 and rng.random() < 0.35
            else pick(HTTP_STATUSES)
        )
        elapsed = pick(
            [0.0, 1.5, 20.25, 3000.0, float("nan"), float("inf"), float("-inf")]
        )
        group_id = rng.choice(["g1", "g1", "g1", "g2"])
        return (
            call_id,
            rng.choice([1, 1, 2]),
            group_id,
            pick_email(),
            call_type,
            sent_at,
            status,
            pick(RESPONSE_BODIES),
            elapsed,
        )

    def make_legacy_line() -> tuple:
        first_name, last_name, street, city, country, product = (
            pick(RAW_TEXTS) for _ in range(6)
        )
        contact = (
            pick_customer_id(),
            pick_email(),
            first_name,
            last_name,
            street,
            city,
            "01067",
            country,
        )
        return (
            pick(range(9)),
            *contact,
            pick(RAW_TIMES),
            pick(range(9)),
            product,
            pick(RAW_NUMBERS),
            pick(RAW_NUMBERS),
        )

    order_lines = add_duplicates([make_order_line() for _ in range(420)])
    addresses = [
        (
            address_id,
            pick([address_id] * 6 + [2]),
            *pick_texts(4),
            pick([1, 1, 2, 3, 9]),
        )
        for address_id in range(55)
    ]
    failed_login_call = (
        0,
        9,
        "g1",
        None,
        "login",
        datetime(2023, 1, 1),
        401,
        None,
        1.0,
    )
    return {
        "shop_orders": [make_order(orders_id) for orders_id in range(1, 220)],
        "shop_orders_products": order_lines,
        "shop_customers": [make_customer(customers_id) for customers_id in range(52)],
        "shop_address_book": addresses,
        "shop_countries": [(1, "Ostland"), (2, "Ostland"), (3, None)],
        "shop_newsletter_recipients": add_duplicates(
            [make_subscription() for _ in range(220)]
        ),
        "shop_legacy_lines": add_duplicates([make_legacy_line() for _ in range(90)]),
        "group_receivers": [
            make_receiver(group_id, email)
            for group_id in ("g1", "g2", "G1", "")
            for email in [*EMAILS, " ", "P1@post.test", "left@post.test"]
            if rng.random() < 0.7
        ],
        "service_replies": [
            (
                email,
                pick(HTTP_STATUSES),
                pick(RESPONSE_BODIES),
                pick(HTTP_STATUSES),
                pick(RESPONSE_BODIES),
            )
            for email in rng.sample(EMAILS, 40)
        ],
        "service_calls": add_duplicates(
            [make_service_call(call_id) for call_id in range(1, 500)]
        )
        + [failed_login_call],
        "sync_settings": [
            (1, "g1", "true", "true", "true", "", "Demo"),
            (2, "it's new", "true", "TRUE", "true", "000000003", None),
            (3, "g2", "true", None, None, None, "Outlet"),
            (4, "g2", "true", "false", "false", "8", "Demo"),
            (5, "  ", "true", "true", "true", "8", "Demo"),
            (6, None, "true", "true", "true", "8", "Demo"),
            (7, "g1", "true", "true", "true", "8\n", "Demo"),
            (8, "g1", "true", "true", "true", "1234567890", "Demo"),
            (9, None, "True", "true", "true", "x", "Demo"),
        ],
        "erasure_requests": [
            (request_id, pick_email(), pick_timestamp()) for request_id in range(25)
        ],
    }
