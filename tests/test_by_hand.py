"""Test jobs on small synthetic inputs against hand-computed results for nulls, ties, letter case and guests."""

from datetime import date, datetime
from decimal import Decimal
from typing import NamedTuple

import pytest

from mailroster.jobs import discover_jobs
from tests.small_shop import (
    ANNA,
    BEN,
    DORA,
    GUEST,
    RELAY_ACCOUNT,
    RELAY_ORDER,
    SMALL_SHOP,
    TEA,
)
from tests.support import run_jobs, sort_rows, write_tables

ORDERS = "shop_orders"
LINES = "shop_orders_products"
ACCOUNTS = "shop_customers"
SUBSCRIPTIONS = "shop_newsletter_recipients"
STORED = "group_receivers"
CALLS = "service_calls"
JAN, FEB, MAR, APR = (datetime(2021, month, 1) for month in range(1, 5))


class Case(NamedTuple):
    tables: dict[str, list]
    columns: str
    rows: list[tuple]


def order(
    order_id,
    customer_id,
    purchased_at=JAN,
    status=3,
    email=None,
    city=None,
    country=None,
):
    return (
        order_id,
        customer_id,
        email,
        None,
        None,
        None,
        None,
        city,
        None,
        country,
        purchased_at,
        status,
    )


def line(order_id, product_id=1, price=1, quantity=1):
    return order_id, product_id, "Tea", price and Decimal(price), quantity


def entry(customer_id, email, added_at=JAN, status=1):
    return customer_id, email, None, None, added_at, status


def stored(email, group_id="g1", **fields):
    return {"group_id": group_id, "email": email, **fields}


def minute(offset):
    return JAN.replace(minute=offset)


def call(
    call_id, status, sent_minute=0, email="a", kind="insert", group_id="g1", body=None
):
    return call_id, 1, group_id, email, kind, minute(sent_minute), status, body, 1.0


def make_small_shop(**extra_rows):
    return {
        name: SMALL_SHOP.get(name, []) + extra_rows.get(name, [])
        for name in SMALL_SHOP | extra_rows
    }


def step(columns, *rows):
    return Case(
        SMALL_SHOP, columns, [row if isinstance(row, tuple) else (row,) for row in rows]
    )


ERROR_MESSAGES_BY_BODY = {
    '{"error":{"code":1,"code":2,"message":"x"}}': "x",
    ' {"error":{"message":"\\u00fc\\n"}} ': "ü\n",
    '{"error":{"message":"5"}}': "5",
    '{"error":{"message":5}}': None,
    '{"error":{"message":"x"}},"reached":true}': None,
    '{"error":{"message":"raw\nbreak"}}': None,
}

CASES = {
    "buyers_without_marketplace_orders": Case(
        make_small_shop(
            shop_orders=[order(399, 4, None)],
            shop_orders_products=[line(399), (401, *TEA, 2)],
        ),
        "customers_id email order_id order_count filtered_orders",
        [(1, ANNA, 100, 1, 0), (2, BEN, 200, 0, 0), (4, DORA, 401, 2, 2)],
    ),
    "migration_differences": step(
        "email field former_value corrected_value",
        (ANNA, "nachname", "Anna", "Müller"),
        (ANNA, "vorname", "MÃ¼ller", "Anna"),
        (ANNA, "ort", "KÃ¶ln", "Köln"),
        (ANNA, "street", "Alt 1", "Ring 1"),
        (ANNA, "zip", "50667", "01067"),
        (ANNA, "city", None, "Dresden"),
        (BEN, "nachname", "Ben", "Roth"),
        (BEN, "vorname", "Roth", "Ben"),
        (RELAY_ORDER, "nachname", "Dora", "Lang"),
        (RELAY_ORDER, "vorname", "Lang", "Dora"),
        (GUEST, "item_count", "1", "0"),
    ),
    "stale_receivers": Case(
        make_small_shop(
            group_receivers=[
                stored(f" {BEN.upper()}"),
                stored(DORA),
                stored("WALKIN@example.test"),
            ]
        ),
        "reason",
        [("not_confirmed",), ("respelled",), ("shop_contact",), ("unknown",)],
    ),
    "audience_overlap": Case(
        make_small_shop(
            group_receivers=[stored(" "), stored(BEN.upper())],
            shop_newsletter_recipients=[entry(9, GUEST)],
        ),
        "is_buyer is_subscriber is_stored emails",
        [(1, 1, 1, 1), (1, 1, 0, 1), (1, 0, 0, 1), (0, 1, 0, 2), (0, 0, 1, 2)],
    ),
    "buyers_without_consent": Case(
        make_small_shop(
            shop_newsletter_recipients=[
                entry(0, ANNA.upper(), datetime(2022, 1, 1), 2),
                entry(1, ANNA, None),
            ]
        ),
        "email consent since stored",
        [
            (ANNA, "unsubscribed", datetime(2022, 1, 1), True),
            (RELAY_ORDER, "never", None, False),
        ],
    ),
    "marketplace_leaks": Case(
        make_small_shop(
            group_receivers=[stored(RELAY_ORDER.upper(), "g2"), stored(RELAY_ACCOUNT)],
            shop_orders=[
                order(800, 1, None, email=RELAY_ORDER),
                order(801, 0, APR, email=RELAY_ORDER),
            ],
        ),
        "group_id order_count customers_id replacement_email",
        [("g1", 1, None, None), ("g2", 3, 4, DORA)],
    ),
    "email_variant_duplicates": Case(
        {
            STORED: [
                stored(" a", active=False),
                stored("a", registered=5),
                stored("A", registered=5),
                stored("a", "g2"),
            ]
        },
        "email set_size survivor_email is_survivor any_inactive",
        [
            (" a", 3, "A", False, True),
            ("A", 3, "A", True, True),
            ("a", 3, "A", False, True),
        ],
    ),
    "attribute_completeness": Case(
        {
            STORED: [
                stored("x"),
                *(
                    stored(str(n), attributes={"zip": value})
                    for n, value in enumerate("bbBBa  ")
                ),
            ]
        },
        "receivers filled fill_rate distinct_values top_value top_count",
        [(8, 5, 0.625, 3, "B", 2)] + [(8, 0, 0, 0, None, 0)] * 12,
    ),
    "audience_funnel": Case(
        make_small_shop(shop_orders=[order(800, 7), order(801, None)]),
        "audience outcome share",
        [("buyer", "active", 0.25)]
        + [
            ("buyer", name, 0.125)
            for name in (
                "guest",
                "no_lines",
                "no_account",
                "null_account_email",
                "inactive",
            )
        ]
        + [
            ("buyer", "marketplace_account", 0.125),
            ("subscriber", "marketplace_account", 0.2),
        ]
        + [
            ("subscriber", name, 0.2)
            for name in ("not_confirmed", "guest", "no_default_address", "full_profile")
        ],
    ),
    "audience_conflicts": Case(
        make_small_shop(
            shop_newsletter_recipients=[
                (0, BEN, " BEN ", "Rot", JAN, 1),
                (0, BEN, "", None, JAN, 1),
            ]
        ),
        "field distinct_values buyer_values subscriber_values least_value greatest_value",
        [
            ("city", 2, 1, 1, "dresden", "köln"),
            ("lastname", 2, 1, 2, "rot", "roth"),
            ("street", 2, 1, 1, "alt 1", "ring 1"),
            ("zip", 2, 1, 1, "01067", "50667"),
        ],
    ),
    "domain_typo_suggestions": Case(
        {
            SUBSCRIPTIONS: [
                entry(0, f"{n}@{domain}")
                for n in range(10)
                for domain in ("post.test", "past.test")
            ]
            + [
                entry(0, email)
                for email in (
                    "a@pst.test",
                    " A@PST.test",
                    "a@psot.test",
                    "a@pos.test",
                    "b@pos.test",
                )
            ]
        },
        "domain addresses suggestion suggestion_addresses",
        [("pst.test", 1, "past.test", 10)],
    ),
    "outdated_buyer_contacts": Case(
        make_small_shop(
            shop_orders=[
                order(800, 2, APR, 8, RELAY_ORDER, " HAMBURG"),
                order(801, 1, None, email="x"),
            ]
        ),
        "customers_id latest_order_id email_outdated postal_outdated",
        [(1, 101, False, True), (4, 401, True, False)],
    ),
    "customer_contact_history": Case(
        {
            ORDERS: [
                order(1, 1, JAN, email="a"),
                order(2, 1, FEB, 8, " A", ""),
                order(3, 1, MAR, email="b"),
            ]
            + [order(4, 1, MAR, email="a"), order(5, 1, None, email="c"), order(6, 0)]
        },
        "version email valid_from valid_to order_count",
        [(1, "a", JAN, MAR, 2), (2, "b", MAR, MAR, 1), (3, "a", MAR, None, 1)],
    ),
    "guest_history_by_email": Case(
        {
            SUBSCRIPTIONS: [
                entry(0, "a"),
                entry(None, " A"),
                entry(0, "b"),
                entry(1, "c"),
                entry(0, "d", status=0),
            ],
            ORDERS: [order(1, 0, JAN, 8, "A"), order(2, None, None, 3, "a")]
            + [order(3, 1, FEB, 3, "a"), order(4, 0, FEB, 3, "a")],
            LINES: [line(1, price=2, quantity=3)] * 2 + [line(2, price=None), line(3)],
        },
        "address order_count item_count spend first_order_id last_order_id",
        [("a", 2, 3, 12, 2, 1), ("b", 0, 0, 0, None, None)],
    ),
    "classify_responses": Case(
        {
            CALLS: [
                call(n, 300, body=body) for n, body in enumerate(ERROR_MESSAGES_BY_BODY)
            ]
            * 2
            + [call(8, 299, body="x"), call(9, None)]
        },
        "ok error",
        [(False, message or body) for body, message in ERROR_MESSAGES_BY_BODY.items()]
        + [(True, None), (False, None)],
    ),
    "retry_outbox": Case(
        make_small_shop(
            service_calls=[
                call(1, 503, email=ANNA),
                call(2, 400, email=BEN),
                call(3, None, email="left"),
            ]
            + [
                call(4, 503, email=GUEST),
                call(5, 200, email=GUEST),
                call(6, 503, email="unknown"),
            ],
            shop_newsletter_recipients=[entry(0, "LEFT", None, 2)],
        ),
        "email active deactivated item_count",
        [(ANNA, True, 0, 3), ("left", False, 1_700_000_000, 0)],
    ),
    "service_outages": Case(
        {
            CALLS: [
                call(1, 429),
                *[call(2, 404, 4)] * 2,
                call(3, None, 5, None),
                call(4, 500, 9, "A"),
            ]
            + [call(5, 500, 15), call(6, 500, 20), call(7, 200, 20), call(8, 499, 20)]
        },
        "outage_start outage_end calls faults receivers_hit",
        [(minute(0), minute(10), 4, 3, 2), (minute(15), minute(20), 1, 1, 1)],
    ),
    "subscription_sync_lag": Case(
        {
            SUBSCRIPTIONS: [entry(0, "a", minute(n)) for n in (0, 1, 1, 5, 6)]
            + [entry(0, "A", minute(2))],
            CALLS: [
                call(1, 200, 1, kind="lookup"),
                call(2, 500, 2),
                call(3, 200, 3, group_id="g2"),
                call(4, 204, 5),
            ],
        },
        "date_added lag_seconds",
        [(minute(1), 240), (minute(2), None), (minute(5), 0), (minute(6), None)],
    ),
    "rfm_segments": Case(
        {
            SUBSCRIPTIONS: [
                entry(customer_id, "a") for customer_id in (0, 1, 1, 2, 3, 4)
            ],
            ORDERS: [
                order(1, 1),
                order(2, 2),
                order(3, 3),
                order(4, 3, FEB),
                order(5, 4, status=8),
                order(6, 0),
            ],
            LINES: [line(1, price=5), line(2, price=-1)],
        },
        "customers_id spend r_score f_score m_score",
        [(1, 5, 1, 1, 4), (2, -1, 1, 1, 1), (3, 0, 4, 4, 2)],
    ),
    "winback_audience": Case(
        {
            SUBSCRIPTIONS: [
                entry(1, "a"),
                entry(1, "a"),
                entry(1, " "),
                entry(2, "b"),
                entry(3, "c"),
            ],
            ORDERS: [
                order(1, 1),
                order(2, 1, FEB),
                order(3, 1, datetime(2023, 1, 1), 8),
            ]
            + [
                order(4, 2),
                order(5, 2, datetime(2022, 11, 15)),
                order(6, 3),
                order(7, 3, None),
            ],
            LINES: [
                line(1, 9),
                line(1, 9),
                line(2, 7),
                line(3, 9),
                line(1, None),
                line(2, None),
            ],
        },
        "email order_count last_purchase favourite_product_id",
        [("a", 2, FEB, 7)],
    ),
    "audience_growth": Case(
        {
            SUBSCRIPTIONS: [entry(0, "a"), entry(0, "A", MAR), entry(0, "a", MAR, 2)]
            + [entry(0, "b", APR), entry(0, "c", None)]
        },
        "month confirmed gained lost",
        [
            (JAN.date(), 1, 1, 0),
            (FEB.date(), 1, 0, 0),
            (MAR.date(), 0, 0, 1),
            (APR.date(), 1, 1, 0),
        ],
    ),
    "signup_cohort_purchases": Case(
        {
            SUBSCRIPTIONS: [
                entry(1, "a"),
                entry(1, "a", MAR),
                entry(2, "b", minute(1)),
                entry(0, "c"),
            ],
            ORDERS: [order(1, 1), order(2, 2), order(3, 1, MAR), order(4, 1, MAR)]
            + [order(5, 2, MAR), order(6, 2, FEB, 8)],
        },
        "months_since cohort_size buyers first_time_buyers buyer_share",
        [(0, 2, 1, 1, 0.5), (2, 2, 2, 1, 1)],
    ),
    "audience_revenue_rollup": Case(
        {
            SUBSCRIPTIONS: [entry(1, "a"), entry(1, "a"), entry(0, "b")],
            ORDERS: [
                order(1, 1, country=" DE"),
                order(2, 1, None),
                order(3, 0),
                order(4, None),
                order(5, 1, status=8),
            ],
            LINES: [line(1, price=2)] * 2 + [line(3), line(5)],
        },
        "audience country year order_count customers revenue",
        [(None, None, None, 4, 1, 5)]
        + [
            ("subscriber", *dims, 1, 1, 4)
            for dims in ((None, None), ("de", None), ("de", 2021))
        ]
        + [("customer", *dims, 1, 1, 0) for dims in ((None, None), ("", None), ("", 0))]
        + [
            ("guest", *dims, 2, 0, 1) for dims in ((None, None), ("", None), ("", 2021))
        ],
    ),
    "delivery_consent_audit": Case(
        {
            SUBSCRIPTIONS: [
                entry(0, " A", minute(1)),
                entry(0, "a", minute(3)),
                entry(0, "a", minute(3), 2),
            ]
            + [entry(0, "b", None, None), entry(0, "")],
            CALLS: [call(n, 200, n) for n in (0, 1, 1, 3)]
            + [call(4, 200, 0, "b"), call(5, 200, 0, ""), call(6, 500)],
            "erasure_requests": [(1, "A", minute(3)), (2, "b", None), (3, "", None)],
        },
        "call_id consent since after_erasure",
        [
            (0, "never", None, False),
            (1, "confirmed", minute(1), False),
            (3, "unsubscribed", minute(3), True),
        ]
        + [(4, "unconfirmed", None, True), (5, "never", None, False)],
    ),
    "personal_data_report": Case(
        make_small_shop(
            erasure_requests=[
                (1, DORA.upper(), None),
                (2, DORA, JAN),
                (3, " ", JAN),
                (4, GUEST, JAN),
            ]
        ),
        "address table_name row_count other_addresses",
        [(DORA, ACCOUNTS, 1, 0), (DORA, ORDERS, 2, 1), (DORA, LINES, 1, 0)]
        + [(DORA, SUBSCRIPTIONS, 1, 0), (GUEST, SUBSCRIPTIONS, 1, 0)],
    ),
    "import_service_optouts": Case(
        SMALL_SHOP
        | {
            STORED: [
                stored(email, active=False, deactivated=1_641_200_000)
                for email in (ANNA, BEN, GUEST, " X")
            ]
            + [
                stored(RELAY_ORDER, active=False, deactivated=1),
                stored("y", active=False, deactivated=0),
            ]
        },
        "address opted_out withdrawn_rows exported_as_buyer",
        [(ANNA, 1_641_200_000, 1, True), ("x", 1_641_200_000, 0, False)],
    ),
    "exclude_marketplace_orders": step(
        "orders_id", 100, 101, 200, 201, 401, 500, 600, 700
    ),
    "exclude_marketplace_accounts": step("customers_id", 1, 2, 4),
    "representative_line": step(
        "orders_id products_id", *zip(range(100, 800, 100), (1, 1, 1, 2, 2, 2, 3))
    ),
    "order_buyers": step(
        "customers_id orders_id", (0, 700), *((n, 100 * n) for n in range(1, 7))
    ),
    "buyer_accounts": step(
        "customers_gender customers_dob",
        ("f", date(1990, 5, 1)),
        ("m", date(1985, 2, 3)),
        ("f", None),
    ),
    "non_canceled_orders": step("orders_id", 101, 300, 401, 500, 600, 700),
    "order_counts": step(
        "customers_id order_count", *((n, 1) for n in (0, 1, 3, 4, 5, 6))
    ),
    "buyer_order_counts": step("customers_id order_count", (1, 1), (2, 0), (4, 1)),
    "buyer_activation": step(
        "customers_id active deactivated",
        (1, True, 0),
        (2, False, 1_700_000_000),
        (4, True, 0),
    ),
    "buyer_attributes": step(
        "nachname zip city",
        ("Müller", "50667", None),
        ("Roth", "20095", None),
        ("Lang", "04109", None),
    ),
    "confirmed_subscribers": step("customers_id", 0, 1, 2, 3),
    "default_addresses": step("customers_id entry_city", (1, "Dresden")),
    "country_names": Case(
        make_small_shop(shop_address_book=[(40, 4, None, None, None, None, 82)]),
        "address_book_id countries_name",
        [(11, "Germany"), (12, "Germany"), (31, "Germany"), (40, None)],
    ),
    "subscriber_profiles": step(
        "customers_id customers_gender", (0, None), (1, "f"), (2, None), (3, None)
    ),
    "order_lines": step("orders_id", 100, 100, 101, 200, 300, 400, 500, 600, 700),
    "order_items": step(
        "amount currency source",
        *((amount, "EUR", "Demo") for amount in [1] * 7 + [2, 3]),
    ),
    "subscriber_orders": step(
        "item_count last_order_id", (0, None), (3, 101), (1, 200), (1, 300)
    ),
    "subscriber_activation": step(
        "activated", *(1_640_995_200 + 86_400 * days for days in (0, 1, 2, 4))
    ),
    "subscriber_attributes": step(
        "firstname company",
        ("Anna", "Acme"),
        ("Ben", None),
        ("Xa", None),
        ("Gus", None),
    ),
    "union_audiences": step(
        "audience customers_id",
        *(("buyer", n) for n in (1, 2, 4)),
        *(("subscriber", n) for n in range(4)),
    ),
    "lookup_receivers": step(
        "email found",
        (ANNA, True),
        *((e, False) for e in (BEN, GUEST, RELAY_ACCOUNT, RELAY_ORDER)),
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory, selected):
    def bind_case_tables(name, job):
        data_dir = write_tables(tmp_path_factory.mktemp(name), **CASES[name].tables)
        return lambda *_: job(spark, data_dir).select(CASES[name].columns.split())

    job_names = selected & CASES.keys()
    return run_jobs(
        spark,
        "",
        {
            name: bind_case_tables(name, job)
            for name, job in discover_jobs().items()
            if name in job_names
        },
    )


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(results, name):
    actual = (tuple(row.values()) for row in results[name].result().to_pylist())
    assert sort_rows(actual) == sort_rows(CASES[name].rows)
