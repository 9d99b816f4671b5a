"""A shop dataset small enough to compute expected results by hand. All people and addresses are synthetic."""

from datetime import date, datetime
from decimal import Decimal

from mailroster.schemas import ITEM

ANNA = "anna@example.test"
BEN = "ben@example.test"
DORA = "dora@example.test"
GUEST = "guest@example.test"
RELAY_ACCOUNT = "x3@marketplace.amazon.de.test"
RELAY_ORDER = "o400@marketplace.amazon.de.test"
TEA = (1, "Tea", Decimal("9.9"))
CUP = (2, "Cup", Decimal("4.5"))
POT = (3, "Pot", Decimal("20"))


def item(
    order_id: int, product: tuple, quantity: int = 1, source: str | None = "Demo"
) -> dict:
    return dict(
        zip(ITEM.names, (order_id, *product, "EUR", quantity, source), strict=True)
    )


def _make_datetime(month: int, day: int) -> datetime:
    return datetime(2021, month, day, 10)


SMALL_SHOP = {
    "shop_customers": [
        (1, ANNA, "f", date(1990, 5, 1), datetime(2020, 1, 1), 11),
        (2, BEN, "m", date(1985, 2, 3), datetime(2020, 1, 2), 99),
        (3, RELAY_ACCOUNT, "m", None, datetime(2020, 1, 3), 31),
        (4, DORA, "f", None, None, None),
        (5, None, "f", None, datetime(2020, 1, 5), None),
    ],
    "shop_address_book": [
        (11, 1, "Acme", "Ring 1", "01067", "Dresden", 81),
        (12, 1, None, "Depot 9", "99999", "Elsewhere", 81),
        (31, 3, "Hidden", "Weg 3", "10115", "Berlin", 81),
    ],
    "shop_countries": [(81, "Germany")],
    "shop_orders": [
        (
            100,
            1,
            ANNA,
            "Anna",
            "Müller",
            "x",
            "Alt 1",
            "Köln",
            "50667",
            "Germany",
            _make_datetime(1, 1),
            8,
        ),
        (
            101,
            1,
            ANNA,
            "Anna",
            "Müller",
            "x",
            "Ring 1",
            "Dresden",
            "01067",
            "Germany",
            _make_datetime(2, 1),
            3,
        ),
        (
            200,
            2,
            BEN,
            "Ben",
            "Roth",
            "x",
            "Weg 2",
            "Hamburg",
            "20095",
            "Germany",
            _make_datetime(1, 2),
            8,
        ),
        (
            201,
            2,
            BEN,
            "Ben",
            "Roth",
            "x",
            "Weg 2",
            "Hamburg",
            "20095",
            "Germany",
            _make_datetime(1, 3),
            None,
        ),
        (
            300,
            3,
            RELAY_ACCOUNT,
            "Xa",
            "Ver",
            "x",
            "Weg 3",
            "Berlin",
            "10115",
            "Germany",
            _make_datetime(1, 4),
            3,
        ),
        (
            400,
            4,
            RELAY_ORDER,
            "Dora",
            "Lang",
            "x",
            "Weg 4",
            "Leipzig",
            "04109",
            "Germany",
            _make_datetime(1, 5),
            8,
        ),
        (
            401,
            4,
            DORA,
            "Dora",
            "Lang",
            "x",
            "Weg 4",
            "Leipzig",
            "04109",
            "Germany",
            _make_datetime(1, 6),
            1,
        ),
        (
            500,
            5,
            "eva@example.test",
            "Eva",
            "Kurz",
            "x",
            "Weg 5",
            "Bremen",
            "28195",
            "Germany",
            _make_datetime(1, 7),
            3,
        ),
        (
            600,
            6,
            "gone@example.test",
            "Gil",
            "Fort",
            "x",
            "Weg 6",
            "Kiel",
            "24103",
            "Germany",
            _make_datetime(1, 8),
            3,
        ),
        (
            700,
            0,
            "walkin@example.test",
            "Wal",
            "Kin",
            "x",
            "Weg 7",
            "Bonn",
            "53111",
            "Germany",
            _make_datetime(1, 9),
            3,
        ),
    ],
    "shop_orders_products": [
        (100, *CUP, 2),
        (100, *TEA, 1),
        (101, *POT, 1),
        (200, *TEA, 3),
        (300, *TEA, 1),
        (400, *CUP, 1),
        (500, *CUP, 1),
        (600, *CUP, 1),
        (700, *POT, 1),
    ],
    "shop_newsletter_recipients": [
        (1, ANNA, "Anna", "Müller", datetime(2022, 1, 1), 1),
        (2, BEN, "Ben", "Roth", datetime(2022, 1, 2), 1),
        (3, RELAY_ACCOUNT, "Xa", "Ver", datetime(2022, 1, 3), 1),
        (4, DORA, "Dora", "Lang", datetime(2022, 1, 4), 0),
        (0, GUEST, "Gus", "Gast", datetime(2022, 1, 5), 1),
    ],
    "group_receivers": [
        {
            "group_id": "g1",
            "email": ANNA,
            "source": "Form",
            "attributes": {"firstname": "Anni"},
        },
        {"group_id": "g1", "email": "stale@example.test", "orders": [item(700, POT)]},
        {"group_id": "g2", "email": BEN, "active": True},
    ],
}


def make_shop_with_purchases(num_items: int) -> dict[str, list]:
    """Return the small shop dataset with Anna purchasing product IDs 0 to ``num_items - 1``, in that order."""
    order_lines = [
        (100 + 2 * product_id // num_items, product_id, "Tea", Decimal(1), 1)
        for product_id in reversed(range(num_items))
    ]
    return SMALL_SHOP | {"shop_orders_products": order_lines}
