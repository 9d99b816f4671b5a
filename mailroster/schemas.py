"""Schema definitions for the input tables and the receiver record."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BYTES = BinaryType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
MONEY = DecimalType(15, 4)
MONEY_TOTAL = DecimalType(38, 4)
LOCAL_TIME = TimestampNTZType()


def struct(**fields: DataType) -> StructType:
    """Build a struct type in which every field is nullable."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


# The attribute keys that the mailing group uses for each audience. The German ones mean last name
# (nachname), first name (vorname), gender (m__nnlich_weiblich, geschlecht), birth date
# (geburtsdatum) and city (ort).
BUYER_ATTRIBUTES = (
    "nachname",
    "vorname",
    "m__nnlich_weiblich",
    "geburtsdatum",
    "ort",
    "street",
    "zip",
    "country",
)
SUBSCRIBER_ATTRIBUTES = (
    "city",
    "street",
    "zip",
    "country",
    "firstname",
    "lastname",
    "geschlecht",
    "company",
)
ATTRIBUTES = tuple(dict.fromkeys(BUYER_ATTRIBUTES + SUBSCRIBER_ATTRIBUTES))

# A receiver's scalar fields: everything except its email, attributes and item list.
SCALAR_FIELDS = ("registered", "activated", "deactivated", "active", "source")
RECEIVER_KEY = ("group_id", "email")

# Name of the email column in every shop table that has one.
SHOP_EMAIL = "customers_email_address"

ITEM = struct(
    order_id=LONG,
    product_id=LONG,
    product=TEXT,
    price=MONEY,
    currency=TEXT,
    amount=INT,
    source=TEXT,
)
ITEMS = ArrayType(ITEM)

# The payload that the mailing service accepts. ``orders`` holds one item per order line.
PAYLOAD = struct(
    email=TEXT,
    registered=LONG,
    activated=LONG,
    deactivated=LONG,
    active=BOOLEAN,
    source=TEXT,
    attributes=struct(**dict.fromkeys(ATTRIBUTES, TEXT)),
    orders=ITEMS,
)
GROUP_RECEIVER = StructType([StructField("group_id", TEXT), *PAYLOAD])

SHOP_TABLES = {
    "shop_orders": struct(
        orders_id=LONG,
        customers_id=LONG,
        customers_email_address=TEXT,
        customers_firstname=TEXT,
        customers_lastname=TEXT,
        customers_gender=TEXT,
        customers_street_address=TEXT,
        customers_city=TEXT,
        customers_postcode=TEXT,
        customers_country=TEXT,
        date_purchased=LOCAL_TIME,
        orders_status=INT,
    ),
    "shop_orders_products": struct(
        orders_id=LONG,
        products_id=LONG,
        products_name=TEXT,
        products_price=MONEY,
        products_quantity=INT,
    ),
    "shop_customers": struct(
        customers_id=LONG,
        customers_email_address=TEXT,
        customers_gender=TEXT,
        customers_dob=DateType(),
        customers_date_added=LOCAL_TIME,
        customers_default_address_id=LONG,
    ),
    "shop_address_book": struct(
        address_book_id=LONG,
        customers_id=LONG,
        entry_company=TEXT,
        entry_street_address=TEXT,
        entry_postcode=TEXT,
        entry_city=TEXT,
        entry_country_id=LONG,
    ),
    "shop_newsletter_recipients": struct(
        customers_id=LONG,
        customers_email_address=TEXT,
        customers_firstname=TEXT,
        customers_lastname=TEXT,
        date_added=LOCAL_TIME,
        mail_status=INT,
    ),
    "shop_countries": struct(countries_id=LONG, countries_name=TEXT),
}

TABLES = {
    **SHOP_TABLES,
    "shop_legacy_lines": struct(
        orders_id=LONG,
        customers_id=LONG,
        customers_email_address=TEXT,
        customers_firstname=BYTES,
        customers_lastname=BYTES,
        customers_street_address=BYTES,
        customers_city=BYTES,
        customers_postcode=TEXT,
        customers_country=BYTES,
        date_purchased=TEXT,
        products_id=LONG,
        products_name=BYTES,
        products_price=TEXT,
        products_quantity=TEXT,
    ),
    "group_receivers": GROUP_RECEIVER,
    "service_replies": struct(
        email=TEXT,
        lookup_status=INT,
        lookup_body=TEXT,
        write_status=INT,
        write_body=TEXT,
    ),
    "service_calls": struct(
        call_id=LONG,
        run_id=LONG,
        group_id=TEXT,
        email=TEXT,
        call_kind=TEXT,
        sent_at=LOCAL_TIME,
        http_status=INT,
        body=TEXT,
        elapsed_ms=DoubleType(),
    ),
    "sync_settings": struct(
        settings_id=LONG,
        group_id=TEXT,
        enabled=TEXT,
        import_subscribers=TEXT,
        import_buyers=TEXT,
        canceled_order_status_id=TEXT,
        store_name=TEXT,
    ),
    "erasure_requests": struct(request_id=LONG, email=TEXT, requested_at=LOCAL_TIME),
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a table or has a different type."""
