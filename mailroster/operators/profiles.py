"""Enrich buyers and subscribers with account and address book data."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mailroster.functions.customers import account_id, has_account
from mailroster.functions.text import is_marketplace
from mailroster.operators.joins import lookup
from mailroster.schemas import SHOP_EMAIL


def exclude_marketplace_accounts(accounts: DataFrame, domain: str) -> DataFrame:
    """Drop accounts with a marketplace relay address, no email, or the guest id."""
    return accounts.filter(has_account() & ~is_marketplace(SHOP_EMAIL, domain))


def buyer_accounts(buyers: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add the account's registration time, gender and birth date. Buyers without an account are dropped."""
    details = accounts.select(
        "customers_id", "customers_date_added", "customers_gender", "customers_dob"
    )
    return buyers.drop("customers_gender").join(details, "customers_id")


def default_addresses(
    accounts: DataFrame, addresses: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each account to its default address, provided the address belongs to the same customer."""
    defaults = accounts.withColumnRenamed(
        "customers_default_address_id", "address_book_id"
    )
    return defaults.join(addresses, ["customers_id", "address_book_id"], how)


def country_names(addresses: DataFrame, countries: DataFrame) -> DataFrame:
    """Add ``countries_id`` and ``countries_name``; both are null where the country is unknown."""
    return addresses.join(
        countries, addresses["entry_country_id"] == countries["countries_id"], "left"
    )


def subscriber_profiles(subscribers: DataFrame, profiles: DataFrame) -> DataFrame:
    """Add gender, company and postal address from ``profiles``; all are null if no profile matches."""
    details = profiles.selectExpr(
        "customers_id AS account_id",
        "customers_gender",
        "entry_company",
        "entry_street_address",
        "entry_postcode",
        "entry_city",
        "countries_name",
    )
    keyed = subscribers.withColumn("account_id", account_id())
    return lookup(keyed, details, "account_id", scatter_by=SHOP_EMAIL).drop(
        "account_id"
    )
