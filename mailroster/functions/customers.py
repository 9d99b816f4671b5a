"""Column expressions that distinguish account holders from guests."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from mailroster.config import GUEST_ID


def has_account() -> Column:
    """Return whether ``customers_id`` identifies a registered customer. A null id returns null."""
    return expr(f"customers_id != {GUEST_ID}")


def is_guest() -> Column:
    """Return whether ``customers_id`` is null or the shared guest id."""
    return expr(f"customers_id IS NULL OR customers_id = {GUEST_ID}")


def account_id() -> Column:
    """Return ``customers_id`` as a join key that is null for guests, so they never match."""
    return expr(f"nullif(customers_id, {GUEST_ID})")
