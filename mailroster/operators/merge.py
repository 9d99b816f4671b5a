"""Deduplicate receivers by email and upsert them into a stored group.

Both operations apply rows in the same order: the stored row, then buyers, then subscribers. Each field
and attribute takes the last non-null value, and the last non-empty item list replaces any earlier one.
Values are never cleared and rows are never deleted. Emails are matched exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit

from mailroster.config import InvalidSettings, SyncConfig
from mailroster.functions.text import is_blank, is_not_blank
from mailroster.operators.audiences import BUYER, SUBSCRIBER
from mailroster.operators.item_lists import list_summary_columns, with_item_lists
from mailroster.schemas import ATTRIBUTES, GROUP_RECEIVER, SCALAR_FIELDS
from mailroster.sources.tables import Shop

_MERGE_ORDER = (f"audience = '{SUBSCRIBER}'", "registered", "customers_id")


class Export(NamedTuple):
    """The ``built`` rows (``audience``, ``customers_id``, ``email``) and the ``receivers`` to send for them."""

    built: DataFrame
    receivers: DataFrame


def collapse_receivers(receivers: DataFrame, extra: Sequence[Column] = ()) -> DataFrame:
    """Merge receivers into one row per non-blank email, with ``buyer_rows`` and ``subscriber_rows`` counts.

    Each field is aggregated separately, so partial aggregation reduces a heavily duplicated email to one
    row per task before the shuffle. ``extra`` aggregates are appended to the output columns. Merging each
    audience first and then merging the outputs gives the same result.
    """

    def get_sort_keys(field: str) -> Sequence[str]:
        # Tied rows are simultaneous subscriptions by the same customer and differ only by name.
        return (
            (*_MERGE_ORDER, "attributes.firstname")
            if field == "attributes.lastname"
            else _MERGE_ORDER
        )

    count_template = (
        "sum({0}_rows)"
        if "buyer_rows" in receivers.columns
        else "count_if(audience = '{0}')"
    )
    counts = (
        expr(f"{count_template.format(name)} AS {name}_rows")
        for name in (BUYER, SUBSCRIBER)
    )
    fields = merge_aggregates(get_sort_keys, stubbed="list_stub" in receivers.columns)
    return (
        receivers.filter(is_not_blank("email"))
        .groupBy("email")
        .agg(*counts, *fields, *extra)
    )


def merge_aggregates(
    get_sort_keys: Callable[[str], Sequence[str]], stubbed: bool = False
) -> list[Column]:
    """Build the aggregate expressions that merge receivers' scalar fields, attributes and item lists.

    ``get_sort_keys`` returns the SQL expressions that define the merge order for a field. Ties are
    resolved by taking the greatest value. Set ``stubbed`` if the rows have a ``list_stub`` column.
    """

    def last_non_null_sql(field: str) -> str:
        sort_keys = ", ".join(get_sort_keys(field))
        return f"(max(struct({sort_keys}, {field} AS value)) FILTER (WHERE {field} IS NOT NULL)).value"

    list_columns = ("orders", "list_stub") if stubbed else ("orders",)
    has_items = (
        f"{has_items_sql()} OR list_stub IS NOT NULL" if stubbed else has_items_sql()
    )
    last_list = f"max(struct({', '.join((has_items, *get_sort_keys('orders'), *list_columns))}))"
    return [
        *(expr(f"{last_non_null_sql(name)} AS {name}") for name in SCALAR_FIELDS),
        expr(f"{_build_attributes_sql(last_non_null_sql)} AS attributes"),
        *(expr(f"{last_list}.{name} AS {name}") for name in list_columns),
    ]


def receivers_to_send(
    merged: DataFrame, shop: Shop, config: SyncConfig, bucketed: bool = False
) -> DataFrame:
    """Build the rows to upsert by adding item lists to all or part of the ``collapse_receivers`` output."""
    if config.literal:
        raise InvalidSettings(
            "literal mode is only for comparisons: a sync would give guests each other's purchases"
        )
    return with_item_lists(merged, shop, config, key="email", bucketed=bucketed)


def rejected_receivers(receivers: DataFrame, group_id: str) -> DataFrame:
    """Return a failed outcome for each receiver with a blank email."""
    return (
        receivers.filter(is_blank("email"))
        .select(lit(group_id).alias("group_id"), "email", "audience", "customers_id")
        .selectExpr("*", "'none' AS action", "false AS ok", "'blank email' AS error")
    )


def filter_by_group(stored: DataFrame, group_id: str) -> DataFrame:
    """Return the stored receivers in the given group."""
    return stored.filter(col("group_id") == group_id)


def lookup_receivers(
    receivers: DataFrame, stored: DataFrame, group_id: str
) -> DataFrame:
    """Add a ``found`` flag indicating whether the email exists in the group."""
    existing_emails = filter_by_group(stored, group_id).selectExpr(
        "email", "true AS found"
    )
    return receivers.join(existing_emails, "email", "left").fillna(False, "found")


def plan_upserts(receivers: DataFrame, stored: DataFrame, group_id: str) -> DataFrame:
    """Add ``action``: 'update' if the email exists in the group, else 'insert'. Other fields are not compared."""
    flagged = lookup_receivers(receivers, stored, group_id)
    return flagged.withColumn("action", expr("IF(found, 'update', 'insert')")).drop(
        "found"
    )


def merge_into_group(
    incoming: DataFrame,
    stored: DataFrame,
    group_id: str,
    how: str = "left",
    kept: str = "'keep'",
) -> DataFrame:
    """Merge incoming receivers, one per email, with their stored rows and add an ``action`` column.

    With ``how='full'``, the group's unmatched receivers are included unchanged; ``kept`` is the SQL
    expression for their action.
    """

    def coalesce_sql(field: str) -> str:
        return f"coalesce(new.{field}, old.{field})"

    joined = incoming.alias("new").join(
        filter_by_group(stored, group_id).alias("old"),
        expr("new.email = old.email"),
        how,
    )
    use_new_list = f"{has_items_sql('new.')} OR old.email IS NULL"
    merged = joined.selectExpr(
        *(f"{coalesce_sql(name)} AS {name}" for name in ("email", *SCALAR_FIELDS)),
        f"IF(new.email IS NULL, old.attributes, {_build_attributes_sql(coalesce_sql)}) AS attributes",
        f"IF({use_new_list}, new.orders, old.orders) AS orders",
        f"CASE WHEN old.email IS NULL THEN 'insert' WHEN new.email IS NULL THEN {kept} ELSE 'update' END AS action",
    )
    return merged.select(lit(group_id).alias("group_id"), "*")


def upsert_receivers(
    incoming: DataFrame, stored: DataFrame, group_id: str, kept: str = "'keep'"
) -> DataFrame:
    """Upsert receivers into one group and return all groups. The other groups are not shuffled."""
    other_groups = stored.filter(col("group_id") != group_id).selectExpr(
        *GROUP_RECEIVER.names, f"{kept} AS action"
    )
    return merge_into_group(incoming, stored, group_id, "full", kept).unionByName(
        other_groups
    )


def flatten(
    receivers: DataFrame, columns: Sequence[str], attributes: Sequence[str] = ATTRIBUTES
) -> DataFrame:
    """Flatten receivers for reporting into ``columns``, one column per attribute, and an item list summary."""
    with_summary = receivers.select("*", *list_summary_columns(receivers))
    attribute_columns = (f"attributes.{name}" for name in attributes)
    return with_summary.selectExpr(
        *columns, *attribute_columns, "item_count", "first_order_id", "last_order_id"
    )


def has_items_sql(prefix: str = "") -> str:
    """Return a SQL predicate for a non-empty item list. ``prefix`` is a column qualifier such as 'new.'."""
    return f"coalesce(array_size({prefix}orders), 0) > 0"


def _build_attributes_sql(merge_fn: Callable[[str], str]) -> str:
    fields = (f"{merge_fn(f'attributes.{name}')} AS {name}" for name in ATTRIBUTES)
    return f"struct({', '.join(fields)})"
