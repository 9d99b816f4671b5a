"""Repair jobs for bad data that the shop's legacy export left in the mailing groups.

Each job writes all groups as a new snapshot of ``group_receivers`` and returns its changes. Given
the same ``out_dir``, the jobs build on each other's output and are idempotent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, expr, inline, isnull, lit, when

from mailroster.config import DEMO, GUEST_ID, SyncConfig
from mailroster.functions.charsets import fix_mojibake
from mailroster.functions.text import folded
from mailroster.operators.audiences import account_profiles
from mailroster.operators.joins import lookup
from mailroster.operators.merge import flatten, merge_aggregates
from mailroster.operators.profiles import subscriber_profiles
from mailroster.operators.subscriptions import get_subscribed_contacts
from mailroster.plans.upkeep.contents import survivor_email
from mailroster.schemas import ATTRIBUTES, RECEIVER_KEY, SCALAR_FIELDS, SHOP_EMAIL
from mailroster.session import materialize
from mailroster.sources.receivers import open_groups
from mailroster.sources.tables import read_group_receivers, read_shop
from mailroster.sources.versioned import OutputFolder, VersionedTable


def purge_foreign_guest_items(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Remove purchases attributed to the wrong receiver because all guests share one customer ID."""
    groups = _open_groups_table(spark, data_dir, out_dir)
    guest_orders = read_shop(spark, data_dir).orders.filter(
        f"customers_id = {GUEST_ID}"
    )
    buyers = guest_orders.select(
        col("orders_id").alias("order_id"), folded(SHOP_EMAIL).alias("buyer")
    )
    items = groups.read().selectExpr(
        *RECEIVER_KEY,
        "array_size(orders) AS items",
        "posexplode(orders.order_id) AS (place, order_id)",
    )
    # Collecting per receiver is safe: the result is a subset of an array that already fits in one row.
    fixes = materialize(
        lookup(items, buyers, "order_id", "inner")
        .filter(~folded("email").eqNullSafe(col("buyer")))
        .groupBy(*RECEIVER_KEY)
        .agg(
            expr("count(*) AS removed_items"),
            expr("bigint(size(collect_set(order_id))) AS foreign_orders"),
            expr("max(items) - count(*) AS kept_items"),
            expr("collect_list(place) AS fix"),
        )
    )
    remaining_items = expr(
        "transform(array_except(sequence(0, size(orders) - 1), fix), place -> orders[place])"
    )
    _apply_fixes(groups, fixes, "orders", remaining_items)
    return fixes.drop("fix")


def repair_double_encoded_text(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Repair mojibake in attributes whose UTF-8 text was re-encoded one or more times."""
    groups = _open_groups_table(spark, data_dir, out_dir)
    values = groups.read().select(*RECEIVER_KEY, "attributes.*")
    values = values.unpivot(
        list(RECEIVER_KEY), list(ATTRIBUTES), "attribute", "stored_value"
    )
    candidates = values.filter("octet_length(stored_value) > length(stored_value)")
    candidates = candidates.select(
        "*", inline(array(fix_mojibake(col("stored_value"))))
    )
    fixes = materialize(
        candidates.withColumnRenamed("text", "repaired_value").filter("rounds > 0")
    )
    _set_attributes(groups, fixes.withColumnRenamed("repaired_value", "value"))
    return fixes


def repair_swapped_names(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Swap first and last name where the receiver's orders match the swapped name and none match the stored one."""
    groups = _open_groups_table(spark, data_dir, out_dir)
    join_keys = ["email", "vorname", "nachname"]
    orders = read_shop(spark, data_dir).orders
    name_counts = orders.groupBy(
        SHOP_EMAIL, "customers_firstname", "customers_lastname"
    ).count()
    name_counts = name_counts.toDF(*join_keys, "evidence_orders")
    stored = groups.read().select(
        *RECEIVER_KEY, "attributes.vorname", "attributes.nachname"
    )
    swapped = stored.join(name_counts, join_keys, "left_anti").selectExpr(
        *RECEIVER_KEY, "nachname AS vorname", "vorname AS nachname"
    )
    fixes = materialize(
        swapped.join(name_counts, join_keys).select(
            "group_id", *join_keys, "evidence_orders"
        )
    )
    _set_attributes(
        groups,
        fixes.unpivot(
            list(RECEIVER_KEY), ["vorname", "nachname"], "attribute", "value"
        ),
    )
    return fixes


def restore_missing_addresses(
    spark: SparkSession,
    data_dir: str,
    config: SyncConfig = DEMO,
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill missing postal addresses for stored subscribers, including in groups that no sync refreshes.

    Emails shared by multiple subscribed customers are skipped, even if only one of them has an address.
    """
    groups = _open_groups_table(spark, data_dir, out_dir)
    shop = read_shop(spark, data_dir)
    subscribers = get_subscribed_contacts(shop.subscriptions).withColumnRenamed(
        "email", SHOP_EMAIL
    )
    address_struct = "struct(customers_id, entry_street_address AS street, entry_postcode AS zip, entry_city AS city)"
    postal_addresses = (
        subscriber_profiles(subscribers, account_profiles(shop, config))
        .groupBy(col(SHOP_EMAIL).alias("email"))
        .agg(expr(f"min({address_struct}) AS home"), expr("count(*) AS customers"))
        .filter(
            "customers = 1 AND coalesce(home.street, home.zip, home.city) IS NOT NULL"
        )
    )
    without_address = groups.read().filter(
        "coalesce(attributes.street, attributes.zip, attributes.city) IS NULL"
    )
    fixes = materialize(
        without_address.join(postal_addresses, "email").select(*RECEIVER_KEY, "home.*")
    )
    _set_attributes(
        groups,
        fixes.unpivot(
            list(RECEIVER_KEY), ["street", "zip", "city"], "attribute", "value"
        ),
    )
    return fixes


def merge_email_variants(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate each group by normalized email, merging the variants into the oldest record.

    That record keeps its email and registration time. For other fields and lists, newer records take precedence,
    except that any inactive variant keeps the merged receiver inactive. Returns the merged receivers, with
    the variant count in ``spellings``. A sync re-adds a variant as long as the shop still uses it.
    """

    def get_sort_keys(field: str) -> tuple[str, ...]:
        if field == "registered":
            return ("~registered",)
        is_activation_field = field in ("active", "activated", "deactivated")
        return (
            ("active IS FALSE", "registered", "email")
            if is_activation_field
            else ("registered", "email")
        )

    groups = _open_groups_table(spark, data_dir, out_dir)
    dedup_keys = ["group_id", "address"]
    stored = groups.read().withColumn("address", folded("email"))
    variant_counts = (
        stored.filter("address != ''")
        .groupBy(*dedup_keys)
        .agg(expr("count(*) AS spellings"))
    )
    duplicates = materialize(variant_counts.filter("spellings > 1"))
    merged = materialize(
        lookup(stored, duplicates, dedup_keys, "inner")
        .groupBy(*dedup_keys, "spellings")
        .agg(
            survivor_email().alias("survivor"),
            *merge_aggregates(get_sort_keys),
            lit("update").alias("action"),
        )
        .withColumnRenamed("survivor", "email")
    )
    unchanged = lookup(stored, duplicates, dedup_keys, "left_anti")
    groups.replace(unchanged.unionByName(merged.drop("spellings")).drop("address"))
    return flatten(merged, [*RECEIVER_KEY, "spellings", *SCALAR_FIELDS])


def _open_groups_table(
    spark: SparkSession, data_dir: str, out_dir: str | None
) -> VersionedTable:
    return open_groups(
        OutputFolder(spark, out_dir), read_group_receivers(spark, data_dir)
    )


def _set_attributes(groups: VersionedTable, updates: DataFrame) -> None:
    """Write a snapshot with ``updates`` applied, given as one row per receiver and ``attribute``."""
    fixes = updates.groupBy(*RECEIVER_KEY).agg(
        expr("map_from_entries(collect_list(struct(attribute, value))) AS fix")
    )
    fields = (
        f"coalesce(fix['{name}'], attributes.{name}) AS {name}" for name in ATTRIBUTES
    )
    _apply_fixes(groups, fixes, "attributes", expr(f"struct({', '.join(fields)})"))


def _apply_fixes(
    groups: VersionedTable, fixes: DataFrame, column: str, replacement: Column
) -> None:
    """Write a snapshot with ``column`` set to ``replacement`` for every receiver that has a ``fix``."""
    stored = groups.read()
    joined = stored.join(fixes.select(*RECEIVER_KEY, "fix"), list(RECEIVER_KEY), "left")
    value = when(isnull("fix"), col(column)).otherwise(replacement)
    groups.replace(joined.withColumn(column, value).select(stored.columns))
