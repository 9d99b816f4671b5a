"""Change detection for receiver upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from mailroster.operators.merge import has_items_sql, filter_by_group
from mailroster.schemas import ATTRIBUTES

# Activation timestamps are excluded from the comparison because they change on every run.
_COMPARED_FIELDS = {name: name for name in ("registered", "active", "source")} | {
    name: f"attributes.{name}" for name in ATTRIBUTES
}


def find_new_or_changed(
    incoming: DataFrame, groups: DataFrame, group_id: str
) -> DataFrame:
    """Return incoming receivers that are missing from the group or differ from the stored record.

    ``changed_fields`` lists the fields that differ, and is null for new receivers. A field counts as changed
    only if an upsert would overwrite it, so incoming nulls and empty lists are ignored.
    """
    existing = filter_by_group(groups, group_id).selectExpr("*", "true AS held")
    joined = incoming.alias("new").join(existing.alias("old"), "email", "left")
    change_conditions = {
        name: f"new.{path} IS NOT NULL AND NOT new.{path} <=> old.{path}"
        for name, path in _COMPARED_FIELDS.items()
    }
    change_conditions["orders"] = (
        f"{has_items_sql('new.')} AND NOT new.orders <=> old.orders"
    )
    changed_fields_sql = ", ".join(
        f"IF({change_conditions[name]}, '{name}', NULL)"
        for name in sorted(change_conditions)
    )
    compared = joined.selectExpr(
        "new.*",
        f"IF(held, concat_ws(',', {changed_fields_sql}), NULL) AS changed_fields",
    )
    return compared.filter("NOT changed_fields <=> ''")
