"""The full audience export, built once and reused by steps that read the same shop tables."""

from __future__ import annotations

import hashlib

from mailroster.config import SyncConfig
from mailroster.operators.audiences import build_audience_receivers
from mailroster.operators.merge import Export, collapse_receivers, receivers_to_send
from mailroster.session import materialize_bucketed, materialize, repartition_by_key
from mailroster.sources.receivers import drop_erased_receivers
from mailroster.sources.tables import Shop
from mailroster.sources.versioned import OutputFolder, VersionedTable


def build_full_export(
    shop: Shop, config: SyncConfig, out: OutputFolder | None = None
) -> Export:
    """Build the audiences with low shuffle volume, excluding contacts that were erased from ``out``.

    The item lists are aggregated each time ``receivers`` is evaluated, and the result is partitioned by email.
    """
    contacts = build_audience_receivers(shop, config, sifted=True)
    contacts = materialize(
        contacts if out is None else drop_erased_receivers(contacts, out)
    )
    receivers = receivers_to_send(
        collapse_receivers(contacts), shop, config, bucketed=True
    )
    return Export(contacts.select("audience", "customers_id", "email"), receivers)


def build_shared_export(shop: Shop, config: SyncConfig) -> Export:
    """Build a full export with its item lists materialized, for reuse by multiple jobs in this application."""
    contacts, receivers = build_full_export(shop, config)
    return Export(contacts, materialize_bucketed(receivers, "email"))


def kept_export(shop: Shop, config: SyncConfig, out: OutputFolder) -> Export:
    """Return the full export cached in ``out``, rebuilding it unless the shop's files and ``config`` are unchanged."""
    files, (contacts_table, receivers_table) = shop.files(), open_export_tables(out)
    fingerprint = hashlib.sha256(repr((files, config)).encode()).hexdigest()
    if not files or any(
        table.note.get("version") != fingerprint
        for table in (contacts_table, receivers_table)
    ):
        export = build_full_export(shop, config, out)
        contacts_table.replace(export.built, version=fingerprint)
        receivers_table.replace(
            repartition_by_key(export.receivers, "email"),
            bucket_by="email",
            version=fingerprint,
        )
    return Export(contacts_table.read(), receivers_table.read())


def open_export_tables(out: OutputFolder) -> tuple[VersionedTable, VersionedTable]:
    """Return the contacts and receivers tables in which ``kept_export`` caches an export."""
    return out.table("export_contacts"), out.table("export_receivers")
