"""Outbox of receivers pending delivery, used by runs that do not send the full audience."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from mailroster.operators.ordering import first_per_key
from mailroster.schemas import LONG, PAYLOAD, TEXT, struct
from mailroster.session import repartition_by_key
from mailroster.sources.receivers import drop_erased_receivers
from mailroster.sources.versioned import OutputFolder

_METADATA_SCHEMA = struct(
    buyer_rows=LONG, subscriber_rows=LONG, changed_fields=TEXT, entry=LONG
)
_OUTBOX_SCHEMA = StructType([*PAYLOAD, *_METADATA_SCHEMA])


class Outbox:
    """The ``outbox`` table. Each append gets a sequential ``entry`` number, which senders track as their offset."""

    def __init__(self, out: OutputFolder) -> None:
        self._out, self.table = out, out.table("outbox")

    @property
    def last_entry(self) -> int:
        """The latest entry number, or 0 if nothing has been appended."""
        return self.table.note.get("entry", 0)

    def add(self, receivers: DataFrame, bucketed: bool = False) -> DataFrame:
        """Append receivers, one per email, and return the stored rows. Missing columns are filled with nulls.

        ``bucketed`` buckets the rows by email, so readers of a large entry can avoid a shuffle.
        """
        entry = self.last_entry + 1
        entry_df = (
            drop_erased_receivers(receivers, self._out)
            .withColumn("entry", lit(entry))
            .to(_OUTBOX_SCHEMA)
        )
        if bucketed:
            return self.table.append(
                repartition_by_key(entry_df, "email"), bucket_by="email", entry=entry
            )
        return self.table.append(entry_df, entry=entry)

    def between(self, after_entry: int, last_entry: int) -> DataFrame:
        """Return the latest version of each receiver in the entry range ``(after_entry, last_entry]``."""
        pending_df = self.table.read().filter(
            f"entry > {after_entry:d} AND entry <= {last_entry:d}"
        )
        return (
            pending_df
            if last_entry - after_entry <= 1
            else first_per_key(pending_df, ["email"], [desc("entry")])
        )
