"""Export configuration."""

from __future__ import annotations

import time
from dataclasses import dataclass, field
from datetime import date, datetime
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

# Sentinel customer id shared by all guests.
GUEST_ID = 0

# Values of a subscription's mail_status.
CONFIRMED = 1
UNSUBSCRIBED = 2

DEFAULT_CANCELED_STATUS = 8


class InvalidSettings(ValueError):
    """Raised when the configuration is missing or invalid."""


@dataclass(frozen=True)
class SyncConfig:
    """Configuration for one export: audiences, target group and shop-specific conventions.

    Attributes:
        group_id: The target mailing group. Must not be blank.
        store_name: Sent as ``source`` with every receiver and item.
        include_subscribers: Export confirmed newsletter subscriptions.
        include_buyers: Export account holders who placed an order. Off by default, because buyers are
            activated whether or not they opted in to the newsletter.
        canceled_status: The order status that does not count as a purchase.
        marketplace_domain: Identifies marketplace relay addresses (case-insensitive).
        filter_order_email: Also skip orders placed with a relay address when choosing a buyer's
            contact. Accounts with a relay address are always excluded.
        currency: Sent with every item.
        batch_size: Receivers per page.
        run_ts: The timestamp used throughout the run, in epoch seconds.
        timezone: The time zone of the shop's local timestamps.
        literal: Reproduce the bugs of the shop's legacy export, for comparisons during a
            migration: swapped and double-encoded buyer text, subscribers without a postal address,
            and all guest orders attributed to every guest. Syncs reject this option.
    """

    group_id: str
    store_name: str | None = None
    include_subscribers: bool = True
    include_buyers: bool = False
    canceled_status: int = DEFAULT_CANCELED_STATUS
    marketplace_domain: str = "@marketplace.amazon.de"
    filter_order_email: bool = False
    currency: str = "EUR"
    batch_size: int = 100
    run_ts: int = field(default_factory=lambda: int(time.time()))
    timezone: str = "UTC"
    literal: bool = False

    def __post_init__(self) -> None:
        if not (self.group_id or "").strip(" "):
            raise InvalidSettings("group_id must not be blank")
        if self.batch_size < 1:
            raise InvalidSettings("batch_size must be at least 1")
        if not self.marketplace_domain:
            raise InvalidSettings(
                "marketplace_domain must not be empty: it would match every email"
            )
        try:
            ZoneInfo(self.timezone)
        except (ZoneInfoNotFoundError, ValueError) as error:
            raise InvalidSettings(f"unknown timezone {self.timezone!r}") from error

    @property
    def run_date(self) -> date:
        """The date of ``run_ts`` in the shop's time zone."""
        return datetime.fromtimestamp(self.run_ts, ZoneInfo(self.timezone)).date()


# Default configuration for the built-in jobs. The run timestamp is pinned to 2023-11-14 so
# that their results are reproducible.
DEMO = SyncConfig(
    group_id="g1", store_name="Demo", include_buyers=True, run_ts=1_700_000_000
)
