"""Email address validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import trim

from mailroster.functions.text import (
    first_matching_label,
    is_marketplace,
    is_full_match,
)

VALID = "valid"

# Local-part and domain formats accepted by the mailing service.
LOCAL_PART_PATTERN = r"[A-Za-z0-9_+-]++(?:\.[A-Za-z0-9_+-]++)*+"
DOMAIN_PATTERN = r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"


def classify_email(email: Column | str, marketplace_domain: str) -> Column:
    """Return 'valid' or the first matching rejection reason for a non-null email."""
    email = trim(email)
    rejection_rules = {
        "blank": email == "",
        "bad_at": ~is_full_match(email, "[^@]*@[^@]*"),
        "bad_local": ~is_full_match(email, f"{LOCAL_PART_PATTERN}@[^@]*"),
        "bad_domain": ~is_full_match(email, f"[^@]*@{DOMAIN_PATTERN}"),
        "marketplace": is_marketplace(email, marketplace_domain),
    }
    return first_matching_label(rejection_rules, VALID)
