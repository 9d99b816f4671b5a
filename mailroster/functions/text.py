"""Normalize and compare user-entered text. Only U+0020 counts as a space; other whitespace is treated as text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    lower,
    nullif,
    regexp_like,
    replace,
    trim,
    url_encode,
    when,
)


def is_not_blank(text: Column | str) -> Column:
    """Return whether the text contains a non-space character. Null input returns null."""
    return trim(text) != ""


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null, empty or only spaces."""
    return coalesce(trim(text), lit("")) == ""


def folded(text: Column | str) -> Column:
    """Trim and lowercase the text."""
    return lower(trim(text))


def normalize_or_empty(text: Column | str) -> Column:
    """Trim and lowercase the text, converting null to an empty string."""
    return coalesce(folded(text), lit(""))


def normalize_or_null(text: Column | str) -> Column:
    """Trim and lowercase the text, converting blanks to null. For an email, this is its normalized *address*."""
    return nullif(folded(text), lit(""))


def is_marketplace(email: Column | str, domain: str) -> Column:
    """Return whether the email contains the marketplace domain, ignoring case. Null input returns null."""
    return regexp_like(email, lit(f"(?iu){re.escape(domain)}"))


def encode_path_segment(text: Column | str) -> Column:
    """Percent-encode the text for a URL path, where spaces must be ``%20`` rather than ``+``."""
    return replace(url_encode(text), lit("+"), lit("%20"))


def is_full_match(text: Column | str, pattern: str) -> Column:
    """Return whether the entire text matches the regex. Unlike ``$``, this does not allow a trailing newline."""
    return regexp_like(text, lit(rf"\A(?:{pattern})\z"))


def first_matching_label(
    cases: dict[str, Column], otherwise: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``otherwise`` if none is true."""
    (label, condition), *rest = cases.items()
    case_expr = when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)
