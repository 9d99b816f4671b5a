"""Classify HTTP responses from the mailing service. A null status indicates a timeout."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get_json_object,
    lit,
    when,
)

UNAUTHORIZED = 401
NOT_FOUND = 404
CONFLICT = 409
TOO_MANY_REQUESTS = 429
FIRST_SERVER_ERROR = 500

# Client errors that a retry can resolve: an expired token, a concurrent write conflict, or rate limiting.
RETRYABLE_CLIENT_ERRORS = (UNAUTHORIZED, CONFLICT, TOO_MANY_REQUESTS)


def is_success(status: Column) -> Column:
    """Return whether the status is 2xx. The result is never null."""
    return coalesce(status.between(200, 299), lit(False))


def is_service_error(status: Column) -> Column:
    """Return whether the status indicates a service-side failure: a timeout, 429 or 5xx."""
    return (
        status.isNull() | (status == TOO_MANY_REQUESTS) | (status >= FIRST_SERVER_ERROR)
    )


def is_transient_error(status: Column) -> Column:
    """Return whether the status indicates a retryable error."""
    return is_service_error(status) | status.isin(*RETRYABLE_CLIENT_ERRORS)


def classify_lookup(status: Column, body: Column) -> Column:
    """Classify a lookup as 'absent', 'found' or 'failed'. Only a 404 or an empty 2xx response counts as absent."""
    is_empty = coalesce(body, lit("")) == ""
    return (
        when((status == NOT_FOUND) | (is_success(status) & is_empty), "absent")
        .when(is_success(status), "found")
        .otherwise("failed")
    )


def extract_error_message(body: Column) -> Column:
    """Extract the ``error.message`` string from a valid JSON body, falling back to the raw body."""
    # The parser ignores content after the first JSON value. No trailing text can close both an array and
    # an object, so the body is a single complete value only if a sentinel field after it parses in both wrappers.
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    json_array = concat(lit("["), body, lit("]"))
    object_ok, array_ok = (
        from_json(
            concat(lit('{"body":'), value, lit(',"reached":true}')),
            "reached boolean",
            options,
        ).reached
        for value in (body, json_array)
    )
    # A wildcard path returns strings with their quotes, which distinguishes them from other JSON types.
    is_string = get_json_object(json_array, "$[*].error.message").startswith('"')
    return coalesce(
        when(
            is_string & object_ok & array_ok, get_json_object(body, "$.error.message")
        ),
        body,
    )
