"""Decode Latin-1 and UTF-8 text and repair mojibake."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    ceil,
    coalesce,
    decode,
    encode,
    is_valid_utf8,
    length,
    lit,
    log2,
    regexp_replace,
    sequence,
    struct,
    try_validate_utf8,
    when,
)

LATIN_1 = "ISO-8859-1"


def decode_bytes(value: Column, charset: str = LATIN_1) -> Column:
    """Decode the value's bytes using ``charset``. A string is first cast to its UTF-8 bytes."""
    return decode(value.cast("binary"), charset)


def detect_charset(raw: Column) -> Column:
    """Detect the encoding as 'ascii' or 'utf8', falling back to 'latin1'. Null input returns null."""
    text = raw.cast("string")
    return (
        when(~is_valid_utf8(text), "latin1")
        .when(length(text) == length(raw), "ascii")
        .when(raw.isNotNull(), "utf8")
    )


def decoded(raw: Column) -> Column:
    """Decode the bytes as UTF-8, falling back to Latin-1 if they are invalid."""
    return coalesce(try_validate_utf8(raw.cast("string")), decode_bytes(raw))


def fix_mojibake(text: Column) -> Column:
    """Repair UTF-8 text that was decoded as Latin-1 one or more times, returning ``struct<text, rounds>``.

    Each round at least halves the number of non-ASCII characters, so the number of rounds is
    bounded by log2 of the length.
    """

    def repair_once(acc: Column, _: Column) -> Column:
        redecoded = _redecode_as_utf8(acc["text"])
        repaired = struct(redecoded.alias("text"), (acc["rounds"] + 1).alias("rounds"))
        return when(redecoded != acc["text"], repaired).otherwise(acc)

    initial = struct(text.alias("text"), lit(0).alias("rounds"))
    maybe_mojibake = text.rlike(r"[\xC2-\xF4][\x80-\xBF]")
    rounds = sequence(lit(1), ceil(log2(length(text))))
    return when(maybe_mojibake, aggregate(rounds, initial, repair_once)).otherwise(
        initial
    )


def _redecode_as_utf8(text: Column) -> Column:
    """Encode the text as Latin-1 and decode it as UTF-8, returning null if that is not possible."""
    # Map characters outside Latin-1 to the byte 0xFF, which never occurs in valid UTF-8.
    latin1_text = regexp_replace(text, r"[^\x00-\xFF]", "\xff")
    return try_validate_utf8(encode(latin1_text, LATIN_1).cast("string"))
