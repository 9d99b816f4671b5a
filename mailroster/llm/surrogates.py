"""Pseudonymise PII and secrets with keyed surrogates of the same kind, using DataFrame functions.

Each surrogate is derived from a hash of the key and the entity, and preserves gender, script and format. All
mentions of an entity get the same surrogate, regardless of document or punctuation. Surrogates are checked
against each other and against the real entities, and regenerated until there are no collisions.
"""

from __future__ import annotations

import hmac
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    conv,
    element_at,
    every,
    format_string,
    get,
    initcap,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    lower,
    map_from_arrays,
    overlay,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_replace,
    repeat,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    try_element_at,
    upper,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from mailroster.llm.corpus import evaluate_once, pack_columns, row_key, unpack_columns
from mailroster.llm.entities import (
    FEMALE_NAME,
    GIVEN_NAMES,
    MALE_NAME,
    NAME_KINDS,
    find_mentions,
    luhn_check_digit,
    mention_pattern,
)
from mailroster.operators.joins import lookup
from mailroster.session import materialize

# Per script: vowels, consonants and name suffixes (female given name, male given name, female surname,
# male surname). The last entry is the fallback for all other letters.
_SCRIPTS = {
    r"\p{IsCyrillic}": ("аеиоу", "бвгдзклмнпрст", ("на", "мир", "нова", "нов")),
    r"\p{IsGreek}": ("αειο", "βγδκλμνπρτφχ", ("νία", "νος", "τίδου", "τίδης")),
    r"\p{L}": ("aeiou", "bcdfghjklmnprstvwz", ("na", "nd", "ner", "ner")),
}
_FEMALE_SURNAME = "[аяυηαάή]$"
_NUMERIC_KINDS = ("iban", "card", "ssn", "phone")
_CASE_INSENSITIVE_KINDS = ("email", "ipv6")
# A format may have fewer possible values than the corpus has entities. After this many attempts, surrogates get longer.
_FORMAT_PRESERVING_ATTEMPTS = 8
_MAX_ATTEMPTS = 40


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Pseudonymise ``text``; add ``n_replaced`` and ``replacements``, an array of (``kind``, ``surrogate``) structs.

    The result is deterministic for a given key and corpus. Values derived from the key appear in query plans, and
    the original values are written to the shared scratch directory, so treat both as being as sensitive as the input.

    Each input row yields one output row, including duplicate rows and rows without an id. Null and empty
    texts are left unchanged, and long texts are scanned in full.
    """
    mentions_df = materialize(
        find_mentions(docs).withColumn(
            "value", _canonicalize(col("kind"), col("written"))
        )
    )
    surrogates_df = assign_surrogates(
        mentions_df.select("kind", "value").dropna().distinct(), key
    )
    formatted = _format_surrogate(col("kind"), col("written"), col("surrogate")).alias(
        "surrogate"
    )
    edits_df = lookup(
        mentions_df, surrogates_df, ["kind", "value"], scatter_by="key"
    ).groupBy("key")
    edits_df = edits_df.agg(
        sort_array(collect_set(struct("turn", "context", "kind", formatted))).alias(
            "edits"
        ),
        collect_set(when(col("kind").isin(*NAME_KINDS), col("written"))).alias("names"),
    )

    text = col("doc.text").cast("string")
    segments = split(text, mention_pattern(col("names")))
    parts = zip_with(
        segments,
        "edits",
        lambda segment, edit: concat_ws("", segment, edit.context, edit.surrogate),
    )
    entity_edits = F.filter("edits", lambda edit: edit.kind.isNotNull())
    replacements = transform(
        entity_edits,
        lambda edit: struct(edit.kind.alias("kind"), edit.surrogate.alias("surrogate")),
    )
    output_columns = {
        "text": when(isnull("edits"), text).otherwise(concat_ws("", parts)),
        "n_replaced": zeroifnull(array_size(entity_edits)).cast("bigint"),
        "replacements": coalesce(replacements, array()),
    }
    return unpack_columns(
        lookup(pack_columns(docs, key=row_key()), edits_df, "key"), output_columns
    )


def assign_surrogates(entities_df: DataFrame, key: str) -> DataFrame:
    """Assign each distinct (``kind``, ``value``) a ``surrogate`` that is not another entity's value or surrogate.

    If entities collide on a surrogate, the smallest keeps it. Known given names are instead permuted among themselves.
    """
    if not key:
        raise ValueError("the key must not be empty")
    derived_key = hmac.new(key.encode(), b"surrogates", "sha256").hexdigest()
    entities_df = materialize(
        entities_df.withColumn(
            "surrogate", _permute_name(col("kind"), col("value"), derived_key)
        )
    )
    assigned_batches = [entities_df.filter("surrogate IS NOT NULL")]
    pending_df = entities_df.filter("surrogate IS NULL")
    for attempt in range(_MAX_ATTEMPTS):
        assigned_df = reduce(DataFrame.unionByName, assigned_batches)
        if pending_df.isEmpty():
            return assigned_df
        seed = sha2(
            concat_ws("\0", lit(f"{derived_key} {attempt}"), "kind", "value"), 256
        )
        candidate = _generate_surrogate(
            col("kind"), col("value"), max(0, attempt + 1 - _FORMAT_PRESERVING_ATTEMPTS)
        )
        candidates_df = pending_df.withColumn("seed", evaluate_once(seed)).select(
            candidate.alias("surrogate"), struct("kind", "value")
        )
        reserved_df = (
            entities_df.select("value")
            .union(assigned_df.select("surrogate"))
            .select("*", lit(None))
        )
        by_surrogate = (
            candidates_df.union(reserved_df)
            .toDF("surrogate", "entity")
            .groupBy("surrogate")
        )
        resolved_df = by_surrogate.agg(
            F.min("entity").alias("entity"), every(isnotnull("entity")).alias("free")
        )
        assigned_batches.append(
            materialize(resolved_df.filter("free").select("entity.*", "surrogate"))
        )
        pending_df = materialize(
            pending_df.join(assigned_batches[-1], ["kind", "value"], "left_anti")
        )
    raise ValueError(
        "the corpus holds so many values of one kind that there are no distinct surrogates left"
    )


def _canonicalize(kind: Column, mention: Column) -> Column:
    stripped = when(
        kind.isin(*_NUMERIC_KINDS), regexp_replace(mention, r"[^A-Z\d]", "")
    )
    return stripped.when(kind.isin(*_CASE_INSENSITIVE_KINDS), lower(mention)).otherwise(
        mention
    )


def _format_surrogate(kind: Column, mention: Column, surrogate: Column) -> Column:
    """Apply the original mention's punctuation or letter case to the surrogate."""

    def substitute_char(char: Column, position: Column) -> Column:
        surrogate_position = regexp_count(left(mention, position + 1), lit(r"[A-Z\d]"))
        return when(
            char.rlike(r"[A-Z\d]"), substring(surrogate, surrogate_position, 1)
        ).otherwise(char)

    def restore_case(char: Column, position: Column) -> Column:
        return _match_case(substring(mention, position + 1, 1), char)

    overflow = substr(surrogate, length(_canonicalize(kind, mention)) + 1)
    return (
        when(
            kind.isin(*_NUMERIC_KINDS),
            concat_ws("", transform(split(mention, ""), substitute_char), overflow),
        )
        .when(
            kind.isin(*_CASE_INSENSITIVE_KINDS),
            concat_ws("", transform(split(surrogate, ""), restore_case)),
        )
        .otherwise(surrogate)
    )


def _permute_name(kind: Column, value: Column, derived_key: str) -> Column:
    """Map known given names by a keyed cyclic permutation within their gender and script; null for other values."""
    names, successors = [], []
    for name_list in (
        name_list for name_lists in GIVEN_NAMES.values() for name_list in name_lists
    ):
        cycle = sorted(
            name_list.split(),
            key=lambda name: hmac.digest(derived_key.encode(), name.encode(), "sha256"),
        )
        names = names + cycle
        successors = successors + cycle[1:] + cycle[:1]
    return when(
        kind.isin(*NAME_KINDS),
        try_element_at(map_from_arrays(lit(names), lit(successors)), value),
    )


def _generate_surrogate(kind: Column, value: Column, extra_length: int) -> Column:
    """Generate a value of the same kind from the ``seed`` column, adding ``extra_length`` characters or syllables."""
    template = concat(
        repeat(regexp_extract(value, r"[\p{L}\d]", 0), extra_length), value
    )
    email_prefix, tld = (
        regexp_extract(template, r"(.*)(\.[^.]*)", group) for group in (1, 2)
    )
    return (
        when(kind.isin(*NAME_KINDS), _generate_name(kind, value, 2 + extra_length))
        .when(kind == "email", concat(_randomize_characters(email_prefix), tld))
        .when(
            kind == "card",
            _build_card_number(
                left(value, lit(1)), _randomize_characters(substr(value, lit(3)))
            ),
        )
        .when(
            kind == "iban",
            _build_iban(
                left(value, lit(2)), _randomize_characters(substr(value, lit(5)))
            ),
        )
        .when(kind == "ipv4", _generate_ipv4(value, same_widths=not extra_length))
        .when(
            kind.isin("phone", "ssn"),
            overlay(
                _randomize_characters(template), _seeded_char("2345678", lit(-1)), 1
            ),
        )
        .otherwise(_randomize_characters(template, hexadecimal=True))
    )


def _seeded_index(position: Column, n_choices: Column | int) -> Column:
    return pmod(xxhash64("seed", position), lit(n_choices)).cast("int")


def _seeded_char(alphabet: str, position: Column) -> Column:
    return substring(lit(alphabet), _seeded_index(position, len(alphabet)) + 1, 1)


def _match_case(reference: Column, letter: Column) -> Column:
    return when(reference.rlike(r"\p{Lu}"), upper(letter)).otherwise(letter)


def _randomize_characters(value: Column, hexadecimal: bool = False) -> Column:
    """Replace each digit, vowel and consonant with a pseudorandom one of the same class, script and case.

    With ``hexadecimal``, the letters a to f are replaced only by letters in that range.
    """

    def randomize_char(char: Column, position: Column) -> Column:
        replacement = when(char.rlike(r"\d"), _seeded_char(string.digits, position))
        if hexadecimal:
            replacement = replacement.when(
                char.rlike(r"\p{XDigit}"), _seeded_char("abcdef", position)
            )
        for script, (vowels, consonants, _) in _SCRIPTS.items():
            replacement = replacement.when(
                char.rlike(f"(?iu)[{vowels}]"), _seeded_char(vowels, position)
            )
            replacement = replacement.when(
                char.rlike(script), _seeded_char(consonants, position)
            )
        return _match_case(char, replacement.otherwise(char))

    return concat_ws("", transform(split(value, ""), randomize_char))


def _generate_name(kind: Column, value: Column, n_syllables: int) -> Column:
    suffix_index = (
        when(kind == FEMALE_NAME, 0)
        .when(kind == MALE_NAME, 1)
        .when(value.rlike(_FEMALE_SURNAME), 2)
        .otherwise(3)
    )

    def build_name(vowels: str, consonants: str, suffixes: tuple[str, ...]) -> Column:
        positions = sequence(lit(1), lit(n_syllables))
        stem = transform(
            positions,
            lambda i: concat(_seeded_char(consonants, i), _seeded_char(vowels, -i)),
        )
        return initcap(concat_ws("", stem, get(lit(list(suffixes)), suffix_index)))

    return coalesce(
        *(
            when(value.rlike(script), build_name(*parts))
            for script, parts in _SCRIPTS.items()
        )
    )


def _generate_ipv4(value: Column, same_widths: bool) -> Column:
    def randomize_octet(octet: Column, position: Column) -> Column:
        min_value, n_choices = (
            element_at(lit(by_width), length(octet))
            for by_width in ([1, 10, 100], [9, 90, 155])
        )
        return (
            min_value + _seeded_index(position, n_choices)
            if same_widths
            else _seeded_index(position, 256)
        ).cast("string")

    return concat_ws(".", transform(split(value, r"\."), randomize_octet))


def _build_card_number(network: Column, account: Column) -> Column:
    return concat(network, account, luhn_check_digit(concat(network, account)))


def _build_iban(country: Column, account: Column) -> Column:
    """Build an IBAN with valid mod-97 check digits."""

    def update_remainder(acc: Column, char: Column) -> Column:
        number = conv(char, 36, 10).cast("int")
        return (acc * when(number < 10, 10).otherwise(100) + number) % 97

    remainder = aggregate(
        split(concat(account, country, lit("00")), ""), lit(0), update_remainder
    )
    return concat(country, format_string("%02d", 98 - remainder), account)
