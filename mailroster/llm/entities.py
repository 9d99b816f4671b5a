"""Detection of PII and secrets in text, using regular expressions that run in the JVM."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    flatten,
    left,
    length,
    lit,
    pmod,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    transform,
    translate,
    when,
)

from mailroster.llm.corpus import evaluate_once, row_key, text_or_empty

FEMALE_NAME = "female name"
MALE_NAME = "male name"
SURNAME = "surname"
NAME_KINDS = (FEMALE_NAME, MALE_NAME, SURNAME)

# Common given names by gender, with one space-separated list per script.
GIVEN_NAMES = {
    FEMALE_NAME: (
        "Alice Anna Barbara Camille Carmen Claudia Elizabeth Emily Emma Fatima Isabel Jane Jennifer Jessica Julia "
        "Laura Linda Lucía Margaret Maria Marie Mary Monika Nathalie Olivia Patricia Priya Sabine Sarah Sophie Susan",
        "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
        "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία",
    ),
    MALE_NAME: (
        "Ahmed Andreas Antonio Bob Carlos Charles Daniel David François Hans Jacques James Javier John José Joseph "
        "Juan Jürgen Klaus Luis Matthew Michael Mohammed Paul Peter Pierre Richard Robert Stefan Thomas William",
        "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
        "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
    ),
}
# Honorifics that mark the following words as a name.
TITLES = {
    FEMALE_NAME: "Frau Madame Miss Mlle Mme Mrs Ms Señora Sra Srta Госпожа Κυρία",
    MALE_NAME: "Herr Herrn Monsieur Mr Señor Sr Господин Κύριος",
    SURNAME: "Dr Prof",
}


class EntityFormat(NamedTuple):
    """Regex patterns for one entity format: a ``context`` prefix, which is preserved, and the ``value`` itself."""

    kind: str
    context: str
    value: str


_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_SECRET_NAME = (
    r"(?i:pass(?:word|wd)|pwd|secret|token|(?:access|api|private|secret)[_-]?key)"
)
_ASSIGNMENT = rf"""{_SECRET_NAME}["']? ?(?:= ?|: ?(?=\S{{0,64}}\d))["']?"""
# API key prefixes of well-known services, split into alphanumeric keys and keys that contain separators.
_PLAIN_KEY_PREFIX = "AKIA|ASIA|gh[oprsu]_|hf_|[rs]k_(?:live|test)_|sk-|xox[abp]-"
_SEPARATED_KEY_PREFIX = "AIza|github_pat_|glpat-|sk-proj-|xox[abp]-"
# Countries whose IBANs may contain letters anywhere in the account number.
_LETTERED_IBAN = "(?:CH|CY|FR|GR|IT|LI|LU|LV|MC|MT|RO|SM|TR)"
_BASE64 = r"[A-Za-z\d+/]"
# Require a digit in the first hextet to distinguish IPv6 addresses from scoped names in source code.
_FIRST_HEXTET = r"(?=\p{XDigit}{0,3}\d)\p{XDigit}{4}"
_HEXTET = r"(?::\p{XDigit}{1,4})"
# Order matters: the first matching format takes precedence.
ENTITY_FORMATS = (
    EntityFormat(
        "email",
        "",
        r"[\p{L}\d][\p{L}\d._%+-]{0,63}+@[\p{L}\d][\p{L}\d.-]{0,200}\.\p{L}{2,24}",
    ),
    EntityFormat("secret", _ASSIGNMENT, r"""[^\s"']{5,}[\p{L}\d]"""),
    EntityFormat("secret", _SEPARATED_KEY_PREFIX, r"[\w-]{16,512}+"),
    EntityFormat("secret", _PLAIN_KEY_PREFIX, r"[A-Za-z\d]{16,}"),
    EntityFormat("secret", "eyJ", r"[\w-]{8,4096}+\.[\w-]{8,}+\.[\w-]{8,}+"),
    EntityFormat(
        "secret", "Bearer (?!eyJ)", r"(?=[\w.~+/-]{0,64}\d)[\w.~+/-]{19,}[A-Za-z\d]"
    ),
    EntityFormat(
        "secret",
        r"BEGIN [A-Z ]{0,12}PRIVATE KEY-----\s++",
        rf"{_BASE64}{{16,}}+(?:\r?\n *+{_BASE64}++)*+",
    ),
    EntityFormat(
        "secret",
        r"[a-z][a-z\d+]{1,24}+://",
        r"[^\s:/@]{0,64}+:[^\s/@]{1,128}+@[\p{L}\d.-]{0,200}[\p{L}\d]",
    ),
    EntityFormat(
        "iban",
        "",
        rf"{_LETTERED_IBAN}\d\d ?[A-Z\d]{{4}}(?: ?(?![A-Z]{{4}})[A-Z\d]{{4}}){{3,6}}(?: ?\d{{1,3}})?",
    ),
    EntityFormat("iban", "", r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?"),
    EntityFormat("card", "", r"[2-6]\d{3}(?:[ -]?\d{4}){3}|3\d{3}[ -]?\d{6}[ -]?\d{5}"),
    EntityFormat("ssn", "", r"\d{3}-\d\d-\d{4}"),
    EntityFormat("ipv4", "", rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)"),
    EntityFormat(
        "ipv6",
        "",
        rf"{_FIRST_HEXTET}(?:{_HEXTET}{{7}}|{_HEXTET}{{0,5}}:{_HEXTET}{{1,6}})",
    ),
    EntityFormat(
        "phone", r"(?:\+1[ .-]?)?", r"(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    ),
    EntityFormat(
        "phone", r"\+(?:\d{1,3}[ .-]|[17]|\d\d)", r"\(?\d(?:[ .()-]{0,2}\d){6,11}"
    ),
    EntityFormat(
        "phone", "0", r"[1-9](?:\d{1,4}[ /-]\d{6,8}|(?: \d\d){4}|(?:\.\d\d){4})"
    ),
)

_START, _END = r"(?<![\p{L}\d])", r"(?![\p{L}\d])"
_ANY_FORMAT = "|".join(f"(?:{fmt.context})(?:{fmt.value})" for fmt in ENTITY_FORMATS)
_NAME = rf"(?:\p{{Lu}}')?\p{{Lu}}\p{{Ll}}++(?:-?\p{{Lu}}\p{{Ll}}++)?{_END}"


def _regex_alternation(*word_lists: str) -> str:
    return f"(?:{'|'.join(' '.join(word_lists).split())})"


_TITLE = rf"{_regex_alternation(*TITLES.values())}\.? "
_GIVEN = _regex_alternation(*GIVEN_NAMES[FEMALE_NAME], *GIVEN_NAMES[MALE_NAME])
_PERSON = rf"(?=\p{{Lu}}){_START}(?:(?:{_TITLE}){{1,3}}|{_GIVEN} )(?:{_NAME} )?{_NAME}"


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per mention: document ``key``, index (``turn``), ``kind``, ``context`` and ``written`` value.

    A person is detected by a title, or by a known given name followed by a capitalised word. Every occurrence
    of that person's names in the document then counts as a mention, including earlier ones. A card-like number
    that fails the Luhn check gets a null kind and is returned entirely as context.
    """
    texts = docs.select(row_key().alias("key"), text_or_empty().alias("text"))
    texts = texts.withColumn(
        "people",
        evaluate_once(array_distinct(regexp_extract_all("text", lit(_PERSON), 0))),
    )
    names = array_distinct(flatten(transform("people", _split_name)))
    for kind in GIVEN_NAMES:
        texts = texts.withColumn(
            kind, evaluate_once(_extract_given_names(col("people"), kind))
        )
    matches = posexplode(regexp_extract_all("text", mention_pattern(names), 0)).alias(
        "turn", "mention"
    )
    mentions = texts.select("key", *GIVEN_NAMES, matches).withColumn(
        "parsed", evaluate_once(_parse_mention(col("mention")))
    )
    context = left("mention", length("mention") - length("parsed.written")).alias(
        "context"
    )
    return mentions.select("key", "turn", "parsed.kind", context, "parsed.written")


def mention_pattern(names: Column) -> Column:
    """Build a per-document regex that matches any entity format or any of the person ``names``."""
    return concat(
        concat_ws("|", lit(f"{_START}(?:{_ANY_FORMAT}"), names), lit(f"){_END}")
    )


def luhn_check_digit(digits: Column) -> Column:
    """Compute the Luhn check digit to append to ``digits``."""

    def luhn_value(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 0, doubled).otherwise(digit).try_cast("int")

    total = aggregate(
        transform(split(reverse(digits), ""), luhn_value),
        lit(0),
        lambda acc, x: acc + x,
    )
    return pmod(-total, lit(10)).cast("string")


def _split_name(person: Column) -> Column:
    return split(regexp_replace(person, f"^(?:{_TITLE})+", ""), " ")


def _extract_given_names(people: Column, kind: str) -> Column:
    """Return all but the last name of each person whose title or first name matches the gender in ``kind``."""
    prefix_pattern = rf"^{_regex_alternation(TITLES[kind], *GIVEN_NAMES[kind])}\.? "
    name_parts = transform(
        F.filter(people, lambda person: person.rlike(prefix_pattern)), _split_name
    )
    return array_distinct(
        flatten(transform(name_parts, lambda words: F.slice(words, 1, size(words) - 1)))
    )


def _parse_mention(mention: Column) -> Column:
    def make_entity(kind: str | None, value: Column = mention) -> Column:
        return struct(lit(kind).alias("kind"), value.alias("written"))

    candidates = []
    for fmt in ENTITY_FORMATS:
        anchored_pattern = rf"\A(?:{fmt.context})({fmt.value})\z"
        entity = make_entity(fmt.kind, regexp_extract(mention, anchored_pattern, 1))
        if fmt.kind == "card":
            passes_luhn = mention.endswith(
                luhn_check_digit(regexp_replace(mention, r"\D|.$", ""))
            )
            entity = when(passes_luhn, entity).otherwise(make_entity(None, lit("")))
        candidates.append(when(mention.rlike(anchored_pattern), entity))
    candidates += [
        when(mention.isin(" ".join(name_lists).split()), make_entity(kind))
        for kind, name_lists in GIVEN_NAMES.items()
    ]
    candidates += [
        when(array_contains(kind, mention), make_entity(kind)) for kind in GIVEN_NAMES
    ]
    return coalesce(*candidates, make_entity(SURNAME))
