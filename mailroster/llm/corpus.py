"""Column expressions and joins shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    regexp_extract_all,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from mailroster.operators.joins import lookup
from mailroster.operators.ordering import top_n_per_key
from mailroster.session import materialize
from mailroster.sources.tables import table_path

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")
WORD_CHARACTER = r"[^\x20\x09-\x0D]"

_BLOOM_FILTER_WORDS = 1 << 20


def read_corpus(
    spark: SparkSession, data_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from a corpus directory."""
    return spark.read.parquet(table_path(data_dir, table))


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing nulls with empty strings."""
    return coalesce(col(column).cast("string"), lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(f"{WORD_CHARACTER}+"), 0)


def digest(*cols: Column) -> Column:
    """Compute a 128-bit digest. At ten billion documents, 64-bit hash collisions would cause false duplicates."""
    return struct(
        xxhash64(lit(1), *cols).alias("high"), xxhash64(lit(2), *cols).alias("low")
    )


def hash_to_uniform(*cols: Column | str) -> Column:
    """Hash the columns to a uniform value in [0, 1). Deterministic, so task retries give the same result."""
    return shiftrightunsigned(xxhash64(*cols), 11) / 2.0**53


def row_key(*extra_cols: Column) -> Column:
    """Build a row key that tolerates null or duplicate ids. Rows with equal id, text and ``extra_cols`` share a key."""
    return struct(
        col("doc_id").cast("bigint").alias("id"),
        xxhash64(text_or_empty(), *extra_cols).alias("content"),
    )


def evaluate_once(expr: Column) -> Column:
    """Evaluate an expensive expression once per row. Spark otherwise inlines it into every filter that uses it."""
    return explode(array(expr))


def quoted(name: str) -> Column:
    """Reference a column by its exact name, quoting it so that dots are treated literally."""
    return col("`" + name.replace("`", "``") + "`")


def passthrough_columns(
    input_names: Iterable[str], result_names: Iterable[str]
) -> list[str]:
    """Return the input column names that do not collide with a result column, ignoring case."""
    replaced = {name.lower() for name in result_names}
    return [name for name in input_names if name.lower() not in replaced]


def pack_columns(docs: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest the input columns in a ``doc`` struct so that ``working_cols`` can be added without name collisions."""
    return docs.select(
        struct("*").alias("doc"),
        *(expr.alias(name) for name, expr in working_cols.items()),
    )


def unpack_columns(packed: DataFrame, result_cols: Mapping[str, Column]) -> DataFrame:
    """Restore the columns nested by ``pack_columns`` and append ``result_cols``."""
    passthrough = [
        col("doc")[name].alias(name)
        for name in passthrough_columns(
            packed.schema["doc"].dataType.names, result_cols
        )
    ]
    # In a single select, Spark would resolve a name inside a lambda to the unpacked column of the same name.
    computed = packed.select("doc", *result_cols.values()).toDF("doc", *result_cols)
    return computed.select(*passthrough, *result_cols)


def sparse_join(
    df: DataFrame, lookup_df: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Run an inner, left or anti join where few rows of ``df`` match. Most unmatched rows skip the shuffle."""
    candidates, unmatched = split_by_bloom_filter(df, lookup_df, on)
    joined = lookup(candidates, lookup_df, on, how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )


def split_by_bloom_filter(
    df: DataFrame, lookup_df: DataFrame, on: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may have a match in ``lookup_df`` and rows that definitely do not.

    Broadcasts a Bloom filter capped at 2**20 words. A larger lookup table cannot push the filter past
    that size; it only raises the false positive rate.
    """
    key_hash = xxhash64(on)
    slot = pmod(key_hash, lit(_BLOOM_FILTER_WORDS))
    mask = lit(0).cast("bigint")
    for shift in (32, 40, 48):
        bit_index = shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), bit_index)
        )
    bloom = lookup_df.groupBy(slot.alias("_slot")).agg(bit_or(mask).alias("_bits"))
    might_contain = (slot == col("_slot")) & (col("_bits").bitwiseAND(mask) == mask)
    return df.join(broadcast(bloom), might_contain, "left_semi"), df.join(
        broadcast(bloom), might_contain, "left_anti"
    )


def sample_per_label(labelled: DataFrame, column: str, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct values of ``column`` per ``label``, with a 1-based ``rank``.

    Sampling is deterministic and depends only on the values. Rows are downsampled first to reduce the shuffle.
    """
    distinct_counts = materialize(
        labelled.groupBy("label").agg(
            approx_count_distinct(xxhash64(column)).alias("size")
        )
    )
    sampling_key = hash_to_uniform(column)
    downsampled = lookup(labelled, distinct_counts, "label", "inner").filter(
        sampling_key * col("size") < 2 * limit
    )
    return top_n_per_key(
        downsampled.select("label", column).distinct(),
        ["label"],
        [sampling_key, column],
        limit,
        "rank",
    )
