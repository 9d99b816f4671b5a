"""Utilities for running NumPy code over Arrow batches in size-bounded chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.types import StructType

from mailroster.llm.corpus import passthrough_columns, quoted, text_or_empty

BatchFunction = Callable[[pa.Array], Sequence[pa.Array]]

_BYTES_PER_ENTRY = 100


def clean_text() -> Column:
    """Return the text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(text_or_empty())


def map_values(
    df: DataFrame,
    input_col: Column,
    batch_fn: BatchFunction,
    result_ddl: str,
    keep: Sequence[str],
    chunk_size: int = 1 << 18,
) -> DataFrame:
    """Apply ``batch_fn`` to a string or array column and return the ``keep`` columns followed by its results.

    ``result_ddl`` is the schema of the results. Values are never split: each call receives up to
    ``chunk_size`` bytes or elements, plus at most one additional value.
    """
    result_fields = StructType.fromDDL(result_ddl).fields
    passthrough = passthrough_columns(keep, (field.name for field in result_fields))
    input_df = df.select(*map(quoted, passthrough), input_col).toDF(
        *(f"c{n}" for n in range(len(passthrough) + 1))
    )
    schema = StructType(input_df.schema.fields[:-1] + result_fields)
    names = schema.names

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, stop in split_by_size(
                np.diff(get_offsets(batch.columns[-1])), chunk_size
            ):
                *passthrough_arrays, values = batch.slice(start, stop - start).columns
                values = (
                    values.cast(pa.string())
                    if values.type == pa.large_string()
                    else values
                )
                yield pa.record_batch(
                    [*passthrough_arrays, *batch_fn(values)], names=names
                )

    return input_df.mapInArrow(process_batches, schema).toDF(
        *passthrough, *(field.name for field in result_fields)
    )


def memoize_by_word(
    word_fn: Callable[[pa.Array], pa.Array], max_bytes: int = 1 << 25
) -> Callable[[pa.Array], pa.Array]:
    """Cache the results of ``word_fn`` per distinct word, clearing the cache once it exceeds ``max_bytes``."""
    cache: dict[bytes, object] = {}
    cache_bytes = 0

    def memoized(words: pa.Array) -> pa.Array:
        nonlocal cache_bytes
        if cache_bytes > max_bytes:
            cache.clear()
            cache_bytes = 0
        encoded = words.dictionary_encode()
        distinct_words = (
            encoded.dictionary.view(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        )
        misses = [word for word in distinct_words if word not in cache]
        results = word_fn(pa.array(misses, words.type))
        cache.update(
            zip(misses, results.to_numpy(zero_copy_only=False).tolist(), strict=True)
        )
        cache_bytes += (
            results.nbytes + sum(map(len, misses)) + _BYTES_PER_ENTRY * len(misses)
        )
        return pa.array(list(map(cache.get, distinct_words)), results.type).take(
            encoded.indices
        )

    return memoized


def split_by_size(sizes: np.ndarray, limit: float) -> Iterator[tuple[int, int]]:
    """Return ``(start, stop)`` bounds of consecutive chunks, each smaller than ``limit`` excluding its last item."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the start offset of each string or list in its buffer, followed by the final end offset."""
    is_large = values.type in (
        pa.large_string(),
        pa.large_binary(),
    ) or pa.types.is_large_list(values.type)
    offsets = np.frombuffer(
        values.buffers()[1],
        np.int64 if is_large else np.int32,
        values.offset + len(values) + 1,
    )
    return offsets[values.offset :].astype(np.int64)


def get_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' bytes and their offsets into that view."""
    offsets = get_offsets(strings)
    data = np.frombuffer(strings.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``get_bytes_and_offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def matrix_to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow binary array with one value per row."""
    data = np.ascontiguousarray(matrix).view(np.uint8)
    return to_binary_array(data.ravel(), np.arange(len(data) + 1) * data.shape[1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers uniformly over 64 bits using the SplitMix64 finaliser."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)
