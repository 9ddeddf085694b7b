"""Utilities for processing Arrow text batches in size-bounded slices."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, struct
from pyspark.sql.pandas.types import from_arrow_type

from skyledger.llm.corpus import text_or_empty

SLICE_BYTES = 1 << 20


class EncodedWords(NamedTuple):
    """Dictionary-encoded words. Text ``i`` is ``distinct[codes[bounds[i]:bounds[i + 1]]]``."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_ranges_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices of at most ``max_size`` in total, or of one oversized item."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def slice_text_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of at most ``max_bytes`` of ``text``, or one oversized document."""
    for batch in batches:
        for row_slice in split_ranges_by_size(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes
        ):
            yield batch[row_slice]


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all strings and the offsets that delimit them."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. Inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on whitespace into lowercase, dictionary-encoded words."""
    tokens = pc.utf8_split_whitespace(pc.utf8_trim_whitespace(texts))
    lengths = pc.list_value_length(tokens).to_numpy()
    is_blank = pc.equal(pc.list_element(tokens, 0), "").to_numpy(zero_copy_only=False)
    words = tokens.filter(~is_blank).flatten().dictionary_encode()
    offsets = lengths_to_offsets(np.where(is_blank, 0, lengths))
    return EncodedWords(
        pc.utf8_lower(words.dictionary), words.indices.to_numpy(), offsets
    )


def map_texts(
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    return_type: pa.DataType,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``func`` to ``text`` as an Arrow UDF. Its input is always non-null, valid UTF-8.

    ``func`` is called once per task and must yield one array for each slice of texts.
    """

    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from func(
            texts[row_slice]
            for texts in batches
            for row_slice in split_ranges_by_size(
                pc.binary_length(texts).to_numpy(), max_bytes
            )
        )
        # The Python worker is reused, and its next task may need this memory for another allocator.
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it to filter on its result.
    udf = arrow_udf(apply_in_slices, from_arrow_type(return_type)).asNondeterministic()
    return udf(make_valid_utf8(text_or_empty()))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    nested_df = df.select(struct("*").alias("given"), struct_col.alias("added"))
    new_names = {name.lower() for name in nested_df.schema["added"].dataType.names}
    retained_cols = [
        col("given")[name].alias(name)
        for name in df.columns
        if name.lower() not in new_names
    ]
    return nested_df.select(*retained_cols, "added.*")
