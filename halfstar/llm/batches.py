"""Helpers for jobs that work on Arrow batches of texts inside Spark tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from halfstar.llm import word_hashes

#: Text bytes that one step of a task works on at a time, which bounds its memory.
SLICE_BYTES = 2 << 20


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``max_bytes`` of ``column`` each, which
    has texts or lists of numbers. A single longer one makes a slice of its own."""
    if batch.num_rows == 0:
        return
    values = batch.column(column)
    if pa.types.is_list(values.type):
        lengths, width = pc.list_value_length(values), values.type.value_type.bit_width // 8
    else:
        lengths, width = pc.binary_length(values), 1
    sizes = pc.fill_null(lengths, 0).to_numpy(zero_copy_only=False).astype(np.int64) * width
    group = (np.cumsum(sizes) - sizes) // max_bytes
    starts = np.flatnonzero(np.diff(group, prepend=-1))
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(int(start), int(end - start))
    release_memory()


def release_memory() -> None:
    """Give freed memory back to the system. Spark keeps a task's Python process for later
    tasks, and an idle process should not hold what its largest batch once took."""
    word_hashes.forget_powers()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def texts_of(batch: pa.RecordBatch, column: str) -> list[str]:
    """The texts of a column; a null counts as an empty text."""
    return [t or "" for t in batch.column(column).to_pylist()]


def add_columns(
    df: DataFrame,
    text_col: str,
    fields: list[T.StructField],
    make: Callable[[], Callable[[list[str]], list]],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """``df`` with new columns computed from its texts, without a shuffle.

    ``make`` runs once per task and returns the function that maps a list of texts to
    one sequence per field. An input column named like a new one is replaced.
    """
    added = {f.name for f in fields}
    if text_col in added:
        raise ValueError(f"the new columns may not replace the text column {text_col!r}")
    kept = df.select(*[df[f"`{c}`"] for c in df.columns if c not in added])
    schema = T.StructType([*kept.schema.fields, *fields])
    types = [arrow_type(f.dataType) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = None
        for batch in batches:
            for part in slices(batch, text_col, slice_bytes):
                compute = compute or make()
                new = compute(texts_of(part, text_col))
                new = [v if isinstance(v, pa.Array) else pa.array(v, t) for v, t in zip(new, types)]
                yield pa.RecordBatch.from_arrays([*part.columns, *new], names=schema.names)

    return kept.mapInArrow(run, schema)


def arrow_type(kind: T.DataType) -> pa.DataType:
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(kind)
