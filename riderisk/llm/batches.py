"""Run a Python function over the text column of a DataFrame in bounded pieces."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T

PIECE_BYTES = 1 << 20


def pieces(batch: pa.RecordBatch, column: str, most_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch between rows so that a piece holds about ``most_bytes`` of text.

    A single longer text makes a piece of its own, so texts stay whole.
    """
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + most_bytes, side="right")))
        yield batch.slice(start, stop - start)
        start = stop


def add_columns(frame: DataFrame, text: str, fields: list[T.StructField],
                prepare: Callable[[], Callable[[list[str]], list[pa.Array]]], most_bytes: int = PIECE_BYTES,
                finish: Callable[[], None] | None = None) -> DataFrame:
    """Append columns computed from a text column; a NULL text counts as empty.

    ``prepare`` runs once per task and returns the function that turns a list of
    texts into one Arrow array per new field; ``finish`` runs at the task's end, as
    Python workers and what they hold are used again.  An input column that has the name
    of a new one is replaced.
    """
    new = {f.name.lower() for f in fields}
    kept = [f for f in frame.schema.fields if f.name.lower() not in new]
    names = [f.name for f in kept]
    # A text that stays in the result is not sent to Python a second time.
    sent = any(f.name == text and isinstance(f.dataType, T.StringType) for f in kept)
    column = text if sent else "__text"
    source = frame if sent else frame.withColumn(column, frame[text].cast("string"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work = prepare()
        for batch in batches:
            for piece in pieces(batch, column, most_bytes):
                texts = [t or "" for t in piece.column(column).to_pylist()]
                columns = [piece.column(n) for n in names] + work(texts)
                yield pa.RecordBatch.from_arrays(columns, names + [f.name for f in fields])
        if finish:
            finish()
        pa.default_memory_pool().release_unused()  # else the worker keeps it through the tasks of later stages

    return source.select(*[source[n] for n in names], *([] if sent else [column])).mapInArrow(run, T.StructType(kept + fields))
