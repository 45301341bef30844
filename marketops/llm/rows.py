"""Arrow batches as streams of plain rows and back, for jobs that walk sorted rows one after the other."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa

ROWS_PER_BATCH = 5_000


def rows_of(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of all batches in order, a bounded part of them in memory at a time."""
    for batch in batches:
        for at in range(0, len(batch), ROWS_PER_BATCH):
            yield from zip(*(column.to_pylist() for column in batch.slice(at, ROWS_PER_BATCH).columns))


def batches_of(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows packed into batches of a bounded number of rows."""
    rows = iter(rows)
    while part := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*part), schema)], schema=schema)
