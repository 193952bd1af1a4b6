"""Small helpers for functions that run on Arrow batches inside Spark tasks."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pyarrow as pa

from riskframe.session import ship_to_workers


def pieces(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """Cut incoming batches into pieces of at most ``rows`` rows, so that the Python
    objects made from long texts stay few at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


ship_to_workers(sys.modules[__name__])
