"""Helpers for operators that work on Arrow batches of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc


def by_text_size(batches: Iterator[pa.RecordBatch], column: str = "text",
                 max_bytes: int = 4_000_000) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows holding about ``max_bytes`` of text each.

    Every row is passed on whole; a single text above the limit comes alone.
    Null texts become empty.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column), "")
        batch = batch.set_column(batch.schema.get_field_index(column), column, texts)
        start, held = 0, 0
        for row, size in enumerate(pc.binary_length(texts).to_pylist()):
            if held and held + size > max_bytes:
                yield batch.slice(start, row - start)
                start, held = row, 0
            held += size
        if start < batch.num_rows:
            yield batch.slice(start)
