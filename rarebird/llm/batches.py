"""Arrow batches from Python rows, and batches of texts by size, for functions that run inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa

#: Characters of text that models work on at once; their arrays take some 50 times as much memory.
TOGETHER = 2_000_000


def record_batch(rows: list[tuple], **types: pa.DataType) -> pa.RecordBatch:
    """A batch of ``rows`` with one named, typed column per value; works without rows too."""
    columns = list(zip(*rows)) or [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], names=list(types))


def parts_by_size[T: (bytes, str)](texts: Iterable[T], limit: int = TOGETHER) -> Iterator[list[T]]:
    """``texts`` in order, in lists of up to ``limit`` bytes or characters together; a longer text has a list of its own."""
    part, size = [], 0
    for text in texts:
        if part and size + len(text) > limit:
            yield part
            part, size = [], 0
        part.append(text)
        size += len(text)
    if part:
        yield part
