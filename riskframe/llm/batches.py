"""Walking through the rows of a task in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text taken up at once; what is derived from a text can be many times its size.
SLICE_BYTES = 1 << 20


def text_slices(batches: Iterable[pa.RecordBatch], size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in order, in slices with at most ``size`` bytes in column ``text``, or with one row."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        at = 0
        while at < len(ends):
            before = ends[at - 1] if at else 0
            end = max(at + 1, int(np.searchsorted(ends, before + size, side="right")))
            yield batch.slice(at, end - at)
            at = end


def whole_groups(batches: Iterable[pd.DataFrame], keys: Sequence[str]) -> Iterator[tuple[pd.DataFrame, np.ndarray]]:
    """Frames that hold only complete groups of rows sorted by ``keys``, with the edges of the groups in them.

    A group that goes on in the next batch waits for it; no more than one
    batch and one group are held at a time.
    """
    rest: pd.DataFrame | None = None
    for batch in batches:
        frame = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if not len(frame):
            continue
        edges = _edges(frame, keys)
        if len(edges) > 2:
            yield frame.iloc[:edges[-2]], edges[:-1]
        rest = frame.iloc[edges[-2]:].reset_index(drop=True)
    if rest is not None:
        yield rest, np.array([0, len(rest)])


def _edges(frame: pd.DataFrame, keys: Sequence[str]) -> np.ndarray:
    values = frame[list(keys)].to_numpy()
    changes = np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1
    return np.concatenate(([0], changes, [len(frame)]))
