"""Streaming over rows that arrive sorted by a group key, with bounded memory."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def grouped_rows(
    batches: Iterator[pa.RecordBatch], key: str, most: int
) -> Iterator[tuple[pa.Table, bool]]:
    """Tables of whole groups, marked True; groups of over ``most`` rows come in parts, marked False."""
    held: list[pa.RecordBatch] = []  # whole groups so far, and the last group as far as it came
    rows = 0
    oversize = None
    for batch in batches:
        if not len(batch):
            continue
        keys = batch[key].to_numpy(zero_copy_only=False)
        if oversize is not None:
            n = int(np.searchsorted(keys != oversize, True)) if (keys != oversize).any() else len(keys)
            if n:
                yield pa.Table.from_batches([batch.slice(0, n)]), False
            if n == len(keys):
                continue
            batch, keys, oversize = batch.slice(n), keys[n:], None
        held.append(batch)
        rows += len(batch)
        if rows <= most:
            continue
        table = pa.Table.from_batches(held)
        keys = table[key].to_numpy()
        starts = np.r_[0, np.flatnonzero(keys[1:] != keys[:-1]) + 1]
        yield from _split(table.slice(0, starts[-1]), starts, most)
        last = table.slice(starts[-1]).combine_chunks()
        if len(last) > most:
            yield last, False
            oversize, held, rows = keys[-1], [], 0
        else:
            held, rows = last.to_batches(), len(last)
    if held:
        yield pa.Table.from_batches(held), True


def _split(table: pa.Table, starts: np.ndarray, most: int) -> Iterator[tuple[pa.Table, bool]]:
    """Finished groups: large ones apart, so that every part marked False belongs to one group."""
    sizes = np.diff(np.r_[starts[starts < len(table)], len(table)])
    begin = at = 0
    for size in sizes.tolist():
        if size > most:
            if at > begin:
                yield table.slice(begin, at - begin), True
            yield table.slice(at, size), False
            begin = at + size
        at += size
    if at > begin:
        yield table.slice(begin, at - begin), True
