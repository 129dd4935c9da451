"""Count sketches of a whole corpus: one array per task, merged by Spark.

A sketch has a fixed number of cells. A value's hash picks its cell, and a
cell counts all values that fall into it, so a cell never says less than the
count of any of its values. The merged sketch has the same size for every
input, which is what makes it safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

#: Cells that travel in one row.
PART_CELLS = 1 << 16
#: Columns of a row that carries a part of a task's sketch.
SKETCH_COLUMNS = "part int, cells binary"
_DENSE, _SPARSE = b"d", b"s"


class CountSketch:
    """Counts of hashed values; counts stop at the largest 16-bit number."""

    def __init__(self, bits: int):
        self.shift = np.uint64(64 - bits)
        self.counts = np.zeros(1 << bits, np.uint32)

    def add(self, hashes: np.ndarray) -> None:
        np.add.at(self.counts, (hashes >> self.shift).astype(np.int64), np.uint32(1))

    def parts(self) -> Iterator[tuple[int, bytes]]:
        """Non-empty parts as (number, 16-bit counts); few counts travel with their places."""
        for part, cells in enumerate(self.counts.reshape(-1, min(PART_CELLS, len(self.counts)))):
            used = np.flatnonzero(cells)
            counts = np.minimum(cells, 65535).astype("<u2")
            if 0 < len(used) < len(cells) // 2:
                yield part, _SPARSE + np.concatenate([used.astype("<u2"), counts[used]]).tobytes()
            elif len(used):
                yield part, _DENSE + counts.tobytes()


def _merge_parts(least: int) -> Callable:
    """Add up one part of all sketches: its counts, or a bit for each count of `least` or more."""

    def run(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(PART_CELLS, np.uint32)
        for batch in batches:
            for cells in batch.column("cells"):
                cells = cells.as_py()
                own = np.frombuffer(cells, "<u2", offset=1)
                if cells[:1] == _SPARSE:
                    places, counts = own[: len(own) // 2], own[len(own) // 2 :]
                    total[places] = np.minimum(total[places] + counts, 65535)
                else:
                    total[: len(own)] = np.minimum(total[: len(own)] + own, 65535)
        cells = np.packbits(total >= least) if least else total.astype("<u2")
        yield pa.RecordBatch.from_pydict({"part": pa.array([key[0].as_py()], pa.int32()), "cells": pa.array([cells.tobytes()], pa.binary())})

    return run


def _merged(parts: DataFrame, least: int, empty: np.ndarray) -> np.ndarray:
    rows = parts.select("part", "cells").groupBy("part").applyInArrow(_merge_parts(least), SKETCH_COLUMNS).collect()
    for row in rows:
        empty[row.part] = np.frombuffer(row.cells, empty.dtype)
    return empty.reshape(-1)


def merged_counts(parts: DataFrame, bits: int) -> np.ndarray:
    """Add up the tasks' sketches; returns 2**bits counts of two bytes each."""
    return _merged(parts, 0, np.zeros((max(1, (1 << bits) // PART_CELLS), PART_CELLS), np.uint16))[: 1 << bits]


def merged_cells(parts: DataFrame, bits: int, least: int) -> np.ndarray:
    """Which of the 2**bits cells have counted `least` or more: one bit each, eight to a byte."""
    return _merged(parts, least, np.zeros((max(1, (1 << bits) // PART_CELLS), PART_CELLS // 8), np.uint8))[: (1 << bits) // 8]


def seen(counts: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """What a merged sketch says of each hash: never less than its true count."""
    bits = (len(counts) - 1).bit_length()
    return counts[(hashes >> np.uint64(64 - bits)).astype(np.int64)]


def marked(cells: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the cell of each hash is marked in what `merged_cells` returned."""
    cell = (hashes >> np.uint64(64 - (8 * len(cells) - 1).bit_length())).astype(np.int64)
    return (cells[cell >> 3] >> (7 - (cell & 7)).astype(np.uint8)) & 1 == 1


def column_cells(df: DataFrame, column: str, bits: int, least: int = 1) -> np.ndarray:
    """Cells of a column's hashed values that hold `least` of its rows or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = CountSketch(bits)
        for batch in batches:
            sketch.add(batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64))
        for part, cells in sketch.parts():
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.int32()), pa.array([cells])], ["part", "cells"])

    return merged_cells(df.select(column).mapInArrow(run, SKETCH_COLUMNS), bits, least)


def in_cells(df: DataFrame, column: str, cells: Broadcast, inside: bool = True) -> DataFrame:
    """Rows whose hashed `column` lies in a marked cell, or with `inside` false the others."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = marked(cells.value, batch.column(column).to_numpy(zero_copy_only=False).view(np.uint64))
            yield batch.filter(pa.array(found == inside))

    return df.mapInArrow(run, df.schema)
