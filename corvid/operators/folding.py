"""Custom aggregates: rows of a key folded together by a function of the caller."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

# Rows that a task gathers before it folds them.
HELD_ROWS = 500_000


def _rows_of_last_key(table: pa.Table, keys: Sequence[str]) -> int:
    same = np.ones(table.num_rows, dtype=bool)
    for column, last in ((table[key], table[key][-1]) for key in keys):
        equal = pc.equal(column, last).fill_null(False) if last.is_valid else column.is_null()
        same &= equal.to_numpy()
    return int(same.sum())


def fold_by_key(df: DataFrame, keys: Sequence[str], fold: Callable[[pa.Table], pa.Table],
                held_rows: int = HELD_ROWS) -> DataFrame:
    """Aggregate rows by ``keys`` with a function of Arrow tables.

    ``fold`` gets rows of any number of keys and returns rows of the same
    columns that stand for them.  Folding what two parts were folded to must
    equal folding both parts at once, in any order.  Every task folds its own
    rows before the shuffle, and what arrives is folded as it streams by, so a
    key may have any number of rows.  Columns keep their types and nulls."""
    def before_shuffle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append(batch)
            rows += batch.num_rows
            if rows > held_rows:
                table = fold(pa.Table.from_batches(held))
                held, rows = table.to_batches(), table.num_rows
                if rows > held_rows // 2:
                    yield from held
                    held, rows = [], 0
        if rows:
            yield from fold(pa.Table.from_batches(held)).to_batches()

    def after_shuffle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if batch.num_rows:
                table = pa.Table.from_batches([batch])
                table = table if rest is None else pa.concat_tables([rest, table])
                # The last key may go on in the next batch.
                done = table.num_rows - _rows_of_last_key(table, keys)
                if done:
                    yield from fold(table.slice(0, done)).to_batches()
                rest = table.slice(done)
                rest = fold(rest) if rest.num_rows > held_rows else rest
        if rest is not None:
            yield from fold(rest).to_batches()

    return (df.mapInArrow(before_shuffle, df.schema).repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(after_shuffle, df.schema))
