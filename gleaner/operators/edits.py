"""The fewest edits between the old and the new lists of a row."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

EDITS = "n_removed int, n_added int, edits array<struct<change:string,position:int,value:string>>"


def fewest_edits(old: list, new: list) -> list[tuple[str, int, str]]:
    """Removals ('-', place in ``old``, value) and additions ('+', place in
    ``new``, value) that turn ``old`` into ``new``; no smaller set does.

    Follows, for each number of edits, the furthest points that can be reached
    on every diagonal of the two lists (Myers, 1986): the work grows with the
    number of edits, not with the product of the lengths.
    """
    furthest, history = {1: 0}, []
    for n_edits in range(len(old) + len(new) + 1):
        history.append(dict(furthest))
        for diagonal in range(-n_edits, n_edits + 1, 2):
            down = diagonal == -n_edits or (diagonal != n_edits and furthest[diagonal - 1] < furthest[diagonal + 1])
            x = furthest[diagonal + 1] if down else furthest[diagonal - 1] + 1
            while x < len(old) and x - diagonal < len(new) and old[x] == new[x - diagonal]:
                x += 1
            furthest[diagonal] = x
            if x >= len(old) and x - diagonal >= len(new):
                return _traced(old, new, history)
    raise AssertionError("unreachable: all removals and additions always do")


def _traced(old: list, new: list, history: list[dict[int, int]]) -> list[tuple[str, int, str]]:
    edits, x, y = [], len(old), len(new)
    for n_edits in range(len(history) - 1, 0, -1):
        before, diagonal = history[n_edits], x - y
        down = diagonal == -n_edits or (diagonal != n_edits and before[diagonal - 1] < before[diagonal + 1])
        diagonal += 1 if down else -1
        x, y = before[diagonal], before[diagonal] - diagonal
        edits.append(("+", y, new[y]) if down else ("-", x, old[x]))
    return edits[::-1]


def list_edits(df: DataFrame, keys: list[str], old: str, new: str) -> DataFrame:
    """The edits between two array<string> columns that are never null, for the
    rows in which they differ: ``keys``, ``n_removed``, ``n_added`` and ``edits``."""
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = T.StructType(df.select(*keys).schema.fields + T.StructType.fromDDL(EDITS).fields)
    arrow_schema = to_arrow_schema(schema)

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fewest_edits(a, b) for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            removed = [sum(change == "-" for change, *_ in edits) for edits in found]
            added = [len(edits) - n for edits, n in zip(found, removed)]
            as_rows = [[{"change": c, "position": p, "value": v} for c, p, v in edits] for edits in found]
            columns = [*batch.columns[2:], pa.array(removed), pa.array(added), pa.array(as_rows, arrow_schema.field("edits").type)]
            yield pa.RecordBatch.from_arrays([c.cast(f.type) for c, f in zip(columns, arrow_schema)], schema=arrow_schema)

    return df.filter(df[old] != df[new]).select(old, new, *keys).mapInArrow(edited, schema)
