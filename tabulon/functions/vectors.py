"""Feature-vector helpers: pick slots, expand vectors, name slots.

Slot picks work on the array columns the tables hold (a dense ``array<double>``
or a sparse ``size``/``indices``/``values`` triple) with native array
functions, so no vector object is built per row.  For ``pyspark.ml`` vector
columns, :func:`select_slots` keeps sparse vectors sparse.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.ml.feature import VectorSlicer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ATTR_GROUPS = ("numeric", "binary", "nominal")


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _check_picks(picks: Sequence[int]) -> list[int]:
    out = [int(p) for p in picks]
    if any(p < 0 for p in out):
        raise ValueError(f"slot numbers must be at least 0: {out}")
    return out


def pick_dense(values: str | Column, picks: Sequence[int]) -> Column:
    """Element j is ``values[picks[j]]`` (slots from 0); order and repeats count.

    A pick beyond the row's length fails the job rather than reading null.
    """
    picks = _check_picks(picks)
    arr = _col(values)
    chosen = F.array(*[arr.getItem(p) for p in picks]).cast("array<double>")
    if not picks:
        return F.when(arr.isNotNull(), chosen)
    too_short = F.size(arr) <= max(picks)
    return F.when(arr.isNull(), F.lit(None).cast("array<double>")).when(
        too_short, F.raise_error(F.concat(F.lit("slot pick beyond vector length "), F.size(arr).cast("string")))
    ).otherwise(chosen)


def pick_sparse(size: str | Column, indices: str | Column, values: str | Column, picks: Sequence[int]) -> Column:
    """Values of a sparse vector at ``picks`` (0.0 where nothing is stored).

    The vector has length ``size`` and ``values[j]`` at slot ``indices[j]``.
    Null lists mean a null vector, which gives null.  A pick at or beyond
    ``size`` fails the job rather than reading zero.
    """
    picks = _check_picks(picks)
    idx, vals, n = _col(indices), _col(values), _col(size)
    cells = []
    for p in picks:
        pos = F.array_position(idx, F.lit(p)).cast("int")
        cells.append(F.when(pos > 0, F.element_at(vals, pos)).otherwise(F.lit(0.0)))
    chosen = F.array(*cells).cast("array<double>")
    out = F.when(idx.isNull() | vals.isNull(), F.lit(None).cast("array<double>"))
    if picks:
        out = out.when(
            n <= max(picks), F.raise_error(F.concat(F.lit("slot pick beyond vector size "), n.cast("string")))
        )
    return out.otherwise(chosen)


def to_array(vector: str | Column) -> Column:
    """A vector column as ``array<double>``; null stays null."""
    v = _col(vector)
    return F.when(v.isNotNull(), vector_to_array(v))


def class_sum(values: str | Column) -> Column:
    """Sum of an array's elements (the votes or probabilities of all classes)."""
    return F.aggregate(_col(values), F.lit(0.0), lambda acc, x: acc + x)


def select_slots(df: DataFrame, vector_col: str, indices: Sequence[int], output_col: str) -> DataFrame:
    """Vector of the slots ``indices`` of ``vector_col``, in that order.

    Distinct indices go through ``VectorSlicer``, which keeps sparse vectors
    sparse; repeated or empty index lists fall back to a dense array pick.  A
    null vector gives null; an index at or beyond the vector size fails.
    When the column's metadata declares its width the indices are checked once
    up front; otherwise each row's size is checked.
    """
    indices = _check_picks(indices)
    v = F.col(vector_col)
    declared = _declared_width(df, vector_col)
    if declared is not None and indices and max(indices) >= declared:
        raise ValueError(f"slot index {max(indices)} beyond vector width {declared}")
    size = F.size(vector_to_array(F.coalesce(v, array_to_vector(F.array(F.lit(0.0))))))
    checked = df
    if indices and declared is None:
        checked = df.where(
            F.when(v.isNull() | (size > max(indices)), F.lit(True)).otherwise(
                F.raise_error(F.lit("slot index beyond vector size"))
            )
        )
    if indices and len(set(indices)) == len(indices):
        placeholder = array_to_vector(F.array_repeat(F.lit(0.0), max(indices) + 1))
        filled = checked.withColumn("_slot_in", F.coalesce(v, placeholder))
        sliced = VectorSlicer(inputCol="_slot_in", outputCol="_slot_out", indices=indices).transform(filled)
        return sliced.withColumn(output_col, F.when(v.isNotNull(), F.col("_slot_out"))).drop("_slot_in", "_slot_out")
    picked = pick_dense(vector_to_array(v), indices)
    return checked.withColumn(output_col, F.when(v.isNotNull(), array_to_vector(picked)))


def _declared_width(df: DataFrame, vector_col: str) -> int | None:
    meta = df.schema[vector_col].metadata
    if isinstance(meta, str):
        meta = json.loads(meta)
    width = meta.get("ml_attr", {}).get("num_attrs")
    return int(width) if width is not None else None


def slot_metadata(slots: Iterable[tuple[int, str, str]]) -> dict:
    """``ml_attr`` column metadata naming each slot ``(idx, name, group)``."""
    slots = sorted(slots)
    attrs: dict[str, list] = {}
    for idx, name, group in slots:
        if group not in ATTR_GROUPS:
            raise ValueError(f"unknown attribute group {group!r}")
        attrs.setdefault(group, []).append({"idx": int(idx), "name": str(name)})
    width = max((s[0] for s in slots), default=-1) + 1
    return {"ml_attr": {"attrs": attrs, "num_attrs": width}}


def with_slot_names(df: DataFrame, vector_col: str, slots: Iterable[tuple[int, str, str]]) -> DataFrame:
    """Attach slot names to ``vector_col`` so models and readers can name slots."""
    return df.withColumn(vector_col, F.col(vector_col).alias(vector_col, metadata=slot_metadata(slots)))


def slot_names(df: DataFrame, vector_col: str, width: int | None = None) -> list[tuple[int, str, str]]:
    """``(idx, name, group)`` for every slot of ``vector_col``, matched on ``idx``.

    All attribute groups are read (numeric, binary and nominal), so a one-hot
    slot placed before numeric slots cannot shift names.  Slots without a
    name are named by their index.
    """
    meta = df.schema[vector_col].metadata
    if isinstance(meta, str):
        meta = json.loads(meta)
    ml_attr = meta.get("ml_attr", {})
    named = {}
    for group, entries in ml_attr.get("attrs", {}).items():
        for entry in entries:
            named[int(entry["idx"])] = (entry.get("name", f"slot_{entry['idx']}"), group)
    total = width if width is not None else max(ml_attr.get("num_attrs", 0), max(named, default=-1) + 1)
    return [(i, *named.get(i, (f"slot_{i}", "numeric"))) for i in range(total)]
