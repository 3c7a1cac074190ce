"""Link vectors of high cosine similarity with an epsilon grid order join.

On the unit sphere a cosine bound is a distance bound, epsilon.  The vectors are
sorted by their cells in an epsilon grid over the leading principal directions
and cut into intervals.  Two intervals are joined recursively, and whatever lies
provably farther apart than epsilon is skipped.  The length of what the leading
directions leave out of a vector counts as one more coordinate.  Principal directions only steer
the pruning: any directions give the same links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taglab.llm.common import written
from taglab.llm.graph import Forest, components

SAMPLE_VECTORS = 4_000  # vectors that the principal directions are taken from, at most
DIRECTIONS = 8  # leading directions used for sorting and skipping
BLOCK = 2_048  # vectors in a sorted interval
LEAF = 256  # intervals of this size are compared directly
SLACK = 1e-7  # more than rounding can add to a distance


def unit_vectors(vectors: DataFrame) -> DataFrame:
    """vec_id and the unit vector in double precision, as bytes; NULL where a vector is null, zero or has no finite value somewhere."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = []
            for value in batch["embedding"]:
                v = np.array(value.as_py() or [], np.float64) if value.is_valid else np.empty(0)
                v = v / top if (top := np.abs(v).max(initial=0)) and np.isfinite(top) else np.zeros(0)
                units.append((v / np.linalg.norm(v) + 0.0).tobytes() if len(v) else None)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], pa.array(units, pa.binary())], ["vec_id", "unit"])

    return vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).mapInArrow(run, "vec_id long, unit binary")


def principal_directions(units: DataFrame) -> dict[int, np.ndarray]:
    """Leading directions by vector size in bytes, from a bounded sample of the vectors."""
    sample = units.orderBy(F.xxhash64("unit")).limit(SAMPLE_VECTORS).collect()
    found: dict[int, list[bytes]] = {}
    for row in sample:
        found.setdefault(len(row["unit"]), []).append(row["unit"])
    result = {}
    for size, rows in found.items():
        matrix = np.frombuffer(b"".join(rows)).reshape(len(rows), -1)
        result[size] = np.linalg.eigh(matrix.T @ matrix)[1][:, ::-1][:, :DIRECTIONS]
    return result


def interval_end(cells: np.ndarray) -> int:
    """Where to end an interval of sorted cells: at the border of the widest cells in its last three quarters."""
    differs = cells[1:] != cells[:-1]
    level = np.where(differs.any(1), differs.argmax(1), cells.shape[1])[len(cells) // 4 :]
    if level.min(initial=cells.shape[1]) == cells.shape[1]:
        return len(cells)
    return len(cells) - int(level[::-1].argmin()) - 1


def sorted_blocks(units: DataFrame, epsilon: float) -> DataFrame:
    """Intervals of the grid order: block, size in bytes of a vector, ids, units and the bounds low and high of their coordinates."""
    directions = principal_directions(units)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for unit in batch["unit"].to_pylist():
                basis = directions.get(len(unit), np.eye(len(unit) // 8)[:, :DIRECTIONS])
                rows.append(np.pad(np.frombuffer(unit) @ basis, (0, max(0, DIRECTIONS - basis.shape[1]))))
            at = np.array(rows).reshape(-1, DIRECTIONS)
            left_out = np.sqrt(np.maximum(0, 1 - (at * at).sum(1)))
            cells = pa.array(np.floor(at / epsilon).astype(np.int64).tolist(), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, cells, pa.array(np.column_stack([at, left_out]).tolist(), pa.list_(pa.float64()))], [*batch.schema.names, "cell", "at"])

    placed = units.select("vec_id", "n", "unit").mapInArrow(place, "vec_id long, n long, unit binary, cell array<long>, at array<double>")
    order = [F.length("unit"), "cell", "vec_id"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[dict] = []

        def block(rows: list[dict]) -> pa.RecordBatch:
            at = np.array([r["at"] for r in rows])
            return pa.RecordBatch.from_pylist(
                [{
                    "width": len(rows[0]["unit"]), "ids": [r["vec_id"] for r in rows], "counts": [r["n"] for r in rows],
                    "units": b"".join(r["unit"] for r in rows), "at": at.ravel().tolist(), "low": at.min(0).tolist(), "high": at.max(0).tolist(),
                }],
                schema,
            )

        for batch in batches:
            for row in batch.to_pylist():
                if waiting and len(waiting[0]["unit"]) != len(row["unit"]):
                    yield block(waiting)
                    waiting = []
                elif len(waiting) == BLOCK:
                    end = interval_end(np.array([r["cell"] for r in waiting]))
                    yield block(waiting[:end])
                    waiting = waiting[end:]
                waiting.append(row)
        if waiting:
            yield block(waiting)

    doubles = pa.list_(pa.float64())
    schema = pa.schema(
        {"width": pa.int64(), "ids": pa.list_(pa.int64()), "counts": pa.list_(pa.int64()), "units": pa.binary(), "at": doubles, "low": doubles, "high": doubles}
    )
    blocks = placed.repartitionByRange(*order).sortWithinPartitions(*order)
    blocks = blocks.mapInArrow(cut, "width long, ids array<long>, counts array<long>, units binary, at array<double>, low array<double>, high array<double>")
    return written(blocks.withColumn("block", F.monotonically_increasing_id()), "vector-blocks")


def near_intervals(blocks: DataFrame, epsilon: float) -> DataFrame:
    """The pairs of blocks (a with the columns of ``blocks``, and b) that may hold links, a.block <= b.block.

    Every task reads its blocks from their files.  Shuffled, each block would be
    written once for each of its partners, which grows with the square of the input.
    """
    a, b = (blocks.select(F.struct(*blocks.columns).alias(side), F.col("low").alias(f"{side}_low"), F.col("high").alias(f"{side}_high")) for side in "ab")
    gaps = F.transform(F.arrays_zip("a_low", "a_high", "b_low", "b_high"), lambda x: F.greatest(F.lit(0.0), x["a_low"] - x["b_high"], x["b_low"] - x["a_high"]))
    distance = F.aggregate(gaps, F.lit(0.0), lambda total, gap: total + gap * gap)
    # As a difference, since Spark would shuffle by widths that are compared directly, and most often all are equal.
    near = (F.col("a.width") - F.col("b.width") == 0) & (F.col("a.block") <= F.col("b.block")) & (distance <= epsilon**2 + SLACK)
    return a.crossJoin(b).where(near).select("a", "b")


def join_intervals(a: dict, b: dict, epsilon: float, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j) of all pairs with a cosine of ``least`` or more between two sorted intervals."""
    pending = [(0, len(a["units"]), 0, len(b["units"]))]
    while pending:
        i, i_end, j, j_end = pending.pop()
        gap = np.maximum(0, np.maximum(a["at"][i:i_end].min(0) - b["at"][j:j_end].max(0), b["at"][j:j_end].min(0) - a["at"][i:i_end].max(0)))
        if gap @ gap > epsilon**2 + SLACK:
            continue
        if max(i_end - i, j_end - j) <= LEAF:
            x, y = np.nonzero(a["units"][i:i_end] @ b["units"][j:j_end].T >= least)
            yield x + i, y + j
        elif i_end - i >= j_end - j:
            middle = (i + i_end) // 2
            pending += [(i, middle, j, j_end), (middle, i_end, j, j_end)]
        else:
            middle = (j + j_end) // 2
            pending += [(i, i_end, j, middle), (i, i_end, middle, j_end)]


def link_vectors(vectors: DataFrame, least: float = 0.9) -> DataFrame:
    """vec_id, n_links, component_id and kept for every row of vectors (vec_id, embedding).

    Two vectors are linked if their cosine is ``least`` (above 0) or more.
    Equal vectors count as one in the join, with their number.  A vector that is
    NULL, zero, or holds a NULL or non-finite value links with nothing, as do
    vectors of different lengths.  Only the first row of a component, by vec_id,
    is kept.
    """
    epsilon = float(np.sqrt(2 - 2 * least))
    units = written(unit_vectors(vectors), "unit-vectors")
    distinct = units.where("unit is not null").groupBy("unit").agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("n"))
    distinct = written(distinct, "distinct-vectors")
    blocks = sorted_blocks(distinct, epsilon)

    def side(block: dict) -> dict:
        n = len(block["ids"])
        return {"ids": np.array(block["ids"]), "counts": np.array(block["counts"]), "units": np.frombuffer(block["units"]).reshape(n, -1), "at": np.array(block["at"]).reshape(n, -1)}

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                first, second = (batch[name][row].as_py() for name in "ab")
                same, a, b = first["block"] == second["block"], side(first), side(second)
                n = len(a["ids"])
                ids = a["ids"] if same else np.concatenate([a["ids"], b["ids"]])
                links, forest = np.zeros(len(ids), np.int64), Forest(len(ids))
                for i, j in join_intervals(a, b, epsilon, least):
                    if same:
                        i, j = i[i != j], j[i != j]
                    np.add.at(links, i, b["counts"][j])
                    if not same:
                        np.add.at(links, j + n, a["counts"][i])
                        j = j + n
                    forest.link(i, j)
                linked = np.flatnonzero(links)
                yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(links[linked]), pa.array(ids[forest.roots()[linked]])], ["vec_id", "links", "root"])

    found = written(near_intervals(blocks, epsilon).mapInArrow(compare, "vec_id long, links long, root long"), "vector-links")
    groups = components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "first_id")
    links = found.groupBy(F.col("vec_id").alias("first_id")).agg(F.sum("links").alias("links"))
    known = distinct.select("unit", F.col("vec_id").alias("first_id"), "n").join(links, "first_id", "left").join(groups, "first_id", "left")
    component = F.coalesce("component", "first_id", "vec_id")
    return units.join(known, "unit", "left").select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("n") - 1, F.lit(0))).alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )
