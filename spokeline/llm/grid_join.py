"""Near-duplicate vectors by an epsilon grid order join on principal dimensions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spokeline.llm.common import prepare, stored
from spokeline.llm.components import connected_components, smallest_reachable

#: Leading principal dimensions whose grid cells order the vectors.
GRID_DIMENSIONS = 6
#: Most vectors in a block, the unit that tasks compare.
BLOCK_ROWS = 2048
#: Intervals of the order this short are compared vector by vector.
LEAF_ROWS = 256


def _matrix(column: pa.Array) -> np.ndarray:
    values = np.asarray(column.flatten(), dtype=np.float64)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def distinct_vectors(rows: DataFrame, id_column: str, vector_column: str, group_column: str) -> DataFrame:
    """One row per group and different vector: ``node``, its smallest id, and
    ``copies``, the number of rows with it.

    Leaves out rows without an id or a group, and vectors that are null, empty or zero or hold
    a component that is null or not finite.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return (rows.select(F.col(id_column).cast("long").alias("id"), F.col(group_column).alias("part"),
                        F.col(vector_column).cast("array<double>").alias("vector"))
            .where(F.col("id").isNotNull() & F.col("part").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
            # Adding zero turns negative zeros into zeros, which then group together.
            .groupBy("part", F.transform("vector", lambda x: x + F.lit(0.0)).alias("vector"))
            .agg(F.min("id").alias("node"), F.count("*").alias("copies")))


def principal_axes(vectors: DataFrame) -> np.ndarray:
    """Orthonormal axes of the unit vectors, those of greatest spread first. Every task
    sends one sum of products, summed again in Spark before it reaches the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            unit = _matrix(batch.column("vector"))
            unit = unit / np.linalg.norm(unit, axis=1, keepdims=True)
            total = total + unit.T @ unit
        if np.ndim(total):
            yield pa.record_batch({"cell": np.arange(total.size), "value": total.ravel()})

    cells = (vectors.select("vector").mapInArrow(run, "cell long, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").toArrow())
    size = int(round(len(cells) ** 0.5))
    return np.linalg.eigh(np.asarray(cells.column("value")).reshape(size, size))[1][:, ::-1]


def _bounds(points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return points.min(axis=0), points.max(axis=0)


def _apart(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray], reach: float) -> bool:
    """Whether all points of two boxes are provably further apart than ``reach``."""
    gap = np.maximum(0, np.maximum(a[0] - b[1], b[0] - a[1]))
    return float(gap @ gap) > reach * reach


def join_intervals(a: np.ndarray, b: np.ndarray, grid: int, reach: float, least: float,
                   emit, at: tuple[int, int] = (0, 0)) -> None:
    """Find all pairs with a product of at least ``least`` between two intervals of unit
    vectors in grid order, halving the longer one until both are short.

    ``emit`` gets row numbers of ``a`` and ``b``. Intervals whose boxes on the first
    ``grid`` axes lie further apart than ``reach`` are skipped.
    """
    if not len(a) or not len(b) or _apart(_bounds(a[:, :grid]), _bounds(b[:, :grid]), reach):
        return
    if max(len(a), len(b)) <= LEAF_ROWS:
        x, y = np.nonzero(a @ b.T >= least)
        if len(x):
            emit(x + at[0], y + at[1])
    elif len(a) >= len(b):
        half = len(a) // 2
        join_intervals(a[:half], b, grid, reach, least, emit, at)
        join_intervals(a[half:], b, grid, reach, least, emit, (at[0] + half, at[1]))
    else:
        half = len(b) // 2
        join_intervals(a, b[:half], grid, reach, least, emit, at)
        join_intervals(a, b[half:], grid, reach, least, emit, (at[0], at[1] + half))


def _blocks(vectors: DataFrame, axes: np.ndarray, reach: float) -> DataFrame:
    """Vectors in grid order, packed into blocks: their coordinates on the principal
    axes as binary, their nodes and copies, and their box on the grid's dimensions."""
    grid = min(GRID_DIMENSIONS, len(axes))

    def place(vectors: pa.Array) -> pa.Array:
        unit = _matrix(vectors)
        points = np.ascontiguousarray(unit / np.linalg.norm(unit, axis=1, keepdims=True) @ axes)
        cells = np.floor(points[:, :grid] / reach).astype(np.int64)
        return pa.StructArray.from_arrays([pa.array(cells.tolist(), pa.list_(pa.int64())),
                                           pa.array([p.tobytes() for p in points], pa.binary())],
                                          ["cells", "point"])

    def block(rows: list[dict]) -> pa.RecordBatch:
        points = b"".join(r["point"] for r in rows)
        low, high = _bounds(np.frombuffer(points).reshape(len(rows), -1)[:, :grid])
        values = {"part": rows[0]["part"], "block": min(r["node"] for r in rows), "low": low.tolist(),
                  "high": high.tolist(), "nodes": [r["node"] for r in rows],
                  "copies": [r["copies"] for r in rows], "points": points}
        return pa.RecordBatch.from_pylist([values], schema)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for row in (row for batch in batches for row in batch.to_pylist()):
            if held and (row["part"] != held[0]["part"] or len(held) == BLOCK_ROWS):
                yield block(held)
                held = []
            held.append(row)
        if held:
            yield block(held)

    schema = pa.schema({"part": pa.string(), "block": pa.int64(), "low": pa.list_(pa.float64()),
                        "high": pa.list_(pa.float64()), "nodes": pa.list_(pa.int64()),
                        "copies": pa.list_(pa.int64()), "points": pa.binary()})
    placed = vectors.select(F.col("part").cast("string").alias("part"), "node", "copies", F.arrow_udf(
        place, "struct<cells:array<long>, point:binary>")("vector").alias("at"))
    order = ["part", "at.cells", "node"]
    return (placed.repartitionByRange(*order).sortWithinPartitions(*order)
            .select("part", "node", "copies", "at.point")
            .mapInArrow(pack, "part string, block long, low array<double>, high array<double>, "
                              "nodes array<long>, copies array<long>, points binary"))


def _meetings(blocks: DataFrame, reach: float) -> DataFrame:
    """Pairs of blocks of one part, each with itself too, whose boxes come within reach.

    Blocks meet through the first dimension's cells that they cover, so distant ones
    are never paired; the other dimensions are compared after that.
    """
    boxes = blocks.select("part", "block", "low", "high")
    cell = lambda side, extra: (F.floor(F.col(side)[0] / reach) + extra).cast("long")
    left = boxes.select("part", F.col("block").alias("a"), F.col("low").alias("a_low"), F.col("high").alias("a_high"),
                        F.explode(F.sequence(cell("low", -1), cell("high", 1))).alias("cell"))
    right = boxes.select("part", F.col("block").alias("b"), F.col("low").alias("b_low"), F.col("high").alias("b_high"),
                         F.explode(F.sequence(cell("low", 0), cell("high", 0))).alias("cell"))
    gap = lambda x, y: F.zip_with(x, y, lambda p, q: F.greatest(p - q, F.lit(0.0)))
    square = F.aggregate(F.zip_with(gap("a_low", "b_high"), gap("b_low", "a_high"), lambda p, q: p + q),
                         F.lit(0.0), lambda total, d: total + d * d)
    return left.join(right, ["part", "cell"]).where((F.col("a") <= F.col("b")) & (square <= reach * reach)
                                                    ).select("a", "b").distinct()


def near_duplicates(rows: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding",
                    group_column: str = "label", least_cosine: float = 0.93) -> DataFrame:
    """Vectors of the same group linked by a cosine of ``least_cosine`` or more.

    Returns for each row its id, ``n_links``, the number of other rows linked to it
    directly, and ``component_id``, the smallest id that links reach. Rows without an id or a
    group, and vectors that are null, empty or zero or hold a component that is null
    or not finite, link with nothing. All vectors need the same number of components.

    Equal vectors are compared once. The others are sorted by the cells of a grid on
    their leading principal axes, cut into blocks, and blocks that may hold links are
    compared in parallel. A block pair gives one count for each vector and enough
    links to connect what belongs together, never all of its pairs.
    """
    prepare(rows.sparkSession)
    # Unit vectors with this cosine lie this far apart; the margin covers rounding.
    reach = float(np.sqrt(2 - 2 * least_cosine)) + 1e-9
    vectors = stored(distinct_vectors(rows, id_column, vector_column, group_column), "vectors")
    axes = principal_axes(vectors)
    blocks = stored(_blocks(vectors, axes, reach), "vector_blocks")
    grid = min(GRID_DIMENSIONS, len(axes))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pair in (pair for batch in batches for pair in batch.to_pylist()):
            sides = [(np.array(pair[f"{s}_nodes"]), np.array(pair[f"{s}_copies"]),
                      np.frombuffer(pair[f"{s}_points"]).reshape(len(pair[f"{s}_nodes"]), -1)) for s in "ab"]
            (a, a_copies, a_points), (b, b_copies, b_points) = sides
            same = pair["a"] == pair["b"]
            a_links, b_links = np.zeros(len(a), dtype=np.int64), np.zeros(len(b), dtype=np.int64)
            forest = [(a[:0], a[:0])]

            def emit(x: np.ndarray, y: np.ndarray) -> None:
                if same:
                    x, y = x[x != y], y[x != y]
                np.add.at(a_links, x, b_copies[y])
                np.add.at(b_links, y, a_copies[x])
                joined = smallest_reachable(np.append(forest[0][0], a[x]), np.append(forest[0][1], b[y]))
                forest[0] = tuple(side[joined[0] != joined[1]] for side in joined)

            join_intervals(a_points, b_points, grid, reach, least_cosine, emit)
            counted = [(a, a_links)] if same else [(a, a_links), (b, b_links)]
            for nodes, links in counted:
                yield pa.record_batch({"node": nodes, "low": nodes, "links": links})
            yield pa.record_batch({"node": forest[0][0], "low": forest[0][1],
                                   "links": np.zeros(len(forest[0][0]), dtype=np.int64)})

    side = lambda s: blocks.select(F.col("block").alias(s), *[
        F.col(c).alias(f"{s}_{c}") for c in ("nodes", "copies", "points")])
    # The second join deals the pairs out to tasks, so they are compared where it leaves them.
    found = stored(_meetings(blocks, reach).join(side("a"), "a").join(side("b").hint("merge"), "b")
                   .mapInArrow(compare, "node long, low long, links long"), "vector_links")
    counts = found.where("links > 0").groupBy("node").agg(F.sum("links").alias("links"))
    components = connected_components(found.where("node <> low").select("node", "low"))
    known = (vectors.join(counts, "node", "left").join(components, "node", "left")
             .select("part", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
                     F.coalesce("component", "node").alias("component")))
    own = rows.select(F.col(id_column), F.when(F.col(id_column).isNotNull(), F.col(group_column)).alias("part"), F.transform(
        F.col(vector_column).cast("array<double>"), lambda x: x + F.lit(0.0)).alias("vector"))
    return own.join(known, ["part", "vector"], "left").select(
        id_column, F.coalesce("links", F.lit(0)).alias("n_links"),
        F.coalesce("component", F.col(id_column).cast("long")).alias("component_id"))
