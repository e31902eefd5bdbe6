"""Exact top-k search by inner product over vectors bucketed by length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spokeline.llm.common import prepare, stored

#: Most vectors in a bucket, and most queries that meet it at once.
BUCKET_ROWS = 4096
#: Most buckets, and most blocks of queries, that one task compares.
TILE_BLOCKS = 16
#: Cosine a query needs within a bucket from which single coordinates are looked at
#: first. Below it too few vectors would drop out to be worth the look.
COORDINATE_COSINE = 0.75
# Relative slack of bounds, far above the rounding of products.
SLACK = 1e-9

BLOCK = ("place int, longest double, ids array<long>, lengths array<double>, vectors binary")


def _blocks(vectors: DataFrame) -> DataFrame:
    """Pack sorted partitions into blocks of up to ``BUCKET_ROWS`` vectors. ``place`` is the partition's number."""
    def block(rows: list[dict]) -> pa.RecordBatch:
        table = np.array([r["vector"] for r in rows], dtype=np.float64)
        lengths = np.linalg.norm(table, axis=1)
        order = np.argsort(-lengths, kind="stable")
        values = {"longest": float(lengths.max()), "ids": [rows[i]["id"] for i in order],
                  "lengths": lengths[order].tolist(), "vectors": table[order].tobytes(),
                  "place": TaskContext.get().partitionId()}
        return pa.RecordBatch.from_pylist([values], schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[dict] = []
        for batch in batches:
            held += batch.to_pylist()
            while len(held) >= BUCKET_ROWS:
                yield block(held[:BUCKET_ROWS])
                held = held[BUCKET_ROWS:]
        if held:
            yield block(held)

    schema = pa.schema({"place": pa.int32(), "longest": pa.float64(), "ids": pa.list_(pa.int64()),
                        "lengths": pa.list_(pa.float64()), "vectors": pa.binary()})
    return vectors.select("id", "vector").mapInArrow(run, BLOCK)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        places = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))[:k]]


def search_bucket(queries: np.ndarray, query_ids: np.ndarray, needed: np.ndarray, bucket: np.ndarray,
                  ids: np.ndarray, lengths: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query that a bucket may serve, its place and the ids and scores of up to
    ``k`` best vectors that score at least what the query already ``needed``, or less by
    no more than rounding: the same product may differ in its last digits elsewhere.

    ``lengths`` falls. What a query needs, divided by its length and the bucket's
    greatest, is the cosine it needs here. Above one, the bucket is skipped. If it is
    high, vectors are dropped whose value on the query's largest coordinate rules that
    cosine out; otherwise those too short for it. Only the rest are multiplied.
    """
    sizes = np.linalg.norm(queries, axis=1)
    bounds = sizes * lengths[0]
    cosines = np.full(len(queries), -1.0)
    np.divide(needed, bounds, out=cosines, where=(bounds > 0) & np.isfinite(needed))
    cosines[(bounds == 0) & (needed > 0)] = np.inf
    enough = needed - SLACK * bounds
    open_ones = np.flatnonzero(cosines <= 1 + SLACK)
    by_length = open_ones[cosines[open_ones] < COORDINATE_COSINE]
    # Enough of the bucket's longest vectors for each of these queries.
    reach = np.full(len(queries), len(lengths))
    positive = by_length[(cosines[by_length] > 0)]
    least = enough[positive] / sizes[positive]
    reach[positive] = np.searchsorted(-lengths, -least, side="right")
    products = queries[by_length] @ bucket[:max(reach[by_length], default=0)].T
    for row, query in enumerate(by_length):
        places = np.flatnonzero((products[row] >= enough[query])
                                & (ids[:products.shape[1]] != query_ids[query]))
        chosen = places[_best(products[row][places], ids[places], k)]
        yield query, ids[chosen], products[row][chosen]
    units = bucket / np.maximum(lengths, 1e-300)[:, None]
    for query in open_ones[cosines[open_ones] >= COORDINATE_COSINE]:
        unit = queries[query] / sizes[query]
        axis = int(np.abs(unit).argmax())
        rest = np.sqrt(np.maximum(0, 1 - unit[axis] ** 2) * np.maximum(0, 1 - units[:, axis] ** 2))
        places = np.flatnonzero((unit[axis] * units[:, axis] + rest >= cosines[query] - SLACK)
                                & (ids != query_ids[query]))
        scores = bucket[places] @ queries[query]
        places, scores = places[scores >= enough[query]], scores[scores >= enough[query]]
        chosen = _best(scores, ids[places], k)
        yield query, ids[places[chosen]], scores[chosen]


def top_k(queries: DataFrame, candidates: DataFrame, k: int, id_column: str = "vec_id",
          vector_column: str = "embedding") -> DataFrame:
    """For each query the ``k`` candidates with the highest inner products, exactly.

    Returns ``query_id``, ``rank`` from 1, the candidate's id and ``score``, ties to the
    smaller id. A query never finds rows with its own id. Vectors that are null or hold
    a component that is null or not finite take no part; all others need the same
    number of components. A query id that occurs again counts once, with the smallest of its vectors,
    as arrays compare. With fewer than ``k`` candidates all are returned.

    The bucket of the longest vectors serves every query first, which tells what score
    each needs elsewhere. Then blocks of queries meet all buckets whose vectors are long enough
    for that score, in tiles of neighbouring buckets, so a block is sent once for each tile.
    """
    prepare(queries.sparkSession)
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    read = lambda rows: (rows.select(F.col(id_column).alias("id"), F.col(vector_column).cast(
        "array<double>").alias("vector")).where(F.forall("vector", finite)))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    order = [length.desc(), F.col("id")]
    # As many partitions as there are full buckets, so that none is much shorter.
    parts = max(1, -(-candidates.count() // BUCKET_ROWS))
    buckets = stored(_blocks(read(candidates).repartitionByRange(parts, *order).sortWithinPartitions(*order)), "buckets")
    asked = stored(_blocks(read(queries).groupBy("id").agg(F.min("vector").alias("vector"))), "queries")

    def unpack(row: dict, prefix: str = "") -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        ids = np.array(row[f"{prefix}ids"], dtype=np.int64)
        return (np.frombuffer(row[f"{prefix}vectors"]).reshape(len(ids), -1), ids,
                np.array(row[f"{prefix}lengths"]))

    side = buckets.select(*[F.col(c).alias(f"b_{c}") for c in ("place", "ids", "lengths", "vectors", "longest")])
    # Two numbers for each full bucket.
    known_buckets = side.select("b_place", "b_longest").toPandas()
    places, greatest = known_buckets["b_place"].to_numpy(), known_buckets["b_longest"].to_numpy()
    # One bucket, whose size is fixed, goes to every task.
    start = side.where((F.col("b_longest") == float(greatest.max())) & (F.col("b_place") == int(
        places[greatest.argmax()]))).first() if len(places) else None
    longest = queries.sparkSession.sparkContext.broadcast(start and start.asDict())

    def first_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            vectors, ids, lengths = unpack(row)
            needed = np.full(len(ids), -np.inf)
            for query, _, scores in search_bucket(vectors, ids, needed, *unpack(longest.value, "b_"), k):
                if len(scores) == k:
                    needed[query] = scores[-1]
            least = np.full(len(ids), -np.inf)
            np.divide(needed, lengths, out=least, where=np.array(lengths) > 0)
            # Buckets come in order of length, so those too short for all queries of the block lie behind.
            reach = places[greatest >= least.min() - SLACK * greatest.max()].max()
            values = {"ids": row["ids"], "vectors": row["vectors"], "lengths": row["lengths"],
                      "needed": needed.tolist(), "reach": int(reach)}
            yield pa.RecordBatch.from_pylist([values], pa.schema({
                "ids": pa.list_(pa.int64()), "vectors": pa.binary(), "lengths": pa.list_(pa.float64()),
                "needed": pa.list_(pa.float64()), "reach": pa.int32()}))

    if start is None:
        asked = asked.limit(0)
    known = stored(asked.mapInArrow(first_scores, "ids array<long>, vectors binary, lengths array<double>, "
                                                  "needed array<double>, reach int"), "scored_queries")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            (vectors, ids, _), (bucket, others, sizes) = unpack(row), unpack(row, "b_")
            for query, found, scores in search_bucket(vectors, ids, np.array(row["needed"]), bucket, others, sizes, k):
                yield pa.record_batch({"query_id": np.full(len(found), ids[query]), "id": found, "score": scores})

    # Tiles are as large as a task can take, but small inputs keep the whole cluster busy.
    rows = max(1, -(-known.count() // TILE_BLOCKS))
    columns = max(1, -(-len(places) // TILE_BLOCKS), min(len(places), 2 * queries.sparkSession.sparkContext.defaultParallelism))
    column = lambda place: F.floor(F.col(place) * columns / int(places.max(initial=0) + 1)).cast("int")
    met = (known.withColumns({"row": F.pmod(F.xxhash64(F.col("ids")[0]), F.lit(rows)).cast("int"),
                              "column": F.explode(F.sequence(F.lit(0), column("reach")))})
           .join(side.withColumns({"column": column("b_place"), "row": F.explode(F.sequence(F.lit(0), F.lit(rows - 1)))})
                 .hint("merge"), ["row", "column"]))
    found = met.mapInArrow(search, "query_id long, id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_column), "score"))
