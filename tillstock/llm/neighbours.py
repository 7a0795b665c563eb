"""Nearest vectors, found by beam search in pruned directed graphs.

The vectors are dealt to shards, and each shard links its vectors to a graph.
Vectors are added in growing batches: a beam search for each new vector
proposes neighbours, and pruning keeps the nearest one, drops those that it
leads to anyway, and goes on with the rest.  As a neighbour is dropped only
where the detour is clearly shorter (``slack``), some long edges stay, and few
steps lead from anywhere to anywhere.  A query runs a beam search in every
shard, and the nearest of all finds are kept.

Equal vectors are one point of the graph, which carries their ids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstock.llm.rows import first_rows
from tillstock.session import work_root

#: Places remembered for all queries of one step, so that none is measured twice.
_SEEN_BYTES = 1 << 25


def _distances(points: np.ndarray, which: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Squared distances from each query to its own row of points."""
    gaps = points[which] - queries[:, None, :]
    return np.einsum("ijk,ijk->ij", gaps, gaps)


def beam_search(points: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam: int, reached: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query the up to ``beam`` nearest points found, nearest first, and their squared distances.

    The first ``reached`` points are linked.  The search starts from the first
    ``beam`` of them, so a graph of no more points is searched in full.
    Missing finds are -1, at an infinite distance.
    """
    found = np.full((len(queries), beam), -1)
    far = np.full((len(queries), beam), np.inf, dtype=np.float32)
    step = max(16, _SEEN_BYTES // max(1, reached))
    for low in range(0, len(queries), step):
        some = queries[low:low + step]
        rows = np.arange(len(some))
        starts = np.arange(min(beam, reached))
        near = ((some ** 2).sum(1)[:, None] - 2 * some @ points[starts].T + (points[starts] ** 2).sum(1)).astype(np.float32)
        order = np.argsort(near, axis=1)
        ids, dist = found[low:low + step], far[low:low + step]
        ids[:, :len(starts)], dist[:, :len(starts)] = order, np.take_along_axis(near, order, 1)
        seen = np.zeros((len(some), reached), dtype=bool)
        seen[:, starts] = True
        closed = ids < 0
        while len(rows):
            at = np.argmin(closed[rows], axis=1)
            rows, at = rows[~closed[rows, at]], at[~closed[rows, at]]
            if not len(rows):
                break
            closed[rows, at] = True
            onward = edges[ids[rows, at]]
            new = (onward >= 0) & ~seen[rows[:, None], onward]
            seen[rows[:, None], np.where(new, onward, ids[rows, at][:, None])] = True
            near = np.where(new, _distances(points, onward, some[rows]), np.inf)
            better = (near < dist[rows, -1:]).any(axis=1)
            go, onward, near = rows[better], onward[better], near[better]
            dists = np.concatenate((dist[go], near), axis=1)
            order = np.argsort(dists, axis=1, kind="stable")[:, :beam]
            dist[go] = np.take_along_axis(dists, order, 1)
            ids[go] = np.where(np.isinf(dist[go]), -1, np.take_along_axis(np.concatenate((ids[go], onward), axis=1), order, 1))
            closed[go] = np.take_along_axis(np.concatenate((closed[go], np.zeros_like(onward, dtype=bool)), axis=1), order, 1) | (ids[go] < 0)
    return found, far


def _pruned(points: np.ndarray, centres: np.ndarray, others: np.ndarray, degree: int, slack: float) -> np.ndarray:
    """Up to ``degree`` of each centre's ``others`` (-1 for none), spread around it."""
    kept = np.full((len(centres), degree), -1)
    for low in range(0, len(centres), 512):
        who, centre = others[low:low + 512], centres[low:low + 512]
        near = np.where((who < 0) | (who == centre[:, None]), np.inf, _distances(points, who, points[centre]))
        order = np.argsort(near, axis=1)
        who, near = np.take_along_axis(who, order, 1), np.take_along_axis(near, order, 1)
        near[:, 1:][who[:, 1:] == who[:, :-1]] = np.inf
        place = points[who]
        size = (place ** 2).sum(2)
        between = size[:, :, None] + size[:, None, :] - 2 * place @ place.transpose(0, 2, 1)
        open_, rows = np.isfinite(near), np.arange(len(who))
        for k in range(degree):
            pick = np.argmax(open_, axis=1)
            left = open_[rows, pick]
            if not left.any():
                break
            kept[low + rows[left], k] = who[rows, pick][left]
            open_ &= slack ** 2 * between[rows, pick] > near
            open_[rows, pick] = False
    return kept


def link(points: np.ndarray, degree: int, beam: int, slack: float) -> np.ndarray:
    """The graph's edges: the neighbours of each point, -1 where it has fewer than ``degree``."""
    edges = np.full((len(points), degree), -1)
    done = min(len(points), 1)
    while done < len(points):
        new = np.arange(done, min(len(points), done + max(1, min(done, 2000))))
        near, _ = beam_search(points, edges, points[new], beam, done)
        edges[new] = _pruned(points, new, near, degree, slack)
        # Every new edge also leads back, for which its end may have to drop others.
        back, ends = np.repeat(new, degree), edges[new].ravel()
        back, ends = back[ends >= 0], ends[ends >= 0]
        gaps = points[back] - points[ends]
        order = np.lexsort((np.einsum("ij,ij->i", gaps, gaps), ends))
        back, ends = back[order], ends[order]
        which, first, count = np.unique(ends, return_index=True, return_counts=True)
        place = np.arange(len(ends)) - np.repeat(first, count)
        near = place < beam  # nearest first; those beyond would hardly outlast the pruning
        coming = np.full((len(which), min(beam, count.max())), -1)
        coming[np.repeat(np.arange(len(which)), count)[near], place[near]] = back[near]
        edges[which] = _pruned(points, which, np.concatenate((edges[which], coming), axis=1), degree, slack)
        done = new[-1] + 1
    return edges


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = vectors.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(vectors), -1)


def usable(vectors: DataFrame, id_column: str, vector: str) -> DataFrame:
    """(id, vector) of the rows that can be compared: those with an id and a finite vector other than zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.select(F.col(id_column).alias("id"), F.col(vector).alias("vector")).where(
        F.col("id").isNotNull() & F.col("vector").isNotNull()).where(finite & F.exists("vector", lambda x: x != 0))


def build_index(vectors: DataFrame, id_column: str = "vec_id", vector: str = "embedding", copies: int = 11,
                degree: int = 48, beam: int = 64, slack: float = 1.2, max_shard: int = 50_000) -> DataFrame:
    """Graphs over every row of ``vectors``, one row for each shard.

    Columns: size (of the vectors), shard, points (their values one after the
    other), ids (of each point, smallest first) and edges.  Of equal vectors the
    ``copies`` smallest ids are kept: a search for up to ``copies - 1`` can show
    no others.  Rows without an id and vectors that are NULL, zero or hold a
    NULL or a value that isn't finite are left out.  Vectors of different sizes
    are never compared.  Other columns are not read.

    Both the number of shards and their size grow with the square root of the
    table, up to ``max_shard`` vectors, so that a shard fits a task and no query
    meets more shards than it must.
    """
    work_root(vectors.sparkSession)
    rows = usable(vectors, id_column, vector)
    number = rows.count()
    shards = max(1, round(number ** 0.5 / 30), -(-number // max_shard))
    in_order = Window.partitionBy("vector").orderBy("id")
    points = rows.withColumn("copy", F.row_number().over(in_order)).where(F.col("copy") <= copies).groupBy("vector").agg(
        F.array_sort(F.collect_set("id")).alias("ids")).withColumn("size", F.size("vector")).withColumn(
        "shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
    kinds = dict(points.dtypes)

    def graph(shard: pa.Table) -> pa.Table:
        # In a random order, but the same one when the task is repeated.
        by_id = pc.sort_indices(pc.list_element(shard["ids"], 0)).to_numpy()
        shard = shard.take(by_id[np.random.default_rng(7).permutation(len(shard))])
        values = _matrix(shard["vector"])
        edges = link(values.astype(np.float32), degree, beam, slack).astype(np.int32)
        return pa.table({
            "size": shard["size"][:1], "shard": shard["shard"][:1], "points": pa.array([values.ravel()], pa.list_(shard["vector"].type.value_type)),
            "ids": pa.array([shard["ids"].to_pylist()], pa.list_(pa.list_(shard["ids"].type.value_type))), "edges": pa.array([edges.tobytes()], pa.binary())})

    return points.groupBy("size", "shard").applyInArrow(
        graph, f"size int, shard int, points {kinds['vector']}, ids array<{kinds['ids']}>, edges binary")


def search(index: DataFrame, queries: DataFrame, k: int = 10, id_column: str = "vec_id", vector: str = "embedding",
           beam: int = 200) -> DataFrame:
    """The ``k`` nearest rows of the index for each query: query_id, rank (from 1), id and score.

    ``score`` is the Euclidean distance in double precision; equal scores go by
    the smaller id.  A query never finds a row with its own id.  Queries that
    ``build_index`` would leave out find nothing.

    ``index`` is read twice, so pass one that was written.  Each task holds one
    shard at a time and takes its queries in batches.
    """
    asked = usable(queries, id_column, vector).withColumn("size", F.size("vector"))
    places = index.groupBy("size").agg(F.collect_set("shard").alias("shards"))
    kind = dict(asked.dtypes)["id"]
    asked = asked.join(F.broadcast(places), "size").select("size", F.explode("shards").alias("shard"), "id", "vector")
    both = index.select("*", F.lit(None).cast(kind).alias("id"), F.lit(None).cast(dict(asked.dtypes)["vector"]).alias("vector")).unionByName(
        asked, allowMissingColumns=True)

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        points = exact = edges = ids = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            graphs = np.flatnonzero(table["edges"].is_valid().to_numpy())
            for low, high in zip([0, *(graphs + 1)], [*graphs, len(table)], strict=True):
                if high > low:
                    part = table.slice(low, high - low)
                    wanted = _matrix(part["vector"]).astype(np.float64)
                    near, _ = beam_search(points, edges, wanted.astype(np.float32), max(beam, k + 1), len(points))
                    yield from _nearest(part["id"], wanted, near, exact, ids, k)
                if high < len(table):
                    size, ids = table["size"][high].as_py(), table["ids"][high].values
                    exact = table["points"][high].values.to_numpy().reshape(-1, size)
                    points = exact.astype(np.float32)
                    edges = np.frombuffer(table["edges"][high].as_py(), dtype=np.int32).reshape(len(points), -1)

    shards = max(1, index.count())
    finds = both.repartition(shards, "size", "shard").sortWithinPartitions("size", "shard", F.col("edges").isNull()).mapInArrow(
        visit, f"query_id {kind}, id {kind}, score double")
    best = Window.partitionBy("query_id").orderBy("score", "id")
    return finds.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _nearest(names: pa.ChunkedArray, wanted: np.ndarray, near: np.ndarray, exact: np.ndarray, ids: pa.Array,
             k: int) -> Iterator[pa.RecordBatch]:
    """The ids of the k nearest points other than the query itself, at their exact distances."""
    query, place = np.nonzero(near >= 0)
    point = near[query, place]
    score = np.sqrt(((exact[point].astype(np.float64) - wanted[query]) ** 2).sum(1))
    counts = np.diff(ids.offsets.to_numpy())
    order = np.repeat(np.arange(len(query)), counts[point])
    within = np.arange(len(order)) - np.repeat(np.cumsum(counts[point]) - counts[point], counts[point])
    found = ids.flatten().take(ids.offsets.to_numpy()[point[order]] - ids.offsets[0].as_py() + within)
    table = pa.table({"query_id": names.take(query[order]), "id": found, "score": score[order]})
    table = table.filter(pc.not_equal(table["query_id"], table["id"]))
    yield from first_rows(table, "query_id", [("score", "ascending"), ("id", "ascending")], k).to_batches()
