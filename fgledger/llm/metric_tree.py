"""The vectors with the highest inner products, found exactly in a metric tree.

One more component brings all vectors to the same length, which turns the
highest inner product into the least distance. The tree (an M-tree) has three
levels. Each vector belongs to the nearest of some routing vectors, which gives
subtrees; within a subtree it lies in the page of the nearest page centre. A page
keeps its covering radius and its centre's distance to the routing vector, and
each vector its distance to the centre.

The pages are searched best first, for a block of queries at a time. By the
triangle inequality the stored distances show which pages, and which vectors of
a page, are too far away for a query, without computing their distances. How
near is near enough follows at first from a sample, then from the best vectors
found so far. The sample only speeds up the search; all vectors are in the tree.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fgledger.session import new_work_dir

#: Vectors in the sample that routing vectors and first bounds come from.
SAMPLE = 2048
#: About as many vectors make a subtree, and a page.
SUBTREE, PAGE = 8192, 256
#: Queries that are sent to all tasks at once.
QUERIES = 16_384
#: Pages that a query looks at before its bound is drawn in again.
STEPS = (1, 4, 16)

FOUND = "query long, query_id long, vec_id long, score long"
NODES = "subtree int, page int, from_route double, radius double, centre binary, to_centre double, row long, vec_id long, vector binary"


def whole_numbers(embeddings: pa.Array, scale: float, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors can take part, and their components times ``scale``, rounded down; missing ones at the end are 0."""
    values = embeddings.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    length = embeddings.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    scaled = np.floor(scale * values)
    end = np.cumsum(length)
    row = np.repeat(np.arange(len(length)), length)
    out = np.zeros((len(length), size))
    out[row, np.arange(len(values)) - (end - length)[row]] = scaled
    with np.errstate(over="ignore", invalid="ignore"):
        fits = (out * out).sum(1) < 2.0 ** 62  # false for null and non-finite components too
    fits &= embeddings.is_valid().to_numpy(zero_copy_only=False)
    return fits, out[fits].astype("<i4")


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """Vectors from their bytes."""
    column = pa.concat_arrays([column.cast(pa.large_binary())])
    return np.frombuffer(b"".join(column.to_pylist()), "<i4").reshape(len(column), size)


def _binary(vectors: np.ndarray) -> pa.Array:
    width = vectors.shape[1] * 4
    return pa.Array.from_buffers(pa.binary(), len(vectors), [None, pa.py_buffer((np.arange(len(vectors) + 1) * width).astype(np.int32)),
                                                            pa.py_buffer(np.ascontiguousarray(vectors, "<i4"))])


@dataclass
class Space:
    """Distances between vectors brought to the same length, the square root of ``longest``."""

    longest: int
    size: int

    @property
    def slack(self) -> float:
        """More than rounding can change a distance by."""
        return 1e-6 * self.longest ** 0.5 + 1e-9

    def products(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Exact inner products."""
        kind = np.float64 if self.longest < 1 << 53 else np.int64  # every sum on the way is a whole number below this
        return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)

    def _lift(self, a: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(0, self.longest - (a.astype(np.float64) ** 2).sum(1)))

    def between(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Distances of vectors of the tree."""
        return np.sqrt(np.maximum(0, 2 * (self.longest - self.products(a, b) - np.outer(self._lift(a), self._lift(b)))))

    def reach(self, length: np.ndarray, score: np.ndarray) -> np.ndarray:
        """How far from a query of this squared length the vectors with such a score are."""
        return np.sqrt(np.maximum(0, length + float(self.longest) - 2 * score.astype(np.float64)))


def pages(space: Space, route: np.ndarray, vectors: np.ndarray) -> list[tuple[float, float, np.ndarray, np.ndarray, np.ndarray]]:
    """Pages of one subtree: the centre's distance to the routing vector, radius, centre, and the members with their distances, nearest first."""
    centres = vectors[:-(-len(vectors) // PAGE)]
    apart = space.between(vectors, centres)
    nearest = apart.argmin(1)
    from_route = space.between(centres, route[None])[:, 0]
    out = []
    for k in np.unique(nearest):
        own = np.flatnonzero(nearest == k)
        own = own[np.argsort(apart[own, k], kind="stable")]
        out.append((from_route[k], apart[own[-1], k], centres[k], own, apart[own, k]))
    return out


@dataclass
class Search:
    """The best ``k`` vectors so far for each query of a block."""

    space: Space
    k: int
    rows: np.ndarray
    queries: np.ndarray
    routes: np.ndarray
    least: np.ndarray
    best: list[np.ndarray] = field(default_factory=lambda: [np.zeros(0, np.int64)] * 3)
    computed: int = 0

    def __post_init__(self) -> None:
        self._length = (self.queries.astype(np.float64) ** 2).sum(1)
        self._routed: dict[int, np.ndarray] = {}

    def _keep(self, found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> None:
        """Add (query, score, id) to the best, and draw in the bounds."""
        query, score, vec_id = (np.concatenate(x) for x in zip(self.best, *found))
        order = np.lexsort((vec_id, -score, query))
        query, score, vec_id = query[order], score[order], vec_id[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        last = rank == self.k - 1
        self.least[query[last]] = np.maximum(self.least[query[last]], score[last])
        self.best = [x[rank < self.k] for x in (query, score, vec_id)]

    def look(self, subtree: np.ndarray, from_route: np.ndarray, radius: np.ndarray, centres: np.ndarray,
             members: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]) -> None:
        """Search pages, each with its members' distances to the centre (ascending), rows, ids and vectors."""
        for s in np.unique(subtree):
            if s not in self._routed:
                self._routed[s] = self.space.reach(self._length, self.space.products(self.queries, self.routes[s][None])[:, 0])
        reach = self.space.reach(self._length, self.least) + self.space.slack
        # What the stored distance of centre and routing vector rules out needs no distance to the centre.
        near = np.abs(np.stack([self._routed[s] for s in subtree], 1) - from_route) - radius <= reach[:, None]
        some = np.flatnonzero(near.any(1))
        to_centre = np.full(near.shape, np.inf)
        to_centre[some] = self.space.reach(self._length[some, None], self.space.products(self.queries[some], centres))
        self.computed += len(some) * len(centres)
        least_apart = np.where(near, to_centre - radius, np.inf)
        place = least_apart.argsort(1, kind="stable").argsort(1)
        begin = 0
        for step in (*STEPS, near.shape[1]):
            reach = self.space.reach(self._length, self.least) + self.space.slack
            due = (place >= begin) & (place < begin + step) & (least_apart <= reach[:, None])
            begin += step
            found = []
            for p in np.flatnonzero(due.any(0)):
                asked = np.flatnonzero(due[:, p])
                apart, rows, ids, vectors = members[p]
                first = np.searchsorted(apart, (to_centre[asked, p] - reach[asked]).min())
                last = np.searchsorted(apart, (to_centre[asked, p] + reach[asked]).max(), side="right")
                scores = self.space.products(self.queries[asked], vectors[first:last])
                self.computed += scores.size
                q, v = np.nonzero(scores >= self.least[asked, None])
                other = rows[first + v] != self.rows[asked[q]]
                q, v = q[other], v[other]
                found.append((asked[q], scores[q, v], ids[first + v]))
            if found:
                self._keep(found)


def _table(df: DataFrame, name: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def build_tree(vectors: DataFrame, space: Space, routes: np.ndarray) -> DataFrame:
    """All vectors with the page that each is in, page by page."""
    shared = vectors.sparkSession.sparkContext.broadcast(routes)  # at most SAMPLE vectors

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nearest = space.between(matrix(batch["vector"], space.size), shared.value).argmin(1)
            yield pa.RecordBatch.from_arrays([pa.array(nearest.astype(np.int32)), *batch.columns], ["subtree", *batch.schema.names])

    assigned = _table(vectors.select("row", "vec_id", "vector").mapInArrow(assign, "subtree int, row long, vec_id long, vector binary"), "assigned-vectors")
    # A subtree that would be too large, as where many vectors are equal, is parted by chance.
    parts = assigned.groupBy("subtree").agg(F.ceil(F.count("*") / SUBTREE).alias("parts"))
    dealt = assigned.join(F.broadcast(parts), "subtree").withColumn("part", F.pmod(F.xxhash64("row"), "parts"))

    def build(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def nodes(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            vectors, subtree = matrix(own["vector"], space.size), own["subtree"][0].as_py()
            for k, (from_route, radius, centre, members, apart) in enumerate(pages(space, shared.value[subtree], vectors)):
                n = len(members)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(n, subtree, np.int32)), pa.array(np.full(n, k, np.int32)), pa.array(np.full(n, from_route)),
                    pa.array(np.full(n, radius)), _binary(np.broadcast_to(centre, (n, space.size))), pa.array(apart),
                    own["row"].take(pa.array(members)), own["vec_id"].take(pa.array(members)), _binary(vectors[members]),
                ], [x.split()[0] for x in NODES.split(", ")])

        held: list[pa.RecordBatch] = []
        last = None
        for batch in batches:
            keys = np.stack([batch["subtree"].to_numpy(), batch["part"].to_numpy()], 1)
            cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1), len(keys)]
            for a, b in zip(cuts, cuts[1:]):
                if b > a:
                    if held and tuple(keys[a]) != last:
                        yield from nodes(held)
                        held = []
                    held.append(batch.slice(a, b - a))
                    last = tuple(keys[a])
        if held:
            yield from nodes(held)

    return _table(dealt.select("subtree", "part", "row", "vec_id", "vector").repartition("subtree", "part")
                  .sortWithinPartitions("subtree", "part").mapInArrow(build, NODES), "metric-tree")


def search_tree(tree: DataFrame, search: Search, ids: np.ndarray) -> DataFrame:
    """The best vectors of all tasks for the queries of one block, ranked."""
    shared = tree.sparkSession.sparkContext.broadcast((search, ids))  # at most about QUERIES vectors

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        given, ids = shared.value
        own = Search(given.space, given.k, given.rows, given.queries, given.routes, given.least.copy())
        for batch in batches:
            if not batch.num_rows:
                continue
            subtree, page, from_route, radius, apart, rows, vec_ids = (
                batch[c].to_numpy() for c in ("subtree", "page", "from_route", "radius", "to_centre", "row", "vec_id"))
            # A new page begins with another number or radius, or where distances start again.
            new = (subtree[1:] != subtree[:-1]) | (page[1:] != page[:-1]) | (radius[1:] != radius[:-1]) | (apart[1:] < apart[:-1])
            begin = np.append(0, np.flatnonzero(new) + 1)
            vectors = matrix(batch["vector"], own.space.size)
            members = [(apart[a:b], rows[a:b], vec_ids[a:b], vectors[a:b]) for a, b in zip(begin, np.append(begin[1:], len(page)))]
            own.look(subtree[begin], from_route[begin], radius[begin], matrix(batch["centre"].take(pa.array(begin)), own.space.size), members)
        query, score, vec_id = own.best
        yield pa.RecordBatch.from_arrays([pa.array(own.rows[query]), pa.array(ids[query]), pa.array(vec_id), pa.array(score)],
                                         ["query", "query_id", "vec_id", "score"])

    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    return (tree.mapInArrow(run, FOUND).withColumn("rank", rank).where(F.col("rank") <= search.k)
            .select("query_id", "rank", "vec_id", "score"))


def highest_products(embeddings: DataFrame, asked: Column, k: int = 20, scale: float = 64) -> DataFrame:
    """For each row that ``asked`` holds for, the ``k`` other rows with the highest inner product, ties to the smaller ``vec_id``.

    Components of ``embedding`` are taken times ``scale`` and rounded down, so scores are whole numbers.
    Vectors that are null or hold null or non-finite components take no part, nor do those without a ``vec_id``
    or so long that their product needs more than 63 bits. Shorter vectors count as having zeros at their end.
    Repeated rows are candidates for each other, and each is asked for by itself. Other columns don't matter.
    """
    spark = embeddings.sparkSession
    size = max(1, embeddings.agg(F.max(F.size("embedding"))).first()[0] or 0)

    def scaled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fits, vectors = whole_numbers(batch["embedding"], scale, size)
            kept = batch.filter(pa.array(fits))
            yield pa.RecordBatch.from_arrays([kept["vec_id"], kept["asked"], pa.array((vectors.astype(np.int64) ** 2).sum(1)), _binary(vectors)],
                                             ["vec_id", "asked", "length", "vector"])

    vectors = (embeddings.where("vec_id is not null").select(F.col("vec_id").cast("long").alias("vec_id"), asked.alias("asked"), "embedding")
               .mapInArrow(scaled, "vec_id long, asked boolean, length long, vector binary"))
    vectors = _table(vectors.withColumn("row", F.monotonically_increasing_id()), "vectors")
    n, longest, n_asked = vectors.agg(F.count("*"), F.max("length"), F.count_if("asked")).first()
    if not n_asked:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    space = Space(longest, size)
    sample = vectors.select("row", "vector").orderBy(F.xxhash64("row")).limit(SAMPLE).toArrow().combine_chunks()
    sample_rows, sample = sample["row"].to_numpy(), matrix(sample["vector"].combine_chunks(), size)
    routes = sample[:-(-n // SUBTREE)]
    tree = build_tree(vectors, space, routes)

    path, blocks = new_work_dir(spark, "highest-products"), -(-n_asked // QUERIES)
    for block in range(blocks):
        own = vectors.where(F.col("asked") & (F.pmod(F.xxhash64("row"), F.lit(blocks)) == block)).select("row", "vec_id", "vector").toArrow().combine_chunks()
        if own.num_rows:
            rows, queries = own["row"].to_numpy(), matrix(own["vector"].combine_chunks(), size)
            search = Search(space, k, rows, queries, routes, first_bounds(space, k, rows, queries, sample_rows, sample))
            search_tree(tree, search, own["vec_id"].to_numpy()).write.mode("append").parquet(path)
    return spark.read.parquet(path)


def first_bounds(space: Space, k: int, rows: np.ndarray, queries: np.ndarray, sample_rows: np.ndarray, sample: np.ndarray) -> np.ndarray:
    """The ``k``-th highest score of each query in the sample, its own row aside; the least possible one in a small sample."""
    lowest = -(1 << 62)
    if len(sample) <= k:
        return np.full(len(queries), lowest, np.int64)
    out = []
    for at in range(0, len(queries), 1024):
        scores = space.products(queries[at:at + 1024], sample)
        scores[rows[at:at + 1024, None] == sample_rows] = lowest
        out.append(np.partition(scores, -k, axis=1)[:, -k])
    return np.concatenate(out)


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """For every twentieth vector the 20 others with the highest inner product."""
    return highest_products(spark.read.parquet(f"{root}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
