"""Group documents whose sets of word sequences are nearly equal.

Two documents are linked if their sets of ``size`` words in a row have a Jaccard
similarity of ``percent`` or more. Such sets differ in few members, at most a
known part of their sizes. Candidates are found by parity sketches:

* Members are dealt by hash into one part more than the sets can differ in, and
  each part keeps the XOR of its members' hashes. Then at least one part is
  equal in both sets, so equal parts are what documents are joined on. The
  number of parts depends on the size band, and a document near the edge of its
  band has a sketch for the next one too. A document gives only its first parts
  with members, one more than it can differ in from any other: empty parts are
  equal in most documents and tell nothing.
* Members also flip one bit each of a bit sketch. Two sketches differ in no more
  bits than the sets in members, which rules out most other candidates.

What is left is compared on its full sets. Documents with equal sets count as
one throughout. Of all sets that share a part, each is first compared with two
of them; only those that are then not yet in one group are compared with each
other, so a large group of copies needs about as many comparisons as it has members.

Documents without words are linked with nothing. Those with fewer than ``size``
words have one member, all their words. Equal hashes of 64 bits count as equal sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fgledger.llm.components import components
from fgledger.llm.flat_text import NOT_SPACE, by_slices, mix, sequences, words
from fgledger.session import new_work_dir

SKETCHES = "doc_id long, version long, main boolean, n_shingles long, node long, band int, parts array<long>, bits array<long>"


def _bands(percent: int) -> np.ndarray:
    """The least size of each band; sets below the second can't differ and still be linked."""
    edges = [1, -(-(100 + percent) // (2 * (100 - percent)))]
    while edges[-1] < 1 << 40:
        edges.append(edges[-1] * 3 // 2 + 1)
    return np.array(edges, np.int64)


def most_apart(sizes, percent: int):
    """In how many members two linked sets can differ, given the sum of their sizes."""
    return sizes * (100 - percent) // (100 + percent)


def member_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Each text's set of word sequences, as sorted hashes."""
    found = words(texts, NOT_SPACE, lower=True)
    seq = sequences(found.hash, size)
    for a, b in zip(found.first[:-1], found.first[1:]):
        if b - a >= size:
            yield np.unique(seq[a:b - size + 1])
        else:
            yield sequences(found.hash[a:b], b - a) if b > a else np.zeros(0, np.uint64)


def _sketch(members: np.ndarray, band: int, apart: int, own: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys of the parts, and the bit sketch, of a set in a band.

    Sets of the band differ in at most ``apart`` members, and this one from any other in at most ``own``.
    """
    parts = apart + 3 + apart // 16
    part = ((members >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
    begin = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
    keys = np.zeros(parts, np.uint64)
    keys[part[begin]] = np.bitwise_xor.reduceat(mix(members), begin)
    # One of the first ``own + 1`` parts with members is equal in a linked set, which gives that part as well:
    # of two sets, take the one whose parts end first. Sets with too few such parts give all, the empty ones too.
    held = part[begin][:own + 1] if len(begin) > own else np.arange(parts)
    keys = mix(keys[held] + mix(held.astype(np.uint64) + (np.uint64(band) << np.uint64(40))))
    width = 64 * -(-8 * (apart + 1) // 64)
    flips = np.bincount((mix(members + np.uint64(1)) % np.uint64(width)).astype(np.int64), minlength=width) & 1
    return keys, np.packbits(flips.astype(np.uint8)).view(np.uint64)


def sketches(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """A row for each document and band it can have links in; without any, one row with ``band`` null.

    ``main`` marks one row of each document, and ``version`` tells documents with the same id apart.
    """
    edges = _bands(percent)

    def run(part: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for doc, version, members in zip(part["doc_id"].to_pylist(), part["version"].to_pylist(), member_sets(part["text"], size)):
            n = len(members)
            node = int(np.bitwise_xor.reduce(mix(members + np.uint64(n))).view(np.int64)) if n else None
            own, top = np.searchsorted(edges, [n, n * 100 // percent], side="right") - 1
            bands = [b for b in range(own, top + 1) if b > 0]
            for band in bands:
                largest = int(edges[band + 1]) - 1
                own = most_apart(n + min(n * 100 // percent, largest), percent)
                keys, bits = _sketch(members, band, most_apart(2 * largest, percent), own)
                rows.append((doc, version, band == bands[0], n, node, band, keys.view(np.int64), bits.view(np.int64)))
            if not bands:
                rows.append((doc, version, True, n, node, None, None, None))
        return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    types = [pa.int64(), pa.int64(), pa.bool_(), pa.int64(), pa.int64(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64())]
    names = [x.split()[0] for x in SKETCHES.split(", ")]
    return docs.selectExpr("cast(doc_id as long) doc_id", "xxhash64(text) version", "text").mapInArrow(by_slices(run), SKETCHES)


def _close(percent: int) -> Column:
    """Whether two sketches ``x`` and ``y`` allow a link."""
    apart = F.aggregate(F.zip_with("x.bits", "y.bits", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda n, k: n + k)
    total = F.col("x.n_shingles") + F.col("y.n_shingles")
    alike = 100 * F.least("x.n_shingles", "y.n_shingles") >= percent * F.greatest("x.n_shingles", "y.n_shingles")
    return alike & (apart * (100 + percent) <= total * (100 - percent))


def _verified(pairs: DataFrame, docs: DataFrame, first: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` of nodes whose full sets are linked."""
    def compare(part: pa.RecordBatch) -> pa.RecordBatch:
        linked = []
        for x, y in zip(member_sets(part["text_a"], size), member_sets(part["text_b"], size)):
            both = len(x) + len(y) - len(np.union1d(x, y))
            linked.append(100 * both >= percent * (len(x) + len(y) - both))
        return part.filter(pa.array(linked, pa.bool_())).select(["a", "b"])

    needed = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(first, "node")
    own = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
    texts = (own.join(needed.withColumnsRenamed({"doc_id": "_doc", "version": "_version"}),
                      F.col("doc_id").eqNullSafe(F.col("_doc")) & (F.col("version") == F.col("_version")))
             .groupBy("node").agg(F.first("text").alias("text")))
    path = new_work_dir(docs.sparkSession, "texts")
    texts.write.parquet(path)
    texts = docs.sparkSession.read.parquet(path)
    return (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
            .mapInArrow(by_slices(compare, "text_a", 1 << 19), "a long, b long"))


def near_copies(docs: DataFrame, size: int = 3, percent: int = 90) -> DataFrame:
    """Each document's ``doc_id``, the hash of its text (``version``), ``n_shingles`` (the size of its set) and ``component_id``.

    The last is the least id of the documents it is linked with, directly or through others.
    """
    spark = docs.sparkSession

    def table(df: DataFrame, name: str) -> DataFrame:
        path = new_work_dir(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    sketched = table(sketches(docs, size, percent), "sketches")
    # Documents without an id come last, so that each set has an id if any of its documents does.
    first = (sketched.where("node is not null").groupBy("node").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "version")).alias("first"))
             .select("node", "first.doc_id", "first.version"))
    parts = sketched.where("band is not null").select(F.explode("parts").alias("part"), "band", "node")
    shared = parts.groupBy("part").agg(F.min("node").alias("least"), F.max("node").alias("most")).where("least != most")
    members = table(parts.join(shared, "part").distinct(), "shared-parts")
    bits = sketched.where("band is not null").groupBy("node", "band").agg(*(F.first(c).alias(c) for c in ("n_shingles", "bits")))
    bits = table(bits.join(members.select("node", "band").distinct(), ["node", "band"]), "bits")

    # Compare each set with two of those that share its part.
    pairs = members.select(F.explode(F.array("least", "most")).alias("one"), "node", "band").where("one != node").distinct()
    near = (pairs.join(bits.alias("x"), (F.col("x.node") == pairs.one) & (F.col("x.band") == pairs.band))
            .join(bits.alias("y"), (F.col("y.node") == pairs.node) & (F.col("y.band") == pairs.band))
            .where(_close(percent)).select(F.least("one", pairs.node).alias("a"), F.greatest("one", pairs.node).alias("b")).distinct())
    links = table(_verified(table(near, "candidates"), docs, first, size, percent), "links")
    groups = table(components(links), "groups")

    # Compare those with each other that share a part but are in different groups yet.
    # Sets that share several parts meet in the first of them only.
    placed = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    open_parts = (placed.where("node != least and node != most").groupBy("part").agg(F.min("component").alias("p"), F.max("component").alias("q"))
                  .where("p != q").select("part"))
    rest = table(placed.where("node != least and node != most").join(open_parts, "part").select("part", "node", "band", "component"), "open-parts")
    # Those of a part's largest group meet the others there, but not each other.
    home = (rest.groupBy("part", "component").agg(F.count("*").alias("n"))
            .groupBy("part").agg(F.max_by("component", F.struct("n", "component")).alias("home")))
    common = rest.groupBy("node", "band").agg(F.collect_list("part").alias("parts"))
    rest = rest.join(home, "part").join(common, ["node", "band"]).join(bits, ["node", "band"])
    more = (rest.where("component != home").alias("x")
            .join(rest.alias("y"), (F.col("x.part") == F.col("y.part")) & (F.col("x.component") != F.col("y.component"))
                  & ((F.col("y.component") == F.col("y.home")) | (F.col("x.node") < F.col("y.node"))) & _close(percent)
                  & (F.array_min(F.array_intersect("x.parts", "y.parts")) == F.col("x.part")))
            .select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct())
    more = table(more, "candidates")
    if not more.isEmpty():
        links = links.union(_verified(more, docs, first, size, percent))
        groups = table(components(links), "groups")

    by_node = first.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    least = by_node.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    ids = by_node.join(least, "component").select("node", "component_id")
    return (sketched.where("main").join(ids, "node", "left")
            .select("doc_id", "version", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def documents_near_copies(spark: SparkSession, root: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_copies(spark.read.parquet(f"{root}/documents.parquet")).drop("version")
