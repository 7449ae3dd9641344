"""The trie of all beginnings that conversations share, with what it would save to compute each once.

Identical conversations are first collapsed into one weighted sequence with the
list of those that end there. A sequence that is a proper prefix of another one
is no leaf; an anti-join finds these. The beginnings of the weighted sequences
are then added up to the nodes of the trie.

A beginning is known by its length and two 64-bit sums (exclusive or) of its
turns' hashes, each taken with the turn's place. So a node's parent follows
from the node alone, and no task needs a whole conversation or a whole node.

What a subtree saves is added up along leaves: every node belongs to the leaf
with the least id below it, so those of a leaf are the lower end of its path.
All nodes of the leaves below a node are then its subtree, but for nodes above
it on the path of its own leaf.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fgledger.llm.running import numbered, running_sums, running_xors
from fgledger.session import new_work_dir

NODE = ["depth", "x", "y"]
#: Conversation ids that one row of an end list spans.
IDS_SPANNED_LOG2 = 12


def _table(df: DataFrame, name: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def list_digests(ends: DataFrame) -> DataFrame:
    """For each node the SHA-256 of the ``conv_id`` that end there, ascending and joined by commas.

    The ids come in rows that hold a part of the list each, so a list of any length passes through in order.
    """
    part = F.shiftright("conv_id", IDS_SPANNED_LOG2)
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    parts = ends.groupBy(*NODE, part.alias("part")).agg(ids.alias("ids"))

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for *own, ids in zip(*(batch[c].to_pylist() for c in (*NODE, "ids"))):
                if own == node:
                    state.update(b",")
                else:
                    if node:
                        done.append((*node, state.hexdigest()))
                    node, state = own, hashlib.sha256()
                state.update(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(list(zip(*done)) or [[]] * 4, types)], names)
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip((*node, state.hexdigest()), types)], names)

    names, types = [*NODE, "ends_sha256"], [pa.int64(), pa.int64(), pa.int64(), pa.string()]
    return (parts.repartition(*NODE).sortWithinPartitions(*NODE, "part").select(*NODE, "ids")
            .mapInArrow(digest, "depth long, x long, y long, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """A row for each distinct beginning of the conversations, the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns don't matter.
    ``conversations`` may name further ones in ``conv_id``, so that those without turns count too.
    Turns are taken by ``turn`` (null first), then ``role`` and ``text``; repeated rows are turns of their own.
    Null roles and texts count as empty. Rows without a ``conv_id`` belong to no conversation and are left out.
    Without any conversation there are no nodes.

    A node has the least ``conv_id`` that begins so and the number of them (``n_convs``), its ``depth`` in turns,
    its parent's ``conv_id``, its children, the leaves at or below it, ``saved_tokens`` (bytes of text that all but
    the first conversation repeat, at or below it) and a digest of the conversations that end there.
    """
    turns = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    placed = numbered(turns, "conv_id", "turn", "role", "text", name="depth").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), F.octet_length("text").cast("long").alias("size"),
        F.xxhash64("depth", "role", "text").alias("own_x"), F.xxhash64(F.lit("second"), "depth", "role", "text").alias("own_y"))
    placed = _table(placed, "placed-turns")

    # Identical conversations become one sequence, named by the least of them.
    whole = placed.groupBy("conv_id").agg(F.count("*").alias("depth"), F.bit_xor("own_x").alias("x"), F.bit_xor("own_y").alias("y"))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        whole = ids.join(whole, "conv_id", "full").na.fill(0, NODE)
    whole = _table(whole, "conversations")
    sequences = _table(whole.groupBy(*NODE).agg(F.min("conv_id").alias("sequence"), F.count("*").alias("weight")), "sequences")

    # Their beginnings, from the empty one on.
    path = running_xors(placed.join(sequences.selectExpr("sequence conv_id", "weight", "depth length"), "conv_id"),
                   "conv_id", "depth", {"x": "own_x", "y": "own_y"})
    path = path.select(F.col("conv_id").alias("sequence"), "weight", "length", *NODE, "size",
                       F.col("x").bitwiseXOR(F.col("own_x")).alias("above_x"), F.col("y").bitwiseXOR(F.col("own_y")).alias("above_y"))
    path = _table(path.unionByName(sequences.selectExpr(
        "sequence", "weight", "depth length", "0L depth", "0L x", "0L y", "0L size", "0L above_x", "0L above_y")), "beginnings")
    proper = path.where("depth < length").select(*NODE).distinct()
    leaves = _table(sequences.join(proper, NODE, "left_anti").select("sequence"), "leaves")
    path = path.join(leaves.withColumn("leaf", F.col("sequence")), "sequence", "left")
    nodes = _table(path.groupBy(*NODE).agg(
        F.min("sequence").alias("conv_id"), F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"), F.min("leaf").alias("leaf"),
        F.max("size").alias("size"), F.max("above_x").alias("above_x"), F.max("above_y").alias("above_y"))
        .withColumn("saved", (F.col("n_convs") - 1) * F.col("size")), "nodes")

    # What each leaf's own nodes save, added up over all leaves below a node.
    by_leaf = nodes.groupBy("leaf").agg(F.sum("saved").alias("saved"))
    below = path.where("leaf is not null").join(by_leaf, "leaf").groupBy(*NODE).agg(F.sum("saved").alias("below"))
    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("above_x").alias("x"), F.col("above_y").alias("y")).agg(F.count("*").alias("n_children"))
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("x").alias("above_x"), F.col("y").alias("above_y"), F.col("conv_id").alias("parent_conv_id"))
    return (running_sums(nodes, "leaf", "depth", {"upto": "saved"})
            .join(below, NODE).join(children, NODE, "left").join(list_digests(whole), NODE, "left")
            .join(parents, ["depth", "above_x", "above_y"], "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
                    (F.col("below") - F.col("upto") + F.col("saved")).alias("saved_tokens"),
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
