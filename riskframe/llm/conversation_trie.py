"""The tree of shared beginnings of conversations, with totals for every subtree.

A node stands for a sequence of first turns; the conversations that begin with it are its
members.  Text that members share has to be processed only once, and the tree tells how much
that saves and where.

Totals are found by time-forward processing.  Nodes are sorted with the deepest first, so a
node comes after all its children.  Each child leaves its totals in a priority queue under its
parent's place in that order, where the parent picks them up; a queue that grows too long
spills to files.  Subtrees of at most ``SHARD_MEMBERS`` conversations are shards, each handled
by one task.  The roots of shards hand their totals to larger shards above them, whose nodes
have up to ``SHARD_MEMBERS`` times as many members, and so on up to the root.

Texts never leave the first step, which hashes them; a node is named by a 128-bit hash of its
turns.  One task reads the hashes of a conversation in order, and one the ids of all
conversations that are equal throughout, without holding them.

A null role or text counts as empty.  Turns with the same number are ordered by the hash of
their content; those without a number come first.  Repeated rows are turns of their own.
Rows without a ``conv_id`` belong to no conversation.  Without conversations there is no tree.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Iterator
from hashlib import blake2b, sha256
from heapq import heappop, heappush, heapreplace
from tempfile import TemporaryFile

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import ship_to_workers, work_path

#: Members of the largest subtrees that are shards.
SHARD_MEMBERS = 1000
#: Messages that a queue holds in memory.
QUEUE_LENGTH = 500_000

TOTALS = ["n_children", "n_leaves", "saved_tokens"]


class SpillingQueue:
    """Messages (place, amounts) in the order of their places.  When more than ``most`` wait in
    memory, they go to a sorted temporary file of their own."""

    def __init__(self, most: int):
        self.most, self.waiting, self.files, self.made = most, [], [], 0

    def push(self, message: tuple) -> None:
        heappush(self.waiting, message)
        if len(self.waiting) > self.most:
            file = TemporaryFile()
            for kept in sorted(self.waiting):
                pickle.dump(kept, file)
            file.seek(0)
            self.made += 1
            heappush(self.files, (pickle.load(file), self.made, file))
            self.waiting = []

    def take(self, place: tuple) -> Iterator[tuple]:
        """The amounts of all messages for ``place``, the first one that any message waits for."""
        while self.waiting and self.waiting[0][0] == place:
            yield heappop(self.waiting)[1]
        while self.files and self.files[0][0][0] == place:
            message, n, file = self.files[0]
            yield message[1]
            try:
                heapreplace(self.files, (pickle.load(file), n, file))
            except EOFError:
                heappop(self.files)
                file.close()


def conversation_prefixes(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``depth``, ``node`` (hash of the turns so far) and ``size`` (bytes of the last text) of every turn."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    content = F.unhex(F.left(F.sha2(F.concat(F.char_length(role), F.lit(":"), role, text), 256), F.lit(32)))
    hashed = turns.where("conv_id is not null").select("conv_id", "turn", content.alias("content"), F.octet_length(text).alias("size"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, depth, node = None, 0, b""
        for batch in batches:
            depths, nodes = [], []
            for conv, content in zip(batch["conv_id"].to_pylist(), batch["content"].to_pylist()):
                if conv != of:
                    of, depth, node = conv, 0, b""
                depth, node = depth + 1, blake2b(node + content, digest_size=16).digest()
                depths.append(depth)
                nodes.append(node)
            yield pa.RecordBatch.from_arrays([batch["conv_id"], pa.array(depths, pa.int64()), pa.array(nodes, pa.binary()), batch["size"]],
                                             ["conv_id", "depth", "node", "size"])

    return (hashed.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "content")
            .mapInArrow(run, "conv_id long, depth long, node binary, size int"))


def trie_nodes(prefixes: DataFrame, shard_members: int) -> DataFrame:
    """One row for each node but the root, with its parent and the shards of both.

    Members only grow fewer on the way down.  A node's level tells the power of
    ``shard_members`` that they reach; its shard is the highest ancestor of its level.  Both
    are read off the path of the smallest member, so no search for ancestors is needed.
    """
    members = prefixes.groupBy("node").agg(F.min("conv_id").alias("smallest"), F.count("*").alias("n_convs"))
    level = F.floor(F.log(F.col("n_convs")) / F.log(F.lit(float(shard_members))))
    path = Window.partitionBy("conv_id").orderBy("depth")
    return (prefixes.join(members, "node").withColumn("level", level)
            .withColumns({"shard": F.first("node").over(Window.partitionBy("conv_id", "level").orderBy("depth")),
                          "parent": F.lag("node").over(path), "parent_level": F.lag("level").over(path),
                          "parent_conv_id": F.lag("smallest").over(path)})
            .where("conv_id = smallest").drop("smallest"))


def pass_upwards(nodes: DataFrame, queue_length: int) -> DataFrame:
    """Fill in the totals of nodes that hold what came from shards below, each shard in one task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queue = SpillingQueue(queue_length)
        for batch in batches:
            rows = zip(*(batch[c].to_pylist() for c in ("depth", "node", "parent", "inside", "n_convs", "size", *TOTALS)))
            found = []
            for depth, node, parent, inside, n_convs, size, children, leaves, saved in rows:
                for more_leaves, more_saved in queue.take((-depth, node)):
                    children, leaves, saved = children + 1, leaves + more_leaves, saved + more_saved
                leaves, saved = leaves or 1, saved + (n_convs - 1) * size
                if inside:
                    queue.push(((1 - depth, parent), (leaves, saved)))
                found.append((children, leaves, saved))
            kept = [c for c in batch.schema.names if c not in TOTALS]
            totals = [pa.array(column, pa.int64()) for column in zip(*found)] if found else [pa.array([], pa.int64())] * 3
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), *totals], [*kept, *TOTALS])

    ordered = nodes.repartition("shard").sortWithinPartitions(F.desc("depth"), "node")
    kept = [f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema if f.name not in TOTALS]
    return ordered.mapInArrow(run, ", ".join([*kept, *(f"{c} long" for c in TOTALS)]))


def hash_ids(ends: DataFrame) -> DataFrame:
    """``node`` and ``ends_sha256``, the hash of the ascending ids of the conversations that end there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of, state = None, None
        for batch in batches:
            done = []
            for node, conv in zip(batch["node"].to_pylist(), batch["conv_id"].to_pylist()):
                if node == of:
                    state.update(b",%d" % conv)
                    continue
                if state:
                    done.append((of, state.hexdigest()))
                of, state = node, sha256(b"%d" % conv)
            yield pa.RecordBatch.from_pylist([{"node": n, "ends_sha256": h} for n, h in done], kind)
        if state:
            yield pa.RecordBatch.from_pylist([{"node": of, "ends_sha256": state.hexdigest()}], kind)

    kind = pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())])
    return ends.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(run, "node binary, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_members: int = SHARD_MEMBERS,
                      queue_length: int = QUEUE_LENGTH) -> DataFrame:
    """One row for each node: ``conv_id`` (its smallest member), ``depth``, ``parent_conv_id``,
    ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes in its subtree),
    ``saved_tokens`` (bytes of text in its subtree that need no second processing) and
    ``ends_sha256`` (hash of the ids of the members that end there).

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` and ``text``.  Conversations
    without turns are members of the root if ``conversations`` lists their ``conv_id``.
    """
    spark = turns.sparkSession

    def saved(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(path := work_path(spark, name))
        return spark.read.parquet(path)

    prefixes = saved(conversation_prefixes(turns), "prefixes")
    ends = prefixes.groupBy("conv_id").agg(F.max_by("node", "depth").alias("node"))
    if conversations is not None:
        ends = ends.join(conversations.where("conv_id is not null").select("conv_id").distinct(), "conv_id", "full")
    ends = saved(ends.withColumn("node", F.coalesce("node", F.lit(b""))), "ends")
    nodes = saved(trie_nodes(prefixes, shard_members), "nodes")
    done: list[DataFrame] = []
    for level in range((nodes.agg(F.max("level")).first()[0] or 0) + 1):
        here = nodes.where(F.col("level") == level).withColumn("inside", F.coalesce(F.col("parent_level") == level, F.lit(False)))
        arrived = [d.where(F.col("parent_level") == level).select("parent", "n_leaves", "saved_tokens") for d in done]
        if arrived:
            below = arrived[0]
            for more in arrived[1:]:
                below = below.union(more)
            below = below.groupBy(F.col("parent").alias("node")).agg(
                F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
            here = here.join(below, "node", "left").fillna(0, TOTALS)
        else:
            here = here.withColumns({c: F.lit(0).cast("long") for c in TOTALS})
        done.append(saved(pass_upwards(here, queue_length), "subtrees"))
    found = done[0]
    for more in done[1:]:
        found = found.unionByName(more)
    everyone = ends.agg(F.min("conv_id").alias("first_conv"), F.count("*").alias("n_convs")).where("n_convs > 0")
    tops = found.where("depth = 1").agg(F.count("*").alias("n_children"), F.coalesce(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"),
                                        F.coalesce(F.sum("saved_tokens"), F.lit(0)).alias("saved_tokens"))
    columns = ["node", "conv_id", "depth", "parent_conv_id", "n_convs", *TOTALS]
    root = everyone.join(F.broadcast(tops)).select(  # one row each
        F.lit(b"").alias("node"), F.col("first_conv").alias("conv_id"), F.lit(0).cast("long").alias("depth"),
        F.lit(None).cast("long").alias("parent_conv_id"), "n_convs", *TOTALS)
    below_root = found.join(F.broadcast(everyone.select("first_conv"))).withColumn("parent_conv_id", F.coalesce("parent_conv_id", "first_conv"))
    return (below_root.select(columns).union(root).join(hash_ids(ends), "node", "left")
            .withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(sha256().hexdigest()))).drop("node"))


ship_to_workers(sys.modules[__name__])
