"""The tree of all beginnings that conversations share.

Each distinct sequence of first turns is a node. A conversation's places in the tree
are named by a hash that combines its turns up to there, so no task needs a whole
conversation. What a node's subtree adds up to is passed on by time-forward
processing:

1. Nodes that only one conversation reaches have one leaf below them and save
   nothing; only the others take part.
2. A shard is the subtree below the first node that few enough conversations reach.
   Its nodes are sorted with the deepest level first. Each passes its totals to its parent
   through a priority queue, which spills to disk, so a shard may be of any size.
3. The shards' roots pass theirs to the nodes above, which are few and are
   processed in the same way.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import pickle
import tempfile
from collections.abc import Iterable, Iterator, Sequence
from itertools import count, islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.llm.tables import if_small, store
from docmart.operators.running import SUM, XOR, in_parts, running

NODE, PARENT = ["a", "b"], ["up_a", "up_b"]
TOTALS = [*NODE, *PARENT, "top", "n_leaves", "saved"]


class SpillingQueue:
    """A priority queue that keeps at most ``most`` items in memory.

    The rest lies sorted in files in the folder that Spark gives tasks for spilling.
    They have no name and go with the task; one that is run again starts anew.
    """

    def __init__(self, most: int):
        self.most, self.items, self.runs, self.numbers = most, [], [], count()

    def push(self, item: tuple) -> None:
        heapq.heappush(self.items, item)
        if len(self.items) > self.most:
            run = self._written(sorted(self.items))
            self.items = []
            heapq.heappush(self.runs, (next(run), next(self.numbers), run))

    @staticmethod
    def _written(items: list[tuple]) -> Iterator[tuple]:
        folder = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")[0] or None
        file = tempfile.TemporaryFile(dir=folder)
        for start in range(0, len(items), 1000):
            pickle.dump(items[start:start + 1000], file)
        end = file.tell()
        file.seek(0)

        def read() -> Iterator[tuple]:
            with file:
                while file.tell() < end:
                    yield from pickle.load(file)

        return read()

    def least(self) -> tuple | None:
        if not self.runs:
            return self.items[0] if self.items else None
        return min(self.items[0], self.runs[0][0]) if self.items else self.runs[0][0]

    def pop(self) -> tuple:
        if self.items and (not self.runs or self.items[0] <= self.runs[0][0]):
            return heapq.heappop(self.items)
        item, number, run = self.runs[0]
        following = next(run, None)
        if following is None:
            heapq.heappop(self.runs)
        else:
            heapq.heapreplace(self.runs, (following, number, run))
        return item


def pass_up(nodes: Iterable[tuple], most: int) -> Iterator[tuple]:
    """Add up leaves and savings over subtrees.

    ``nodes`` are (depth, a, b, up_a, up_b, top, leaves, saved), deepest first and then by
    a and b; a ``top`` node has its parent elsewhere. Yields (a, b, up_a, up_b, top, leaves, saved).
    """
    queue = SpillingQueue(most)
    for depth, a, b, up_a, up_b, top, leaves, saved in nodes:
        while (least := queue.least()) and least[:3] == (-depth, a, b):
            _, _, _, more_leaves, more_saved = queue.pop()
            leaves, saved = leaves + more_leaves, saved + more_saved
        if not top:
            queue.push((1 - depth, up_a, up_b, leaves, saved))
        yield a, b, up_a, up_b, top, leaves, saved


def subtree_totals(nodes: DataFrame, most: int) -> DataFrame:
    """The ``TOTALS`` of every node: ``pass_up`` over each task's nodes."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals = pass_up((row for batch in batches for row in zip(*(batch[c].tolist() for c in batch.columns))), most)
        while some := list(islice(totals, 10_000)):
            yield pd.DataFrame(some, columns=TOTALS)

    in_order = nodes.sortWithinPartitions(F.desc("depth"), *NODE).select("depth", *TOTALS)
    return in_order.mapInPandas(run, in_order.drop("depth").schema)


def places_of(turns: DataFrame, order: Sequence[str]) -> DataFrame:
    """``conv_id, depth, a, b, up_a, up_b, words``: every turn's node and its parent."""
    text = F.coalesce("text", F.lit(""))
    role = F.coalesce("role", F.lit(""))
    hashed = turns.select(
        "conv_id", *order, role.alias("role"), F.substring(text, 1, 32).alias("begins"),
        F.xxhash64(role, text).alias("x"), F.xxhash64(text, role).alias("y"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("words"),
    )
    by = [*[F.asc_nulls_first(c) for c in order], "role", "begins", "x", "y"]
    numbered = running(in_parts(hashed, ["conv_id"], by), ["conv_id"], by, {"depth": F.lit(1).cast("long")}, SUM)
    # Turns are hashed with their depth, so that a sum without order still tells their order.
    own = numbered.withColumn("own_a", F.xxhash64("depth", "x", "y")).withColumn("own_b", F.xxhash64("y", "depth", "x"))
    places = running(own, ["conv_id"], by, {"a": F.col("own_a"), "b": F.col("own_b")}, XOR)
    above = [F.col(c).bitwiseXOR(F.col(f"own_{c}")).alias(f"up_{c}") for c in NODE]
    return places.select("conv_id", "depth", *NODE, *above, "words")


def digest_members(ends: DataFrame) -> DataFrame:
    """``a, b, ends_sha256``: the hash of the ids that end at each node, in order.

    Ids are sorted and joined in many tasks; only the hash of a node's joined ids is
    taken in one, piece after piece.
    """

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            runs = batch.groupby(NODE, sort=False)["conv_id"]
            joined = runs.agg(first="min", ids=lambda ids: ",".join(map(str, ids.tolist())))
            yield joined.reset_index()

    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        node, sha = None, None
        for batch in batches:
            out = []
            for a, b, ids in zip(batch["a"].tolist(), batch["b"].tolist(), batch["ids"]):
                if (a, b) == node:
                    sha.update(b",")
                else:
                    if node:
                        out.append((*node, sha.hexdigest()))
                    node, sha = (a, b), hashlib.sha256()
                sha.update(ids.encode())
            yield pd.DataFrame(out, columns=[*NODE, "ends_sha256"])
        if node:
            yield pd.DataFrame([(*node, sha.hexdigest())], columns=[*NODE, "ends_sha256"])

    by = [*NODE, "conv_id"]
    joined = ends.select(*by).repartitionByRange(*by).sortWithinPartitions(*by).mapInPandas(
        join, "a long, b long, first long, ids string"
    )
    return joined.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInPandas(
        digest, "a long, b long, ends_sha256 string"
    )


def prefix_tree(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    order: Sequence[str] = ("turn",),
    shard_convs: int = 10_000,
    queue_items: int = 1_000_000,
) -> DataFrame:
    """One row for every distinct beginning of the conversations in ``turns``.

    ``turns`` has ``conv_id, role, text`` and the columns of ``order``; other columns are
    not read. ``conversations`` may list more ``conv_id``s, which have no turns. Returns

    * ``conv_id, depth, parent_conv_id``: the least member of the node, its number of
      turns, and the least member of its parent, null for the root of depth 0;
    * ``n_convs, n_children, n_leaves``: conversations that begin so, nodes that follow,
      and nodes below it, itself included, that none follows;
    * ``saved_tokens``: words that need not be read again below it, if each node's last turn
      is read once and not once per conversation;
    * ``ends_sha256``: the hash of the ids, in order, of the conversations that end there.

    Null roles and texts are empty, and null order comes first. Turns of equal order follow by
    role, the first 32 characters and then a hash, whatever the rows' order; repeated rows
    are repeated turns. Rows without a ``conv_id`` take no part. Empty tables give no rows.
    """
    turns = turns.where("conv_id IS NOT NULL")
    places = store(places_of(turns, order), "prefix-places")
    named = places.select("conv_id") if conversations is None else conversations.where("conv_id IS NOT NULL")
    zero = F.lit(0).cast("long")
    starts = named.select(F.col("conv_id").cast("long"), zero.alias("depth"), zero.alias("a"), zero.alias("b"))
    ends = store(
        places.select("conv_id", "depth", *NODE).union(starts).groupBy("conv_id")
        .agg(F.max(F.struct("depth", *NODE)).alias("end")).select("conv_id", "end.a", "end.b"),
        "prefix-ends",
    )
    members = [F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")]
    below = places.groupBy(*NODE).agg(*members, *[F.max(c).alias(c) for c in ["depth", "words", *PARENT]])
    root = ends.agg(*members).where("n_convs > 0").select(
        "n_convs", "conv_id", *[zero.alias(c) for c in ["depth", "words", *NODE, *PARENT]]
    )
    nodes = store(below.unionByName(root), "prefix-nodes")
    followed = nodes.where("depth > 0").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(
        F.count("*").alias("n_children"), F.count_if(F.col("n_convs") == 1).alias("lone")
    )
    nodes = store(nodes.join(followed, NODE, "left").fillna(0, ["n_children", "lone"]), "prefix-followed")

    shared = nodes.where("n_convs > 1").select(
        *NODE, *PARENT, "conv_id", "depth", "n_convs",
        F.when(F.col("n_children") == 0, 1).otherwise(F.col("lone")).alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("words")).alias("saved"),
    )
    is_upper = (F.col("n_convs") > shard_convs) | (F.col("depth") == 0)
    upper = if_small(store(shared.where(is_upper), "prefix-upper"))
    tops = places.join(upper.select(*NODE), NODE, "left_anti").groupBy("conv_id").agg(F.min(F.struct("depth", *NODE)).alias("shard"))
    dealt = shared.where(~is_upper).join(tops, "conv_id").withColumn("top", F.col("depth") == F.col("shard.depth"))
    lower = store(subtree_totals(dealt.repartition("shard.a", "shard.b"), queue_items), "prefix-totals")
    passed = lower.where("top").groupBy(F.col("up_a").alias("a"), F.col("up_b").alias("b")).agg(
        F.sum("n_leaves").alias("more_leaves"), F.sum("saved").alias("more_saved")
    )
    above = upper.join(passed, NODE, "left").fillna(0, ["more_leaves", "more_saved"]).select(
        "depth", *NODE, *PARENT, (F.col("depth") == 0).alias("top"),
        (F.col("n_leaves") + F.col("more_leaves")).alias("n_leaves"), (F.col("saved") + F.col("more_saved")).alias("saved"),
    )
    totals = lower.union(subtree_totals(above.repartition(1), queue_items)).select(*NODE, "n_leaves", "saved")
    parents = nodes.select(F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(totals, NODE, "left").join(digest_members(ends), NODE, "left").join(parents, PARENT, "left")
        .select(
            "conv_id", "depth", F.when(F.col("depth") > 0, F.col("parent_conv_id")).alias("parent_conv_id"), "n_convs", "n_children",
            F.coalesce("n_leaves", F.lit(1)).alias("n_leaves"),
            F.coalesce("saved", F.lit(0)).alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
