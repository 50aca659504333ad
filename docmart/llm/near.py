"""Group documents whose sets of word shingles are nearly the same.

1. Every text gets a MinHash signature of 16 bits per hash function.
2. Signatures are cut into chunks. Two signatures that differ in at most
   ``distance`` places have, by the pigeonhole principle, a chunk that differs in
   at most ``distance // chunks`` of them. Each way of leaving out so many places
   of a chunk is a key, so all such pairs share a key.
3. All documents of a key are tied to its least one, unless their signatures are
   far apart: as many rows as keys, however large a group is. The connected
   documents are a family. Where a key is left with documents of several families,
   as with a short text that many longer ones hold, those that may still be close
   are compared by their signatures; if they are very many, they first get finer keys.
4. Each family's whole shingle sets are compared exactly, by a search that never
   looks at a document again once it is linked. What is linked is a group.

Equal sets are combined first, so exact copies cost one row. Families too large
for a task are split into blocks, and every two blocks meet in one task.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.llm.components import connected_components
from docmart.llm.shingles import mix, shingle_set
from docmart.llm.tables import if_small, leave_out, map_rows, store

# Shingles whose sets one task compares at a time: 8 bytes each.
TASK_SHINGLES = 2_000_000
# Rows without an id are named by numbers from here on.
NAMELESS = 1 << 62
# Signatures that one task compares at a time. A key with more gets finer keys.
TASK_SIGNATURES = 10_000


@dataclass(frozen=True)
class Signatures:
    """How signatures are made and searched.

    A key holds four places: 64 bits, so that unrelated texts do not share one by
    chance in a corpus of billions.

    At a similarity of 0.8 a place differs with a chance of 0.2: 12 of 60 on
    average, and over ``distance`` in two of 10,000 pairs. Those, too, share a
    key in all but one of a million cases. ``related`` is the larger distance up
    to which documents of a key are tied; half of all shingles in common is about 30.
    """

    chunks: int = 12
    chunk_size: int = 5
    distance: int = 23
    related: int = 34

    @property
    def size(self) -> int:
        return self.chunks * self.chunk_size

    @property
    def kept_places(self) -> np.ndarray:
        """The places of each key: chunk by chunk, all ways to leave out the allowed errors."""
        return self._places(self.distance // self.chunks)

    @property
    def finer_places(self) -> np.ndarray:
        """The same for two signatures that already share a key: a chunk other than
        the key's differs in at most ``distance // (chunks - 1)`` places."""
        return self._places(self.distance // (self.chunks - 1))

    def _places(self, errors: int) -> np.ndarray:
        return np.array([
            [chunk * self.chunk_size + i for i in places]
            for chunk in range(self.chunks) for places in combinations(range(self.chunk_size), self.chunk_size - errors)
        ])


def sign(shingles: np.ndarray, size: int) -> np.ndarray:
    """The low 16 bits of the least value of each of ``size`` hash functions."""
    factors = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.full(size, np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(shingles), 4096):
        values = shingles[start:start + 4096, None] * factors
        least = np.minimum(least, (values ^ (values >> np.uint64(32))).min(0))
    return mix(least).astype(np.uint16)


def keys_of(signatures: np.ndarray, places: np.ndarray) -> np.ndarray:
    """One 64-bit key for each row of signatures and each row of places."""
    keys = np.broadcast_to(np.arange(len(places), dtype=np.uint64), (len(signatures), len(places)))
    for i in range(places.shape[1]):
        keys = keys * np.uint64(65537) + signatures[:, places[:, i]].astype(np.uint64)
    return mix(keys).astype(np.int64)


def profiles(docs: DataFrame, words: int, signatures: Signatures) -> DataFrame:
    """``id, text_hash, n_shingles, set_a, set_b, signature``: a set's size, its digest
    as two numbers, and its signature."""

    def make() -> Callable[[pd.DataFrame], pd.DataFrame]:
        def profile(batch: pd.DataFrame) -> pd.DataFrame:
            rows = []
            for text in batch["text"]:
                shingles = shingle_set(text, words)
                digest = np.frombuffer(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(), np.int64)
                rows.append((len(shingles), *digest, sign(shingles, signatures.size).tobytes()))
            out = pd.DataFrame(rows, columns=["n_shingles", "set_a", "set_b", "signature"])
            out.insert(0, "id", batch["id"].to_numpy())
            out.insert(1, "text_hash", batch["text_hash"].to_numpy())
            return out

        return profile

    return map_rows(docs, make, "id long, text_hash long, n_shingles long, set_a long, set_b long, signature binary")


def deal(members: DataFrame, most: int, name: str) -> DataFrame:
    """``node, family, task, block, other``: where the members of each family meet.

    ``members`` has ``node, family, size``. Small families share a task. One of
    more than ``most`` in sum is dealt into blocks, and each two blocks meet.
    """
    volume = members.groupBy("family").agg(F.sum("size").alias("volume"))
    total = volume.agg(F.sum("volume")).first()[0] or 0
    blocks = F.ceil(F.col("volume") / most).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda other: F.struct(
            F.col("family").alias("task"), F.least(own, other).alias("block"), F.greatest(own, other).alias("other")
        ),
    )
    together = F.array(F.struct(
        F.pmod(F.xxhash64("family"), F.lit(total // most + 1)).alias("task"),
        F.lit(-1).alias("block"), F.lit(-1).alias("other"),
    ))
    dealt = members.join(volume.select("family", blocks.alias("blocks")), "family").select(
        "node", "family", F.explode(F.when(F.col("blocks") > 1, pairs).otherwise(together)).alias("at")
    )
    return store(dealt.select("node", "family", "at.*"), name)


def tie_signatures(signatures: np.ndarray, related: int) -> list[tuple[int, int]]:
    """Ties that connect all signatures which pairs of at most ``related``
    different places connect: a breadth-first search, one column a signature."""
    waiting, ties, found = np.arange(signatures.shape[1]), [], deque()
    left = signatures
    while len(waiting):
        if not found:
            found.append(int(waiting[0]))
            waiting, left = waiting[1:], left[:, 1:]
        at = found.popleft()
        near = (left != signatures[:, at, None]).sum(0, dtype=np.uint16) <= related
        if near.any():
            ties += [(at, int(i)) for i in waiting[near]]
            found.extend(int(i) for i in waiting[near])
            waiting, left = waiting[~near], left[:, ~near]
    return ties


def with_keys(sets: DataFrame, places: np.ndarray, signatures: Signatures) -> DataFrame:
    """One row per set and key: the set's columns but the signature, the key, and
    the ``chunk`` it is from."""

    @F.pandas_udf("array<long>")
    def keys(column: pd.Series) -> pd.Series:
        if not len(column):
            return pd.Series(dtype=object)
        found = np.frombuffer(b"".join(column), np.uint16).reshape(len(column), -1)
        return pd.Series(list(keys_of(found, places)))

    columns = [c for c in sets.columns if c != "signature"]
    keyed = sets.select(*columns, F.posexplode(keys("signature")).alias("at", "key"))
    return keyed.select(*columns, "key", F.expr(f"at DIV {len(places) // signatures.chunks}").alias("chunk"))


def tie_to_least(keyed: DataFrame, signed: DataFrame) -> DataFrame:
    """``node, key, chunk, least, apart``: every set of each key that several have, and in
    how many places its signature differs from that of the key's least set."""

    @F.pandas_udf("long")
    def distance(a: pd.Series, b: pd.Series) -> pd.Series:
        a, b = (np.frombuffer(b"".join(x), np.uint16).reshape(len(x), -1) for x in (a, b)) if len(a) else (np.zeros((0, 1)),) * 2
        return pd.Series((a != b).sum(1))

    shared = store(keyed.groupBy("key").agg(F.min("node").alias("least"), F.count("*").alias("n")).where("n > 1"), "near-keys")
    members = store(keyed.join(shared.drop("n"), "key"), "near-keyed")
    distances = store(
        members.where("node <> least").select("node", "least").distinct().join(signed, "node")
        .join(signed.select(F.col("node").alias("least"), F.col("signature").alias("least_signature")), "least")
        .select("node", "least", distance("signature", "least_signature").alias("apart")),
        "near-distances",
    )
    return store(members.join(distances, ["node", "least"], "left").fillna(0, ["apart"]), "near-apart")


def unsettled(members: DataFrame, families: DataFrame, signatures: Signatures) -> DataFrame:
    """``node, key, chunk, n``: sets that may be close to one of the same key but of
    another family; ``n`` counts them.

    Whatever is close to a set near enough to the least one was tied to that, too.
    """
    open_ = members.where(F.col("apart") > signatures.related - signatures.distance)
    named = store(
        open_.join(families, "node", "left").select("node", "key", "chunk", F.coalesce("component", "node").alias("family")), "near-open"
    )
    keys = named.groupBy("key").agg(F.count("*").alias("n"), F.min("family").alias("a"), F.max("family").alias("b"))
    return store(named.join(store(keys.where("a <> b").select("key", "n"), "near-mixed-keys"), "key").drop("family"), "near-mixed")


def compare_signatures(mixed: DataFrame, signed: DataFrame, signatures: Signatures) -> DataFrame:
    """Ties between all close sets of each key."""

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("family", kind="stable")
        nodes, families = group["node"].to_numpy(), group["family"].to_numpy()
        columns = np.frombuffer(b"".join(group["signature"]), np.uint16).reshape(len(group), -1).T.copy()
        edges = [0, *(np.flatnonzero(np.diff(families)) + 1).tolist(), len(group)]
        ties = {
            (nodes[start + b], nodes[start + a])
            for start, end in zip(edges, edges[1:]) for a, b in tie_signatures(columns[:, start:end], signatures.related)
        }
        return pd.DataFrame(list(ties), columns=["node", "least"], dtype="int64")

    dealt = deal(mixed.select("node", F.col("key").alias("family"), F.lit(1).alias("size")), TASK_SIGNATURES, "near-dealt-keys")
    return dealt.join(signed, "node").groupBy("task", "block", "other").applyInPandas(compare, "node long, least long")


def related_pairs(sets: DataFrame, signatures: Signatures) -> DataFrame:
    """Ties that connect all sets which share a key and whose signatures are close enough.

    Every set is tied to the least one of each of its keys. That leaves sets too far
    from it, which may still be close to others of the key.
    """
    signed = sets.select("node", "signature")
    close = F.col("apart") <= signatures.related
    tie = ["node", "least"]

    members = tie_to_least(with_keys(signed, signatures.kept_places, signatures), signed)
    ties = store(members.where(close & (F.col("node") != F.col("least"))).select(*tie).distinct(), "near-ties")
    mixed = unsettled(members, connected_components(ties, "near-tied"), signatures)

    many = mixed.where(F.col("n") > TASK_SIGNATURES)
    if not many.isEmpty():
        within = many.select("node", F.struct("key", "chunk").alias("within")).join(signed, "node")
        finer = with_keys(within, signatures.finer_places, signatures).where("chunk <> within.chunk")
        members = tie_to_least(finer.select("node", F.xxhash64("within.key", "key").alias("key"), "chunk"), signed)
        more = members.where(close & (F.col("node") != F.col("least"))).select(*tie).distinct()
        ties = store(ties.union(more), "near-finer-ties")
        rest = unsettled(members, connected_components(ties, "near-finer-tied"), signatures)
        mixed = mixed.where(F.col("n") <= TASK_SIGNATURES).union(rest)
    return ties.union(compare_signatures(mixed, signed, signatures))


def link_sets(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all sets which pairs of enough similarity connect.

    A breadth-first search: each set found is compared with those not yet found,
    and only with those whose size allows the similarity.
    """
    sizes = np.array([len(s) for s in sets])
    waiting = np.argsort(sizes, kind="stable")
    _, tokens = np.unique(np.concatenate([sets[i] for i in waiting]), return_inverse=True)
    own = np.split(tokens, np.cumsum(sizes[waiting])[:-1])
    tokens_of = {int(i): own[at] for at, i in enumerate(waiting)}
    marked, links, found = np.zeros(tokens.max() + 1, np.int32), [], deque()
    while len(waiting):
        if not found:
            found.append(int(waiting[-1]))
            waiting, tokens = waiting[:-1], tokens[:len(tokens) - sizes[waiting[-1]]]
            if not len(waiting):
                break
        at = found.popleft()
        n = sizes[waiting]
        low = np.searchsorted(n, -(-sizes[at] * percent // 100))
        high = np.searchsorted(n, sizes[at] * 100 // percent, side="right")
        if low >= high:
            continue
        ends = np.cumsum(n)
        first = ends[low] - n[low]
        marked[tokens_of[at]] = 1
        common = np.add.reduceat(marked[tokens[first:ends[high - 1]]], ends[low:high] - n[low:high] - first)
        marked[tokens_of[at]] = 0
        near = np.zeros(len(waiting), bool)
        near[low:high] = 100 * common >= percent * (sizes[at] + n[low:high] - common)
        if near.any():
            links += [(at, int(i)) for i in waiting[near]]
            found.extend(int(i) for i in waiting[near])
            waiting, tokens = waiting[~near], tokens[np.repeat(~near, n)]
    return links


def exact_links(docs: DataFrame, families: DataFrame, words: int, percent: int) -> DataFrame:
    """Compare the whole texts of each family; returns the links found."""
    members = families.select("node", "family", F.col("n_shingles").alias("size"))
    dealt = deal(members, TASK_SHINGLES, "near-dealt")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        links = []
        for _, family in group.groupby("family", sort=False):
            nodes = family["node"].tolist()
            found = link_sets([shingle_set(text, words) for text in family["text"]], percent)
            links += [(nodes[a], nodes[b]) for a, b in found]
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")

    texts = docs.select(F.col("id").alias("node"), "text").join(if_small(dealt), "node")
    return texts.select("node", "family", "text", "task", "block", "other").groupBy("task", "block", "other").applyInPandas(
        compare, "a long, b long"
    )


def grouped(docs: DataFrame, id_col: str, text_col: str, words: int, percent: int, signatures: Signatures) -> DataFrame:
    """``id, text_hash, n_shingles, component, kept``: ``near_duplicates`` with the hash
    of each text. Rows without an id are named by it, by numbers from ``NAMELESS`` on."""
    text_hash = F.xxhash64(text_col)
    own_id = F.coalesce(F.col(id_col).cast("long"), F.shiftrightunsigned(text_hash, 2) + NAMELESS)
    docs = docs.select(own_id.alias("id"), F.col(text_col).alias("text"), text_hash.alias("text_hash"))
    profiled = store(profiles(docs, words, signatures), "near-profiles")
    same = store(profiled.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("id").alias("node")), "near-sets")
    nodes = store(
        profiled.join(same, ["set_a", "set_b"], "left")
        .select("id", "text_hash", "n_shingles", "signature", F.coalesce("node", "id").alias("node")),
        "near-nodes",
    )
    sets = nodes.where("id = node AND n_shingles > 0").select("node", "n_shingles", "signature")
    families = connected_components(related_pairs(sets, signatures), "near-families")
    members = store(
        sets.select("node", "n_shingles")
        .join(families.select("node", F.col("component").alias("family")), "node"),
        "near-members",
    )
    groups = connected_components(exact_links(docs, members, words, percent), "near-groups")
    component = F.coalesce("component", "node")
    return nodes.join(groups, "node", "left").select(
        "id", "text_hash", "n_shingles", component.alias("component"), (F.col("id") == component).alias("kept")
    )


def near_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    words: int = 5,
    percent: int = 80,
    signatures: Signatures = Signatures(),
) -> DataFrame:
    """Group documents that links of at least ``percent`` Jaccard similarity connect.

    Returns ``id_col, n_shingles, component_id, kept``, one row per input row:
    the size of its shingle set, the least id of its group, and whether it is
    that document. Words are split at ASCII white space, with A-Z lower-cased.

    A text of fewer than ``words`` words is one shingle. Null and empty texts, and
    those of white space only, link with nothing. Ids are whole numbers below 2**62; rows
    that repeat an id are each grouped by their own text. Rows without an id stay only
    where no row of their group has one; a group of such rows alone has no
    ``component_id``. Other columns are not read.
    """
    named = lambda c: F.when(F.col(c) < NAMELESS, F.col(c))
    return grouped(docs, id_col, text_col, words, percent, signatures).select(
        named("id").alias(id_col), "n_shingles", named("component").alias("component_id"), "kept"
    )


def drop_near_copies(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """The rows of ``docs`` that ``near_duplicates`` keeps, with all their columns.

    A row goes by its id and its text, so another text of the same id stays, and a
    near copy without an id goes. Rows that repeat both share one decision.
    """
    found = grouped(docs, id_col, text_col, words, percent, Signatures())
    own_id = F.when(F.col("id") < NAMELESS, F.col("id")).alias("id")
    return leave_out(docs, found.where("NOT kept").select(own_id, "text_hash"), id_col, text_col)
