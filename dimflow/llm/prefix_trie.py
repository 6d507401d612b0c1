"""The trie of conversation beginnings: which turns many conversations share.

A node stands for one distinct sequence of first turns. Turns travel as two
64-bit digests; those of a sequence are joined by a running exclusive or of
digests that include the turn's place.

Nodes with many rows below them are few and form the top of the trie. Below
them hang subtrees of bounded size, which are dealt to shards. In a shard the
distinct digests get slots of a minimal perfect hash table, each slot checked
against the digests it was made for; counts are scattered into flat arrays and
added to parents' slots from the deepest turn up. The top then adds up what the
subtrees report, in bands of bounded depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dimflow.llm.wordhash import mix
from dimflow.sources.files import stored

SHARD_ROWS = 50_000  # turns below a node that is handled whole in one shard
BAND = 4096  # turns of depth that the top of the trie adds up at once
LENT = 5  # turns that a conversation may borrow
LENDERS = 100  # every conversation with an id divisible by this lends its first turns

_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
_NOBODY = hashlib.sha256(b"").hexdigest()


class SlotTable:
    """Slots 0 to n-1 for n distinct pairs of 64-bit digests, without gaps or collisions.

    Each level places the pairs that no other one meets there; the rest go on
    to the next. A pair that isn't in the table is told by the digests kept in
    its slot.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray):
        self.levels, used = [], 0
        self.x, self.y = np.empty_like(x), np.empty_like(y)
        while len(x):
            size = len(x) + len(x) // 2 + 1
            place = self._place(x, y, len(self.levels), size)
            alone = np.bincount(place, minlength=size) == 1
            slots = np.where(alone, np.cumsum(alone) - 1 + used, -1)
            self.levels.append(slots)
            here = alone[place]
            own = slots[place[here]]
            self.x[own], self.y[own] = x[here], y[here]
            used += int(alone.sum())
            x, y = x[~here], y[~here]

    @staticmethod
    def _place(x: np.ndarray, y: np.ndarray, level: int, size: int) -> np.ndarray:
        mixed = mix(x.view(np.uint64) ^ mix(y.view(np.uint64) + np.uint64(level + 1)))
        return (mixed % np.uint64(size)).astype(np.int64)

    def find(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """The slot of each pair, or -1."""
        found, rest = np.full(len(x), -1), np.arange(len(x))
        for level, slots in enumerate(self.levels):
            slot = slots[self._place(x[rest], y[rest], level, len(slots))]
            found[rest] = slot
            rest = rest[slot < 0]
        known = found >= 0
        known[known] = (self.x[found[known]] == x[known]) & (self.y[found[known]] == y[known])
        return np.where(known, found, -1)


def _add_upwards(depth: np.ndarray, parent: np.ndarray, *values: np.ndarray) -> None:
    """Add each slot's values to its parent's, from the deepest slots up."""
    order = np.argsort(-depth, kind="stable")
    for slots in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        slots = slots[parent[slots] >= 0]
        for value in values:
            np.add.at(value, parent[slots], value[slots])


def _ids_digest(ids: np.ndarray) -> str:
    return hashlib.sha256(",".join(map(str, ids.tolist())).encode()).hexdigest()


def _shard_nodes(rows: pd.DataFrame) -> pd.DataFrame:
    """All nodes of the subtrees in one shard; roots of subtrees name the node they hang from."""
    x, y, conv, depth = (rows[c].to_numpy() for c in ("x", "y", "conv", "depth"))
    order = np.lexsort((y, x))
    new = np.append(True, (np.diff(x[order]) != 0) | (np.diff(y[order]) != 0))
    table = SlotTable(x[order][new], y[order][new])
    slot, count = table.find(x, y), int(new.sum())
    some = np.empty(count, dtype=np.int64)  # any one row of each slot
    some[slot] = np.arange(len(rows))
    n_convs = np.bincount(slot, minlength=count)
    least = np.full(count, np.iinfo(np.int64).max)
    np.minimum.at(least, slot, conv)
    px, py = rows["px"].to_numpy()[some], rows["py"].to_numpy()[some]
    depth_of = depth[some]
    parent = np.where(depth_of > 0, table.find(px, py), -1)
    children = np.bincount(parent[parent >= 0], minlength=count)
    leaves = (children == 0).astype(np.int64)
    saved = (n_convs - 1) * rows["chars"].to_numpy()[some]
    _add_upwards(depth_of, parent, leaves, saved)

    last = np.flatnonzero(depth == rows["length"].to_numpy())
    last = last[np.lexsort((conv[last], slot[last]))]
    ends = np.full(count, _NOBODY, dtype=object)
    for part in np.split(last, np.flatnonzero(np.diff(slot[last])) + 1):
        if len(part):
            ends[slot[part[0]]] = _ids_digest(conv[part])
    above = rows["top"].astype("Int64").to_numpy(dtype=object, na_value=None)[some]
    root = (parent < 0) & (depth_of > 0)
    return pd.DataFrame({
        "conv_id": least, "depth": depth_of,
        "parent_conv_id": pd.array([int(least[p]) if p >= 0 else a for p, a in zip(parent, above)], dtype="Int64"),
        "n_convs": n_convs, "n_children": children, "n_leaves": leaves, "saved_tokens": saved, "ends_sha256": ends,
        "px": pd.array(np.where(root, px.astype(object), None), dtype="Int64"),
        "py": pd.array(np.where(root, py.astype(object), None), dtype="Int64")})


def _band_nodes(nodes: pd.DataFrame) -> pd.DataFrame:
    """Add up one band of the top of the trie, whose nodes hold what lower ones reported."""
    table = SlotTable(nodes["x"].to_numpy(), nodes["y"].to_numpy())
    nodes = nodes.iloc[np.argsort(table.find(nodes["x"].to_numpy(), nodes["y"].to_numpy()))].reset_index(drop=True)
    depth = nodes["depth"].to_numpy()
    parent = np.where(depth > 0, table.find(nodes["px"].to_numpy(), nodes["py"].to_numpy()), -1)
    children, leaves, saved = (nodes[c].to_numpy().copy() for c in ("n_children", "n_leaves", "saved_tokens"))
    children += np.bincount(parent[parent >= 0], minlength=len(nodes))
    leaves += children == 0
    _add_upwards(depth, parent, leaves, saved)
    return nodes.assign(n_children=children, n_leaves=leaves, saved_tokens=saved, root=(parent < 0) & (depth > 0))


def _stream_ends(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Digest of the ids of each node, which arrive in order, however many they are."""
    key, digest = None, None
    for batch in batches:
        x, y, conv = (batch[c].to_numpy() for c in ("x", "y", "conv"))
        done = []
        for part in np.split(np.arange(len(x)), np.flatnonzero((x[1:] != x[:-1]) | (y[1:] != y[:-1])) + 1):
            if not len(part):
                continue
            this = (int(x[part[0]]), int(y[part[0]]))
            text = ",".join(map(str, conv[part].tolist())).encode()
            if this == key:
                digest.update(b"," + text)
            else:
                if key is not None:
                    done.append((*key, digest.hexdigest()))
                key, digest = this, hashlib.sha256(text)
        yield pd.DataFrame(done, columns=["x", "y", "ends_sha256"])
    if key is not None:
        yield pd.DataFrame([(*key, digest.hexdigest())], columns=["x", "y", "ends_sha256"])


def coded_turns(turns: DataFrame, id_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role",
                text_column: str = "text") -> DataFrame:
    """Turns as digests: (block, conv, depth, a, b, chars), numbered from 1 in the order of ``turn_column``.

    NULL turns come first, and turns with the same number are ordered by their
    digests. A NULL role or text is empty. Rows without an id are left out.
    Conversations whose ids share all but the last digits of ``LENDERS`` lie together.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_column, text_column))
    conv = F.col(id_column).cast("long")
    rows = (turns.where(conv.isNotNull())
            .select((conv - conv % LENDERS).alias("block"), conv.alias("conv"), F.col(turn_column).alias("turn"),
                    F.xxhash64(F.lit(1), role, text).alias("a"), F.xxhash64(F.lit(2), role, text).alias("b"),
                    F.char_length(text).cast("long").alias("chars")).repartition("block"))
    in_order = Window.partitionBy("block", "conv").orderBy(F.asc_nulls_first("turn"), "a", "b")
    return rows.withColumn("depth", F.row_number().over(in_order).cast("long")).drop("turn")


def lend_openings(coded: DataFrame) -> DataFrame:
    """Coded turns after every conversation took over its lender's first turns.

    Conversation c gives up its first h turns for the first h of the nearest
    lender at or below it; h depends on the id alone and is ``LENT`` at most. A
    row of depth 0 stands for each conversation, also where no turns are left.
    """
    turn = F.struct("depth", "a", "b", "chars")
    lent = (coded.where((F.col("conv") == F.col("block")) & (F.col("depth") <= LENT)).groupBy("block")
            .agg(F.array_sort(F.collect_list(turn)).alias("lent")))
    h = F.crc32(F.col("conv").cast("string").cast("binary")) % (LENT + 1)
    taken = F.when(F.col("lent").isNull(), F.array().cast(lent.schema["lent"].dataType)).otherwise(
        F.slice("lent", F.lit(1), h.cast("int")))
    own = F.struct((F.col("depth") - h + F.size("taken")).alias("depth"), "a", "b", "chars")
    start = F.struct(*[F.lit(0).cast("long").alias(c) for c in ("depth", "a", "b", "chars")])
    none = F.array().cast(lent.schema["lent"].dataType)
    return (coded.join(lent, "block", "left").withColumn("taken", taken)
            .select("block", "conv", F.inline(F.concat(
                F.when(F.col("depth") == 1, F.concat(F.array(start), "taken")).otherwise(none),
                F.when(F.col("depth") > h, F.array(own)).otherwise(none)))))


def with_starts(coded: DataFrame) -> DataFrame:
    """Coded turns as they are, with a row of depth 0 for each conversation."""
    start = coded.where("depth = 1").select("block", "conv", *[F.lit(0).cast("long").alias(c)
                                                               for c in ("depth", "a", "b", "chars")])
    return coded.select(*start.columns).unionByName(start)


def prefix_trie(coded: DataFrame) -> DataFrame:
    """The nodes of the trie of coded conversations that have their rows of depth 0.

    A node is named by ``conv_id``, the smallest conversation that begins with
    it, and ``depth``. ``n_convs`` counts those conversations, ``n_children``
    the nodes one turn longer, ``n_leaves`` the nodes without any below it (or
    itself). ``saved_tokens`` are the characters of turns that needn't be read
    again, summed over its subtree. ``ends_sha256`` digests the ids of the
    conversations that end there, in order. No conversation gives no nodes.
    """
    own = F.col("depth") > 0
    codes = {"cx": F.when(own, F.xxhash64("depth", "a", "b")).otherwise(0),
             "cy": F.when(own, F.xxhash64("b", "a", "depth")).otherwise(0)}
    whole = Window.partitionBy("block", "conv")
    so_far = whole.orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    rows = stored(coded.withColumns(codes)
                  .select("conv", "depth", "chars", "cx", "cy", F.max("depth").over(whole).alias("length"),
                          F.bit_xor("cx").over(so_far).alias("x"), F.bit_xor("cy").over(so_far).alias("y"))
                  .select("conv", "depth", "chars", "length", "x", "y", F.col("x").bitwiseXOR(F.col("cx")).alias("px"),
                          F.col("y").bitwiseXOR(F.col("cy")).alias("py")))

    # Fewer than (all turns / SHARD_ROWS) nodes of each depth.
    top = stored(rows.groupBy("x", "y").agg(
        F.min("conv").alias("conv"), F.count("*").alias("n_convs"), F.min("depth").alias("depth"),
        F.min("chars").alias("chars"), F.min("px").alias("px"), F.min("py").alias("py"),
        F.sum(F.col("length") - F.col("depth") + 1).alias("below")).where(F.col("below") > SHARD_ROWS))
    marked = rows.join(top.select("x", "y", F.col("conv").alias("top")), ["x", "y"], "left")
    path = Window.partitionBy("conv").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    shards = max(1, rows.count() // SHARD_ROWS)
    below = (marked.withColumns({
        "subtree": F.first(F.when(F.col("top").isNull(), F.col("x")), ignorenulls=True).over(path),
        "inside": F.col("top").isNull(), "top": F.last("top", ignorenulls=True).over(path)})
        .where("inside").withColumn("shard", F.pmod(F.xxhash64("subtree"), F.lit(shards))).drop("subtree", "inside"))
    nodes = stored(below.groupBy("shard").applyInPandas(_shard_nodes, f"{_NODE}, ends_sha256 string, px long, py long"))
    result = nodes.drop("px", "py")

    deepest = top.agg(F.max("depth")).first()[0]
    if deepest is None:
        return result
    sums = ["n_children", "n_leaves", "saved_tokens"]
    ended = (rows.where("depth = length").join(top.select("x", "y"), ["x", "y"], "left_semi").select("x", "y", "conv")
             .repartition("x", "y").sortWithinPartitions("x", "y", "conv")
             .mapInPandas(_stream_ends, "x long, y long, ends_sha256 string"))
    parents = top.select(F.col("x").alias("px"), F.col("y").alias("py"), F.col("conv").alias("parent_conv_id"))
    named = stored(top.join(F.broadcast(parents) if deepest == 0 else parents, ["px", "py"], "left")
                   .withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("parent_conv_id")))
                   .join(ended, ["x", "y"], "left").fillna(_NOBODY, ["ends_sha256"]))
    reports = nodes.where("px IS NOT NULL").select("px", "py", F.lit(1).alias("n_children"), "n_leaves", "saved_tokens")
    for band in range(deepest // BAND, -1, -1):
        reported = reports.groupBy(F.col("px").alias("x"), F.col("py").alias("y")).agg(*[F.sum(c).alias(c) for c in sums])
        part = (named.where(F.floor(F.col("depth") / BAND) == band).join(reported, ["x", "y"], "left").fillna(0, sums)
                .withColumn("saved_tokens", F.col("saved_tokens") + (F.col("n_convs") - 1) * F.col("chars"))
                .select(F.col("conv").alias("conv_id"), "depth", "parent_conv_id", "n_convs", *sums, "ends_sha256",
                        "x", "y", "px", "py"))
        added = stored(part.groupBy(F.floor(F.col("depth") / BAND).alias("band")).applyInPandas(
            _band_nodes, f"{_NODE}, ends_sha256 string, x long, y long, px long, py long, root boolean"))
        result = result.unionByName(added.select(*result.columns))
        reports = added.where("root").select("px", "py", F.lit(1).alias("n_children"), "n_leaves", "saved_tokens").unionByName(
            reports)
    return result
