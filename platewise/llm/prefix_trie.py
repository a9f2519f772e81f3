"""The trie of conversations: one node for every distinct run of first turns.

Conversations that begin alike can share their work, and the trie says how much. It is built
as a burst trie. Conversations lie in containers, each named by the turns that all its members
begin with. A container of too many members bursts: it becomes a head, and its members move to
new containers by their next turn. Containers are then dealt to shards, sorted, and swept into
nodes; heads are summed up from the containers below them.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from platewise.llm.tables import stored
from platewise.operators.relational import join_on_hot_key

BURST = 256
ID_BLOCK = 256
ROOT = b""
NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
        "saved_tokens long, ends_sha256 string")
NO_ENDS = hashlib.sha256(b"").hexdigest()


def turns_in_order(turns: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """One row per conversation: its id and ``turns``, an array of (role, text).

    Turns are ordered by ``turn``, null first; those that share a number by role and text. A
    null role or text becomes empty. Rows without a conversation id are left out.
    """
    said = F.struct("turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    return (turns.where(F.col(id_column).isNotNull()).groupBy(id_column)
            .agg(F.transform(F.sort_array(F.collect_list(said)), lambda t: F.struct(t["role"], t["text"])).alias("turns")))


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every conversation a name for each run of its first turns, and the length of each turn's text."""
    for batch in batches:
        turns = batch["turns"]
        said = turns.flatten()
        texts = pc.fill_null(said.field("text"), "")
        roles = pc.fill_null(said.field("role"), "")
        names, starts = [], [0]
        at = 0
        for count in pc.fill_null(pc.list_value_length(turns), 0).to_pylist():
            name = ROOT
            for k in range(at, at + count):
                role = roles[k].as_py().encode()
                name = hashlib.blake2b(b"%s%d:%s%s" % (name, len(role), role, texts[k].as_py().encode()), digest_size=16).digest()
                names.append(name)
            at += count
            starts.append(at)
        starts = pa.array(starts, pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch["conv_id"], pa.ListArray.from_arrays(starts, pa.array(names, pa.binary())),
             pa.ListArray.from_arrays(starts, pc.utf8_length(texts).cast(pa.int64()))], ["conv_id", "path", "chars"])


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the joined ids of each path, whose pieces come in order and may span batches."""
    last, digest = None, None
    for batch in batches:
        done = []
        for end, ids in zip(batch["end"].to_pylist(), batch["ids"].to_pylist()):
            if end != last:
                if digest:
                    done.append((last, digest.hexdigest()))
                last, digest = end, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield _rows(done, ["end", "ends"], [pa.binary(), pa.string()])
    if digest:
        yield _rows([(last, digest.hexdigest())], ["end", "ends"], [pa.binary(), pa.string()])


def _rows(rows: list[tuple], names: list[str], kinds: list[pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def sweep(members: list[dict]) -> list[tuple]:
    """The nodes of one container, whose distinct paths come in ascending order.

    The first node is the container's own; with it comes the list of heads above it.
    """
    heads = members[0]["heads"]
    depth, above, chars, n, first, ends = [], [], [], [], [], []
    stack, last = [], members[0]["path"][:heads]
    for m in members:
        path, same = m["path"], heads
        while same < len(last) and same < len(path) and last[same] == path[same]:
            same += 1
        del stack[same - heads:]
        for k in range(same, len(path)):
            above.append(stack[-1] if stack else -1)
            stack.append(len(depth))
            depth.append(k + 1)
            chars.append(m["chars"][k])
            n.append(0)
            first.append(m["conv_id"])
            ends.append(NO_ENDS)
        n[stack[-1]], ends[stack[-1]] = m["n_convs"], m["ends"]
        last = path
    children, leaves, saved = ([0] * len(depth) for _ in range(3))
    for i in range(len(depth) - 1, -1, -1):
        saved[i] += (n[i] - 1) * chars[i]
        leaves[i] = leaves[i] or 1
        if i:
            p = above[i]
            first[p] = min(first[p], first[i])
            n[p] += n[i]
            children[p] += 1
            leaves[p] += leaves[i]
            saved[p] += saved[i]
    lineage = [ROOT, *members[0]["path"][:heads]]
    return [(first[i], depth[i], first[above[i]] if i else members[0]["head_conv_id"], n[i], children[i], leaves[i],
             saved[i], ends[i], None if i else lineage) for i in range(len(depth))]


def _sweep_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Nodes of all containers of a shard; a container's members follow each other."""
    names = [c.split(" ")[0] for c in NODE.split(", ")] + ["lineage"]
    kinds = [pa.int64()] * 7 + [pa.string(), pa.list_(pa.binary())]
    members = (row for batch in batches for start in range(0, batch.num_rows, BURST)
               for row in batch.slice(start, BURST).to_pylist())
    nodes = []
    for _, group in groupby(members, lambda row: row["path"][row["heads"]]):
        nodes += sweep(list(group))
        if len(nodes) > 10_000:
            yield _rows(nodes, names, kinds)
            nodes = []
    yield _rows(nodes, names, kinds)


def prefix_trie(conversations: DataFrame, id_column: str = "conv_id", turns_column: str = "turns") -> DataFrame:
    """One row per node of the trie of ``conversations`` (an id and an array of role and text each).

    A node stands for a distinct sequence of first turns; the root, of depth 0, for none. Its
    members are the conversations that begin so. Returns ``conv_id`` (the smallest member),
    ``depth``, ``parent_conv_id`` (null for the root), ``n_convs`` (members), ``n_children``,
    ``n_leaves`` (childless nodes in its subtree, itself included), ``saved_tokens`` (code points
    that need no second look: the last text of each node of the subtree times its members but
    one) and ``ends_sha256`` (of the ascending ids, joined by commas, of the members that end here).

    A null or empty array is a conversation without turns, which ends at the root. A null role
    or text counts as empty. Rows without an id are left out; rows that repeat one count as
    members of their own. Without rows there is no node. Equal conversations are counted before
    anything else, so any number of copies weighs as much as one.
    """
    own = (conversations.where(F.col(id_column).isNotNull())
           .select(F.col(id_column).cast("long").alias("conv_id"), F.col(turns_column).alias("turns")))
    paths = stored(own.mapInArrow(_paths, "conv_id long, path array<binary>, chars array<long>")
                   .withColumn("end", F.coalesce(F.try_element_at("path", F.lit(-1)), F.lit(ROOT))), "trie-paths")
    pieces = (paths.groupBy("end", F.shiftright("conv_id", ID_BLOCK.bit_length() - 1).alias("block"))
              .agg(F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    ends = pieces.repartition("end").sortWithinPartitions("end", "block").mapInArrow(_hash_ends, "end binary, ends string")
    distinct = (paths.groupBy("end").agg(F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"),
                                         F.any_value("path").alias("path"), F.any_value("chars").alias("chars")))
    distinct = stored(distinct.join(ends, "end"), "trie-distinct")

    # heads: the root, and every run of first turns that more than BURST distinct conversations share
    runs = distinct.select("end", "n_convs", "conv_id", F.posexplode("path").alias("at", "name"))
    burst = (runs.groupBy("name").agg(F.count(F.lit(1)).alias("n"), F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id"),
                                      F.min("end").alias("end"), F.min("at").alias("at")).where(F.col("n") > BURST).drop("n"))
    burst = stored(burst.join(distinct.select("end", "path", "chars"), "end")
                   .select("name", (F.col("at") + 1).alias("depth"), "n_convs", "conv_id",
                           F.concat(F.array(F.lit(ROOT)), F.slice("path", F.lit(1), F.col("at") + 1)).alias("lineage"),
                           F.get("chars", F.col("at")).alias("chars")), "trie-heads")
    root = (distinct.agg(F.sum("n_convs").alias("n_convs"), F.min("conv_id").alias("conv_id")).where("n_convs > 0")
            .select(F.lit(ROOT).alias("name"), F.lit(0).alias("depth"), "n_convs", "conv_id",
                    F.array(F.lit(ROOT)).alias("lineage"), F.lit(0).cast("long").alias("chars")))
    heads = root.unionByName(burst)

    # every path lies in the container below its deepest head
    placed = (join_on_hot_key(runs.select("end", "name"), burst.select("name", "depth", F.col("conv_id").alias("head")), ["name"])
              .groupBy("end").agg(F.max("depth").alias("heads"), F.max_by("head", "depth").alias("head_conv_id")))
    first = distinct.agg(F.min("conv_id")).scalar()
    members = (distinct.join(placed, "end", "left").withColumn("heads", F.coalesce("heads", F.lit(0)))
               .withColumn("head_conv_id", F.coalesce("head_conv_id", first)).where(F.size("path") > F.col("heads")))
    nodes = stored(members.withColumn("container", F.get("path", F.col("heads"))).repartition("container")
                   .sortWithinPartitions("container", "path").drop("container", "end")
                   .mapInArrow(_sweep_shard, NODE + ", lineage array<binary>"), "trie-nodes")

    tops = nodes.where(F.col("lineage").isNotNull())
    parent = F.try_element_at("lineage", F.lit(-2))
    below = (tops.select(F.element_at("lineage", -1).alias("name"), F.lit(1).alias("child"))
             .union(burst.select(parent, F.lit(1))).groupBy("name").agg(F.sum("child").alias("n_children")))
    sums = (tops.select(F.explode("lineage").alias("name"), "n_leaves", "saved_tokens")
            .union(heads.select(F.explode("lineage"), F.lit(0), (F.col("n_convs") - 1) * F.col("chars")))
            .groupBy("name").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens")))
    named = heads.select(F.col("name").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    top = (heads.withColumn("parent", parent).join(named, "parent", "left").join(sums, "name").join(below, "name", "left")
           .join(distinct.select(F.col("end").alias("name"), "ends"), "name", "left")
           .select("conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs",
                   F.coalesce("n_children", F.lit(0)).alias("n_children"), F.greatest("n_leaves", F.lit(1)).alias("n_leaves"),
                   "saved_tokens", F.coalesce("ends", F.lit(NO_ENDS)).alias("ends_sha256")))
    return nodes.drop("lineage").unionByName(top)
