"""How conversations share their beginnings: a tree of their common first turns, with subtree totals."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from foilwatch.llm.common import checkpointed, starts

#: Turns are numbered and hashed within stretches of so many turn numbers.
STRETCH = 1024
#: What subtrees are summed over.
TOTALS = ["n_leaves", "saved_tokens"]


def conversation_prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation and each number of its first turns, from none to all of them.

    Returns (conv_id, depth, node, parent, size, is_end): `node` names the sequence of (role, text) of the
    first `depth` turns, `parent` that of one turn less, `size` is the UTF-8 length of the last text.
    A name is a pair of 64-bit sums (exclusive or) over hashes of the turns and their places, so only
    fixed-size rows travel, and stretches of a very long conversation are summed apart.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    hashed = turns.where("conv_id is not null").select(
        "conv_id",
        F.col("turn").cast("long").alias("turn"),
        F.xxhash64(role, F.lit(0), text).alias("first"),
        F.xxhash64(text, F.lit(1), role).alias("second"),
        F.octet_length(text).cast("long").alias("size"),
    )
    stretched = hashed.withColumn("stretch", F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-(2**62))))
    in_order = Window.partitionBy("conv_id", "stretch").orderBy(F.col("turn").asc_nulls_first(), "first", "second")
    placed = checkpointed(stretched.withColumn("place", F.row_number().over(in_order).cast("long")))

    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    lengths = placed.groupBy("conv_id", "stretch").agg(F.count("*").alias("length"), F.max("stretch").alias("last_stretch"))
    offsets = lengths.select(
        F.col("conv_id").alias("_conv"),
        F.col("last_stretch").alias("_stretch"),
        F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("_before"),
        F.sum("length").over(Window.partitionBy("conv_id")).alias("_turns"),
    )
    same_stretch = (F.col("conv_id") == F.col("_conv")) & (F.col("stretch") == F.col("_stretch"))
    salted = (
        placed.join(offsets, same_stretch)
        .withColumn("depth", F.col("place") + F.col("_before"))
        .withColumn("a", F.xxhash64("first", "depth"))
        .withColumn("b", F.xxhash64("depth", "second"))
    )
    whole = salted.groupBy("conv_id", "stretch").agg(
        F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.max("stretch").alias("last_stretch")
    )
    carried = whole.select(
        F.col("conv_id").alias("_conv2"),
        F.col("last_stretch").alias("_stretch2"),
        F.coalesce(F.bit_xor("a").over(earlier), F.lit(0)).alias("_a"),
        F.coalesce(F.bit_xor("b").over(earlier), F.lit(0)).alias("_b"),
    )
    upto = Window.partitionBy("conv_id", "stretch").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    a = F.bit_xor("a").over(upto).bitwiseXOR(F.col("_a"))
    b = F.bit_xor("b").over(upto).bitwiseXOR(F.col("_b"))
    prefixes = (
        salted.join(carried, (F.col("conv_id") == F.col("_conv2")) & (F.col("stretch") == F.col("_stretch2")))
        .withColumn("to_a", a)
        .withColumn("to_b", b)
        .select(
            "conv_id",
            "depth",
            _name(F.col("to_a"), F.col("to_b")).alias("node"),
            _name(F.col("to_a").bitwiseXOR(F.col("a")), F.col("to_b").bitwiseXOR(F.col("b"))).alias("parent"),
            "size",
            (F.col("depth") == F.col("_turns")).alias("is_end"),
        )
    )
    known = hashed.select("conv_id").distinct().withColumn("has_turns", F.lit(True))
    if conversations is not None:
        listed = conversations.where("conv_id is not null").select("conv_id", F.lit(False).alias("has_turns"))
        known = known.unionByName(listed).groupBy("conv_id").agg(F.max("has_turns").alias("has_turns"))
    zero = F.lit(0).cast("long")
    roots = known.select(
        "conv_id",
        zero.alias("depth"),
        _name(zero, zero).alias("node"),
        F.lit(None).cast("struct<a:bigint,b:bigint>").alias("parent"),
        zero.alias("size"),
        (~F.col("has_turns")).alias("is_end"),
    )
    return prefixes.unionByName(roots)


def _name(a: Column, b: Column) -> Column:
    return F.struct(a.alias("a"), b.alias("b"))


def subtree_totals(tree: DataFrame, totals: list[str]) -> DataFrame:
    """(node, *totals) of a forest (node, parent, depth, *totals): each node's values summed over it and
    all nodes below it. A root's parent is null.

    The tree is contracted in rounds. A round rakes the leaves, whose sums are complete, into their
    parents. It then compresses chains of nodes with a single child: of each two neighbours in a
    chain at most one leaves, hands its sum so far to its parent and its child to that parent too. So
    chains halve, and the rounds grow with the logarithm of the tree's size, not with its depth.
    Then the compressed nodes come back, the last ones first: each adds its child's total to the sum
    that it left with. Every join is on single nodes, so a parent of very many children costs no
    more than another.
    """
    sums = [F.sum(c).alias(f"_{c}") for c in totals]

    def plus(column: str) -> Column:
        return (F.col(column) + F.coalesce(F.col(f"_{column}"), F.lit(0))).alias(column)

    kids = tree.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("kids"))
    alive = checkpointed(tree.select("node", "parent", "depth", *totals).join(kids, "node", "left").fillna(0, ["kids"]))
    raked, compressed = [], []
    while not alive.isEmpty():
        leaves = alive.where("kids = 0")
        raked.append(leaves.select("node", *totals))
        given = leaves.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(*sums, F.count("*").alias("_kids"))
        rest = checkpointed(
            alive.where("kids > 0")
            .join(given, "node", "left")
            .select("node", "parent", "depth", *map(plus, totals), (F.col("kids") - F.coalesce("_kids", F.lit(0))).alias("kids"))
        )
        only = rest.groupBy(F.col("parent").alias("node")).agg(F.min("node").alias("kid"), F.count("*").alias("_n")).where("_n = 1")
        chain = checkpointed(
            rest.where("kids = 1 and parent is not null")
            .join(only.drop("_n"), "node")
            # Of consecutive depths every other one is odd, of the rest every other one is no multiple of 4 ...
            .withColumn("rank", F.struct(F.expr("depth & -depth").alias("bit"), "node"))
        )
        if chain.isEmpty():
            alive = rest
            continue
        below = chain.select(F.col("node").alias("kid"), F.col("rank").alias("kid_rank"))
        stay = chain.join(below, "kid").select(
            F.when(F.col("rank") < F.col("kid_rank"), F.col("kid")).otherwise(F.col("node")).alias("node")
        )
        gone = checkpointed(chain.join(stay, "node", "left_anti"))
        compressed.append(gone.select("node", "kid", *totals))
        to_parent = gone.select(F.col("parent").alias("node"), F.lit(None).cast(gone.schema["parent"].dataType).alias("_up"), *totals)
        to_kid = gone.select(F.col("kid").alias("node"), F.col("parent").alias("_up"), *[F.lit(0).cast("long").alias(c) for c in totals])
        changes = to_parent.unionByName(to_kid).groupBy("node").agg(F.max("_up").alias("_up"), *sums)
        alive = checkpointed(
            rest.join(gone, "node", "left_anti")
            .join(changes, "node", "left")
            .select("node", F.coalesce("_up", "parent").alias("parent"), "depth", *map(plus, totals), "kids")
        )
    found = raked.pop() if raked else tree.select("node", *totals)
    for more in raked:
        found = found.unionByName(more)
    for gone in reversed(compressed):
        below = found.select(F.col("node").alias("kid"), *[F.col(c).alias(f"_{c}") for c in totals])
        found = found.unionByName(checkpointed(gone.join(below, "kid").select("node", *map(plus, totals))))
    return found


def list_digests(members: DataFrame, key: str = "node", member: str = "conv_id") -> DataFrame:
    """(key, digest): SHA-256 in hex of each key's members in ascending order, as decimals joined by
    commas. The members of a key are hashed one batch after another, so a long list needs no memory."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, state = ["a", "b"], None
        names = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("digest", pa.string())])
        for batch in batches:
            rows = pa.Table.from_batches([batch])
            edges, done = [*starts(rows, keys), rows.num_rows], []
            for begin, end in zip(edges, edges[1:], strict=False):
                name = (rows["a"][begin].as_py(), rows["b"][begin].as_py())
                ids = ",".join(map(str, rows["member"].slice(begin, end - begin).to_pylist())).encode()
                if state and state[0] == name:
                    state[1].update(b"," + ids)
                    continue
                if state:
                    done.append((*state[0], state[1].hexdigest()))
                state = (name, hashlib.sha256(ids))
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done, strict=True)], schema=names)
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*state[0], state[1].hexdigest())], schema=names)

    return (
        members.select(f"{key}.a", f"{key}.b", F.col(member).cast("long").alias("member"))
        .repartition("a", "b")
        .sortWithinPartitions("a", "b", "member")
        .mapInArrow(digest, "a long, b long, digest string")
        .select(_name(F.col("a"), F.col("b")).alias(key), "digest")
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The tree of common beginnings of conversations (conv_id, turn, role, text), a row for each node.

    A node stands for a distinct sequence of first turns; the root, of no turns, is above all. Returns
    conv_id (the smallest conversation that begins so), depth, parent_conv_id, n_convs (conversations
    that begin so), n_children, n_leaves (ends of branches below or at the node), saved_tokens (bytes
    of text that its subtree need not read again when each common beginning is read once) and
    ends_sha256, which names the conversations that end at the node (see `list_digests`).

    Turns are ordered by number, those without one first, then by content. A null role or text counts
    as empty, turns without conv_id are left out, and repeated turns count each time. `conversations`
    (conv_id) may name further ones that have no turns. Without any conversation the result is empty.
    """
    prefixes = checkpointed(conversation_prefixes(turns, conversations))
    nodes = checkpointed(
        prefixes.groupBy("node").agg(
            F.min("conv_id").alias("conv_id"),
            F.first("depth").alias("depth"),
            F.first("parent").alias("parent"),
            F.count("*").alias("n_convs"),
            F.first("size").alias("size"),
        )
    )
    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = checkpointed(nodes.join(children, "node", "left").fillna(0, ["n_children"]))
    weighed = nodes.select(
        "node",
        "parent",
        "depth",
        (F.col("n_children") == 0).cast("long").alias("n_leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved_tokens"),
    )
    above = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    ends = list_digests(prefixes.where("is_end").select("node", "conv_id"))
    return (
        nodes.join(above, "parent", "left")
        .join(subtree_totals(weighed, TOTALS), "node")
        .join(ends, "node", "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            "n_leaves",
            "saved_tokens",
            F.coalesce("digest", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
