"""The prefix tree of conversations: which turns many of them have in common.

Sorted by their turns, conversations with a common beginning are neighbours, and
the number of turns that neighbours share (their LCP) gives the whole tree:
taking the neighbours in descending order of it, each union of two runs of
conversations makes a branching node. Every sorted partition yields such a
forest. Nodes that go on in the next partition are handed over contracted,
with sums for what hangs below them, and merged across the boundaries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfcast.operators.joins import broadcast_if_small
from shelfcast.session import materialize

PART_SEQUENCES = 50_000  # distinct conversations whose tree one task builds
TURN_BYTES = 24  # of a key: 16 identify role and text, 8 hold the text's length in bytes
NO_ENDS = hashlib.sha256(b"").hexdigest()

_SEQUENCE = "key binary, conv_id long, n_convs long, ends_sha256 string"
_SUMS = "conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_NODE = f"depth long, parent_conv_id long, {_SUMS}, node binary, parent binary, text_bytes long"


def gathered_turns(rows: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """``conv_id`` and ``turns``, an array of ``role`` and ``text``, from one row per turn.

    Ordered by ``turn``, null first, then role and text; a null role or text becomes empty.
    """
    turn = F.struct("turn", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text")])
    found = rows.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return found.withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))))


def _key(turns):
    """The turns as bytes of fixed width, so that a common beginning is one of the keys too."""

    def packed(turn):
        size = F.octet_length(turn["text"])
        whole = F.concat(F.octet_length(turn["role"]).cast("string"), F.lit(":"), turn["role"], turn["text"])
        return F.concat(F.md5(whole), F.lpad(F.hex(size), 16, "0"))

    return F.unhex(F.array_join(F.transform(F.coalesce(turns, F.array().cast("array<struct<role:string,text:string>>")), packed), ""))


def _fold_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of equal keys, with the digest of its ids; a run may go over many batches."""
    key, first, count, digest = None, 0, 0, hashlib.sha256()
    for batch in batches:
        done = []
        for new, conv_id in zip(batch.column("key").to_pylist(), batch.column("conv_id").to_pylist()):
            if new != key:
                if count:
                    done.append((key, first, count, digest.hexdigest()))
                key, first, count, digest = new, conv_id, 0, hashlib.sha256()
            digest.update(b",%d" % conv_id if count else b"%d" % conv_id)
            count += 1
        yield _batch(done, _SEQUENCE)
    if count:
        yield _batch([(key, first, count, digest.hexdigest())], _SEQUENCE)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    types = {"binary": pa.binary(), "long": pa.int64(), "string": pa.string()}
    names, kinds = zip(*(c.split() for c in schema.split(", ")))
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, types[k]) for c, k in zip(columns, kinds)], names=list(names))


def shared_turns(a: bytes | None, b: bytes | None) -> int:
    """Turns that two keys have in common at their beginning."""
    if a is None or b is None:
        return 0
    low, high = 0, min(len(a), len(b)) // TURN_BYTES
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * TURN_BYTES : middle * TURN_BYTES] == b[low * TURN_BYTES : middle * TURN_BYTES]:
            low = middle
        else:
            high = middle - 1
    return low


@dataclass(slots=True, eq=False)
class _Run:
    """A run of neighbours that share ``depth`` turns: a node at which the tree branches or a conversation ends."""

    depth: int
    left: int
    right: int
    above: _Run | None = None
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: str | None = None
    below: list[_Run] = field(default_factory=list)

    def add(self, conv_id: int | None, n_convs: int, n_children: int, n_leaves: int, saved: int) -> None:
        if conv_id is not None:
            self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n_convs += n_convs
        self.n_children += n_children
        self.n_leaves += n_leaves
        self.saved += saved


def branching_runs(sequences: list[_Run], shared: list[int]) -> _Run:
    """The root of the tree over sorted sequences; ``shared[i]`` turns are common to sequences ``i`` and ``i + 1``."""
    leader = list(range(len(sequences)))
    top = list(sequences)

    def find(i: int) -> int:
        while leader[i] != i:
            leader[i] = i = leader[leader[i]]
        return i

    def hang(child: _Run, depth: int) -> _Run:
        run = _Run(depth, child.left, child.right, below=[child])
        child.above = run
        return run

    for i in sorted(range(len(shared)), key=shared.__getitem__, reverse=True):
        a, b = find(i), find(i + 1)
        upper = top[a] if top[a].depth == shared[i] else hang(top[a], shared[i])
        top[b].above = upper
        upper.below.append(top[b])
        upper.right = top[b].right
        leader[b], top[a] = a, upper
    root = top[find(0)]
    return root if root.depth == 0 else hang(root, 0)


def _prefix_names(key: bytes, depth: int) -> list[bytes]:
    """A digest of each beginning of up to ``depth`` turns; that of none is empty."""
    names, digest = [b""], hashlib.md5()
    for at in range(0, depth * TURN_BYTES, TURN_BYTES):
        digest.update(key[at : at + TURN_BYTES])
        names.append(digest.copy().digest())
    return names


def tree_nodes(sequences: list[tuple], before: bytes | None, after: bytes | None) -> list[tuple]:
    """Nodes of one partition's sorted sequences; ``before`` and ``after`` are the keys next to them in other partitions.

    The root and all nodes shared with another partition are open: they have a
    name in ``node`` and hold only the sums of what ends or hangs below them here.
    A closed node under an open one names it in ``parent``, since the parent's
    smallest conversation may lie elsewhere.
    """
    keys = [row[0] for row in sequences]
    runs = []
    for i, (key, conv_id, n_convs, ends) in enumerate(sequences):
        runs.append(_Run(len(key) // TURN_BYTES, i, i, ends=ends))
        runs[-1].add(conv_id, n_convs, 0, 0, 0)
    ordered = [branching_runs(runs, [shared_turns(a, b) for a, b in zip(keys, keys[1:])])]
    for run in ordered:  # grows on the way, so that parents come before their children
        ordered.extend(run.below)
    left, right = _prefix_names(keys[0], shared_turns(before, keys[0])), _prefix_names(keys[-1], shared_turns(keys[-1], after))

    def open_name(run: _Run, depth: int) -> bytes | None:
        if run.left == 0 and depth < len(left):
            return left[depth]
        return right[depth] if run.right == len(keys) - 1 and depth < len(right) else None

    out = []
    for run in reversed(ordered):
        sums, ends = (run.conv_id, run.n_convs, run.n_children, run.n_leaves, run.saved), run.ends
        last = run.above.depth if run.above else -1
        for depth in range(run.depth, last, -1):
            size = int.from_bytes(keys[run.left][depth * TURN_BYTES - 8 : depth * TURN_BYTES], "big") if depth else 0
            holder = run if depth - 1 > last else run.above
            node, parent = open_name(run, depth), open_name(holder, depth - 1) if depth else None
            if node is None:
                conv_id, n_convs, n_children, n_leaves, saved = sums
                sums = (conv_id, n_convs, n_children, n_leaves or 1, saved + (n_convs - 1) * size)
                out.append((depth, holder if parent is None else None, *sums, ends, None, parent, size))
                sums = (conv_id, n_convs, 1, *sums[3:])
            else:
                out.append((depth, None, *sums, ends, node, parent, size))
                sums = (None, 0, 0, 0, 0)
            ends = None
        if run.above:
            run.above.add(*sums)
    return [(row[0], row[1] and row[1].conv_id, *row[2:]) for row in out]


def _merge_open(table: pa.Table) -> pa.Table:
    """Complete the open nodes, deepest first, from their own sums and those of the open nodes below them."""
    rows = sorted(table.to_pylist(), key=lambda r: -r["depth"])
    runs = {}
    for r in rows:
        runs[r["node"]] = _Run(r["depth"], 0, 0)
        runs[r["node"]].add(r["conv_id"], r["n_convs"], r["n_children"], r["n_leaves"], r["saved_tokens"])
    for r in rows:
        run = runs[r["node"]]
        run.n_leaves, run.saved = run.n_leaves or 1, run.saved + (run.n_convs - 1) * r["text_bytes"]
        if r["depth"]:
            runs[r["parent"]].add(run.conv_id, run.n_convs, 1, run.n_leaves, run.saved)
    return pa.Table.from_batches([_batch([
        (r["depth"], runs[r["parent"]].conv_id if r["depth"] else None, run.conv_id, run.n_convs, run.n_children, run.n_leaves, run.saved,
         r["ends_sha256"], r["node"], r["parent"], r["text_bytes"])
        for r in rows for run in [runs[r["node"]]]], _NODE)])


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning of conversations, given as ``conv_id`` and ``turns`` (see ``gathered_turns``).

    A node stands for the first ``depth`` turns, compared by role and text; the root
    has depth 0. ``conv_id`` is its smallest member, ``parent_conv_id`` that of the node
    one turn shorter (null for the root), ``n_convs`` the number of members,
    ``n_children`` that of nodes one turn longer, ``n_leaves`` that of childless nodes
    from it down. ``saved_tokens`` adds up, from it down, the bytes of each node's last
    text for every member but one: what storing the tree instead of the
    conversations saves. ``ends_sha256`` is the digest of the ids, ascending and joined by
    commas, of the conversations that end there.

    A conversation without turns (or null ones) ends at the root. A null role or text
    makes a turn null, which counts as an empty turn of its own. Rows without an id take
    no part, and an empty table has no nodes. The ids of equal conversations pass
    through one task, since a digest can't be shared out, but are never held there.
    """
    keyed = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), _key(F.col("turns")).alias("key"))
    distinct = materialize(
        keyed.repartition("key").sortWithinPartitions("key", "conv_id").select("key", "conv_id").mapInArrow(_fold_copies, _SEQUENCE), "conversations")
    parts = -(-distinct.count() // PART_SEQUENCES)
    out = "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    ordered = materialize(distinct.repartitionByRange(max(1, parts), "key").withColumn("part", F.spark_partition_id()), "sorted-conversations")
    by_part = Window.orderBy("part")  # a row for each part
    edges = ordered.groupBy("part").agg(F.min("key").alias("low"), F.max("key").alias("high")).select(
        "part", F.lag("high").over(by_part).alias("before"), F.lead("low").over(by_part).alias("after"))

    def grow(table: pa.Table, edge: pa.Table) -> pa.Table:
        table = table.sort_by("key").select([c.split()[0] for c in _SEQUENCE.split(", ")])
        rows = list(zip(*(c.to_pylist() for c in table.columns)))
        return pa.Table.from_batches([_batch(tree_nodes(rows, edge.column("before")[0].as_py(), edge.column("after")[0].as_py()), _NODE)])

    nodes = materialize(ordered.groupBy("part").cogroup(edges.groupBy("part")).applyInArrow(grow, _NODE), "conversation-forests")
    # Open nodes number at most the turns that neighbouring parts share: two runs of turns for each part.
    merged = nodes.where("node is not null").groupBy("node").agg(
        *[F.max(c).alias(c) for c in ("depth", "parent", "text_bytes", "ends_sha256")], F.min("conv_id").alias("conv_id"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    merged = materialize(merged.groupBy().applyInArrow(_merge_open, _NODE), "shared-nodes")
    parents = broadcast_if_small(merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("above")))
    closed = nodes.where("node is null")
    below = closed.where("parent is not null").drop("parent_conv_id").join(parents, "parent").withColumnRenamed("above", "parent_conv_id")
    every = [df.select(*out) for df in (merged, closed.where("parent is null"), below)]
    return every[0].union(every[1]).union(every[2]).fillna(NO_ENDS, "ends_sha256")
