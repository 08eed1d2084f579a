"""Near-duplicate texts by SimHash fingerprints and BK-trees.

Fingerprints that differ in at most ``distance`` of 64 bits are linked. Cut
into ``distance + 2`` blocks of bits, two linked fingerprints agree on at
least two whole blocks; each pair of blocks therefore deals the distinct
fingerprints into shards that hold every link between them. A shard's
fingerprints form a BK-tree: children hang on an edge marked with their
Hamming distance to the parent, and a search follows only the edges within
the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.batches import text_slices, texts_of
from shelfcast.llm.components import connected_components
from shelfcast.session import materialize

SEED = 42
HASHED_BYTES = 1 << 20  # of text at a time; each shingle takes 64 counters while bits are added up


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``fingerprint``: each bit is set in over half of the text's shingle hashes.

    A-Z is lower-cased; a text of fewer words is one shingle, and one without
    words (or null) has fingerprint zero.
    """

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh64_intdigest
        for batch in text_slices(batches, text_col, HASHED_BYTES):
            hashes: list[int] = []
            counts = []
            for text in texts_of(batch, text_col):
                words = text.encode().lower().split()
                joined = b" ".join(words)
                ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
                begins = [0, *(ends + 1).tolist()]
                ends = ends[shingle - 1 :].tolist() or [len(joined)] * bool(words)
                hashes += [digest(joined[a:b], SEED) for a, b in zip(begins, ends)]
                counts.append(len(ends))
            found = np.zeros(len(counts), "<u8")
            n = np.array(counts)
            if hashes:
                bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                some = np.flatnonzero(n)
                totals = np.add.reduceat(bits, (np.cumsum(n) - n)[some], axis=0, dtype=np.int32)
                found[some] = np.packbits(2 * totals > n[some][:, None], axis=1, bitorder="little").reshape(-1).view("<u8")
            yield pa.RecordBatch.from_arrays([batch.column(id_col), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long").alias(id_col), text_col).mapInArrow(hashed, "doc_id long, fingerprint long")


def tree_links(values: np.ndarray, distance: int) -> np.ndarray:
    """For each fingerprint, the first one of its linked group, by a search of all in their own BK-tree.

    The tree is built on the way down: a node's other members fall to its
    children by their distance, and a search goes on with the children whose
    edge differs by at most ``distance`` from its own distance to the node.
    """
    group = np.arange(len(values))
    nodes = [(group, group)]
    while nodes:
        members, searching = nodes.pop()
        root, members = members[0], members[1:]
        away = np.bitwise_count(values[searching] ^ values[root]).astype(np.int64)
        near = np.unique(group[searching[away <= distance]])
        own = group[root]
        if len(near) and (len(near) > 1 or near[0] != own):
            near = np.append(near, own)
            group[np.isin(group, near)] = near.min()
        if not len(members):
            continue
        edges = np.bitwise_count(values[members] ^ values[root]).astype(np.int64)
        for edge in np.unique(edges).tolist():
            child = members[edges == edge]
            within = searching[np.abs(away - edge) <= distance]
            if len(within) > 1:  # one is the child's own
                nodes.append((child, within))
    return group


def _masks(distance: int) -> list[int]:
    edges = [64 * i // (distance + 2) for i in range(distance + 3)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])]
    return [a | b for a, b in combinations(blocks, 2)]


def near_duplicates(
    docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the smallest ``doc_id`` linked to it directly or through others.

    Equal fingerprints are one entry in the trees, so exact copies cost no
    more than one row. Shards give each member's link to the first of its
    group, never all pairs. A null ``doc_id`` is kept with its own fingerprint's
    component.
    """
    prints = materialize(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    distinct = materialize(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Batches arrive in shard order; a shard may go over the end of a batch."""
        rest: pa.Table | None = None

        def linked(table: pa.Table) -> pa.RecordBatch:
            shard, values, first = (table.column(c).to_numpy() for c in ("shard", "fingerprint", "first"))
            bits = table.column("bits").to_numpy()
            cuts = np.flatnonzero((np.diff(bits) != 0) | (np.diff(shard) != 0)) + 1
            begins, ends = np.append(0, cuts), np.append(cuts, len(bits))
            a, b = [], []
            for i in np.flatnonzero(ends - begins > 1).tolist():
                own = first[begins[i] : ends[i]]
                group = tree_links(values[begins[i] : ends[i]].view(np.uint64), distance)
                moved = np.flatnonzero(group != np.arange(len(group)))
                a.append(own[moved])
                b.append(own[group[moved]])
            none = np.zeros(0, np.int64)
            return pa.RecordBatch.from_arrays([pa.array(np.concatenate([none, *a])), pa.array(np.concatenate([none, *b]))], names=["a", "b"])

        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]) if rest is not None else table
            shard, bits = table.column("shard").to_numpy(), table.column("bits").to_numpy()
            open_ = np.flatnonzero((bits != bits[-1]) | (shard != shard[-1]))
            cut = int(open_[-1]) + 1 if len(open_) else 0
            rest = table.slice(cut).combine_chunks()
            if cut:
                yield linked(table.slice(0, cut))
        if rest is not None:
            yield linked(rest)

    signed = [m - (1 << 64) if m >> 63 else m for m in _masks(distance)]
    shards = F.explode(F.array(*[
        F.struct(F.lit(i).alias("shard"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(signed)]))
    dealt = distinct.where("first is not null").select("fingerprint", "first", shards.alias("s")).select("s.*", "fingerprint", "first")
    links = dealt.repartition("shard", "bits").sortWithinPartitions("shard", "bits", "first").mapInArrow(link, "a long, b long")
    groups = connected_components(links)
    classes = distinct.join(groups, distinct["first"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "first").alias("component_id"))
    return prints.join(classes, "fingerprint").select("doc_id", "fingerprint", "component_id")
