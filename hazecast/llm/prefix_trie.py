"""The trie of conversation prefixes: which conversations begin with the same turns.

A node stands for a sequence of turns that at least one conversation begins with, and
is known by a digest. A count-min sketch of all digests screens them first: an
estimate of one proves that no other conversation shares a prefix, nor any longer
one. These tails become nodes where they are, and only prefixes that may
be shared are shuffled and counted exactly. The sketch has a fixed largest size; if it
fills up, more prefixes are counted exactly and the result stays the same.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hazecast.llm.shared import looked_up, stored

_PREFIX = "conv_id long, depth int, node binary, n_chars long, last boolean"
_HASHES = 4
_BLOCK = 1 << 14
#: what the screening says of a prefix
_SHARED, _TOP, _TAIL = 0, 1, 2


def _prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row per prefix of each conversation, from turns sorted by conversation and order."""
    conv = running = held = None
    depth = 0
    for batch in batches:
        out = []
        for c, is_turn, role, text in batch.itertuples(index=False):
            if c != conv:
                if held:
                    out.append((*held, True))
                conv, depth, running = c, 0, hashlib.blake2b(digest_size=16)
                held = (c, 0, running.digest(), 0)
            if is_turn:
                out.append((*held, False))
                depth += 1
                for part in (role.encode(), text.encode()):
                    running.update(len(part).to_bytes(8, "little") + part)
                held = (c, depth, running.digest(), len(text))
        yield pd.DataFrame(out, columns=["conv_id", "depth", "node", "n_chars", "last"])
    if held:
        yield pd.DataFrame([(*held, True)], columns=["conv_id", "depth", "node", "n_chars", "last"])


def _places(nodes: pd.Series, cells: int) -> np.ndarray:
    """The sketch cells of each node, one column per hash."""
    a, b = np.frombuffer(b"".join(nodes), np.uint64).reshape(-1, 2).T
    width = np.uint64(cells // _HASHES)
    return np.column_stack([(a + np.uint64(k) * b) % width + np.uint64(k) * width for k in range(_HASHES)]).astype(np.int64)


def _sketcher(cells: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(cells, np.uint8)
        for batch in batches:
            place, n = np.unique(_places(batch["node"], cells), return_counts=True)
            counts[place] = np.minimum(counts[place] + n, 2)
        used = np.flatnonzero(counts.reshape(-1, _BLOCK).any(axis=1))
        for k in used:
            yield pd.DataFrame({"block": [k], "counts": [zlib.compress(counts[k * _BLOCK : (k + 1) * _BLOCK].tobytes(), 1)]})

    return sketch


def _summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Adds up sketch blocks as they arrive; counts above one aren't told apart."""
    total: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, packed in batch.itertuples(index=False):
            counts = np.frombuffer(zlib.decompress(packed), np.uint8)
            total[block] = np.minimum(total[block] + counts, 2) if block in total else counts
    for block, counts in total.items():
        yield pd.DataFrame({"block": [block], "counts": [zlib.compress(counts.tobytes(), 1)]})


def _screened(prefixes: DataFrame, most_cells: int) -> DataFrame:
    """``prefixes`` with ``part``: maybe shared, the top of an unshared tail, or below that."""
    rows = prefixes.count()
    cells = max(4 * _BLOCK, min(most_cells, 1 << (16 * rows).bit_length()))
    blocks = prefixes.select("node").mapInPandas(_sketcher(cells), "block int, counts binary")
    counts = np.zeros(cells, np.uint8)
    # At most one row for every block of the sketch, whose size is bounded by ``most_cells``.
    for block, packed in blocks.repartition("block").mapInPandas(_summed, "block int, counts binary").collect():
        counts[block * _BLOCK : (block + 1) * _BLOCK] = np.frombuffer(zlib.decompress(packed), np.uint8)
    sketch = prefixes.sparkSession.sparkContext.broadcast(counts)

    def screen(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            single = sketch.value[_places(batch["node"], cells)].min(axis=1) == 1
            conv = batch["conv_id"].to_numpy()
            start = np.append(True, conv[1:] != conv[:-1])
            seen = np.cumsum(single)
            seen = seen - (seen - single)[start][np.cumsum(start) - 1] > 0
            above = np.append(False, seen[:-1]) & ~start
            yield batch.assign(part=np.where(seen, np.where(above, _TAIL, _TOP), _SHARED))

    return prefixes.mapInPandas(screen, f"{_PREFIX}, part int")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, most_cells: int = 1 << 25) -> tuple[DataFrame, DataFrame]:
    """Nodes of the trie over ``turns`` (conv_id, turn, role, text), and where conversations end.

    Turns are ordered by turn (null first), then role and text; a null role or text is
    empty. ``conversations`` (conv_id) may name more conversations, which have no turns.
    Rows without a conv_id and other columns are ignored; no rows give no nodes.
    The first result has one row per node: node (digest), conv_id (its smallest member),
    depth, parent_conv_id (null for the root), n_convs, n_children, n_leaves (childless nodes in its
    subtree) and saved_tokens (characters that need no repeating if each node of the
    subtree is read once). The second has each conversation's conv_id and last node.
    Memory doesn't grow with a conversation's length or a node's members.
    """
    empty = F.lit("")
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.lit(True).alias("is_turn"), F.col("turn").cast("long").alias("turn"),
        F.coalesce(F.col("role").cast("string"), empty).alias("role"), F.coalesce("text", empty).alias("text"),
    )
    if conversations is not None:
        more = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        rows = rows.unionByName(more.select("conv_id", F.lit(False).alias("is_turn"), F.lit(None).cast("long").alias("turn"), empty.alias("role"), empty.alias("text")))
    order = ["conv_id", "is_turn", "turn", "role", "text"]
    rows = rows.where("conv_id IS NOT NULL").repartition("conv_id").sortWithinPartitions(*order).drop("turn")
    prefixes = stored(rows.mapInPandas(_prefixes, _PREFIX), "prefixes")
    marked = stored(_screened(prefixes, most_cells), "screened")

    shared = marked.where(F.col("part") == _SHARED)
    exact = shared.groupBy("node").agg(F.min("conv_id").alias("first"), F.count("*").alias("n"), F.count_if("last").alias("n_ends"))
    tops = marked.where(F.col("part") == _TOP).select(
        "*", F.col("conv_id").alias("first"), F.lit(1).cast("long").alias("n"), F.col("last").cast("long").alias("n_ends")
    )
    path = looked_up(shared, exact, ["node"]).unionByName(tops)
    # Each conversation adds to the nodes above it what the nodes that it is the smallest member of hold.
    up = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    below = up.rowsBetween(Window.unboundedPreceding, 0)
    own = F.col("first") == F.col("conv_id")
    leaf = own & ((F.col("part") == _TOP) | (F.col("last") & (F.col("n_ends") == F.col("n"))))
    path = path.select(
        "node", "conv_id", "depth", "part", "last", own.alias("own"), F.lead("first").over(up).alias("parent"),
        F.coalesce(F.lag(own).over(up), F.lit(False)).alias("child"),
        F.max(leaf).over(below).alias("leaf"), F.sum(F.when(own, (F.col("n") - 1) * F.col("n_chars")).otherwise(0)).over(below).alias("saved"),
    )
    nodes = path.where(F.col("part") == _SHARED).groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").cast("long").alias("depth"),
        F.max(F.when(F.col("own"), F.col("parent"))).alias("parent_conv_id"), F.count("*").alias("n_convs"),
        F.count_if("child").alias("n_children"), F.count_if("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens"),
    )
    alone = path.where(F.col("part") == _TOP).select("node", "conv_id", "depth", "parent", "last").unionByName(
        marked.where(F.col("part") == _TAIL).select("node", "conv_id", "depth", F.col("conv_id").alias("parent"), "last")
    )
    one = F.lit(1).cast("long")
    alone = alone.select(
        "node", "conv_id", F.col("depth").cast("long").alias("depth"), F.col("parent").alias("parent_conv_id"), one.alias("n_convs"),
        (~F.col("last")).cast("long").alias("n_children"), one.alias("n_leaves"), (one - 1).alias("saved_tokens"),
    )
    return nodes.unionByName(alone), prefixes.where("last").select("conv_id", "node")


def _listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's conversation ids, from rows sorted by node and id."""
    node = running = None
    for batch in batches:
        out = []
        keys, ids = batch["node"].to_numpy(), batch["conv_id"].astype(str).to_numpy()
        begin = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else []
        for low, high in zip(begin, [*begin[1:], len(keys)], strict=False):
            text = ",".join(ids[low:high]).encode()
            if keys[low] == node:
                running.update(b"," + text)
                continue
            if running:
                out.append((node, running.hexdigest()))
            node, running = keys[low], hashlib.sha256(text)
        yield pd.DataFrame(out, columns=["node", "ends_sha256"])
    if running:
        yield pd.DataFrame({"node": [node], "ends_sha256": [running.hexdigest()]})


def trie_digests(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of ``prefix_trie``, each with a digest of the conversations that end there.

    ``ends_sha256`` covers their decimal ids, ascending and joined by commas. A digest takes its
    input in order, so one task reads a node's ids, as a stream.
    """
    nodes, ends = prefix_trie(turns, conversations)
    ends = ends.repartition("node").sortWithinPartitions("node", "conv_id").select("node", "conv_id")
    listed = nodes.join(ends.mapInPandas(_listed, "node binary, ends_sha256 string"), "node", "left")
    return listed.drop("node").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)))
