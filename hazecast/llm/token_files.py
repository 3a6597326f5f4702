"""Token-id files: blocks of documents, compressed by a grammar, that can be read at any place.

A file set is a Parquet folder of blocks. Each block holds the ids of consecutive
documents as a Re-Pair grammar: frequent pairs of neighbouring ids are replaced by
a new symbol, again and again, and the rules are stored with the length each
expands to. Adding up those lengths finds any position without decoding what
lies before it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hazecast.llm.bpe import encoder

_SLOT_BITS = 18
_SCHEMA = (
    "part int, block int, start long, n_tokens long, first_rule int, rules binary, lengths binary, symbols binary, "
    "width int, doc_ids array<long>, doc_tokens array<long>"
)


@dataclass
class Grammar:
    """A sequence of ids as symbols; symbol ``first_rule + i`` stands for the pair ``rules[i]``."""

    first_rule: int
    rules: np.ndarray
    #: ids that each rule expands to in the end
    lengths: np.ndarray
    symbols: np.ndarray

    @cached_property
    def _expansions(self) -> tuple[np.ndarray, np.ndarray]:
        """The ids that the rules expand to, one rule after another, and where each rule's begin."""
        whole: list[bytes] = []
        for pair in self.rules.tolist():
            whole.append(b"".join(whole[x - self.first_rule] if x >= self.first_rule else x.to_bytes(4, "little") for x in pair))
        return np.frombuffer(b"".join(whole), "<u4"), np.cumsum(self.lengths) - self.lengths

    def decode(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """The ids from ``start`` to ``stop``, expanding only the symbols that cover them."""
        size = np.ones(len(self.symbols), np.int64)
        rule = self.symbols >= self.first_rule
        size[rule] = self.lengths[self.symbols[rule] - self.first_rule]
        ends = np.cumsum(size)
        total = int(ends[-1]) if len(ends) else 0
        stop = total if stop is None else min(stop, total)
        if start >= stop:
            return np.zeros(0, np.uint32)
        low, high = np.searchsorted(ends, [start, stop - 1], "right")
        before = int(ends[low] - size[low])
        flat, first = self._expansions
        symbols, size = self.symbols[low : high + 1], size[low : high + 1]
        rule = symbols >= self.first_rule
        # Where each symbol's ids lie: rules in the table of expansions, plain ids behind it.
        source = np.arange(len(flat), len(flat) + len(symbols))
        source[rule] = first[symbols[rule] - self.first_rule]
        shift = np.repeat(source - (np.cumsum(size) - size), size)
        ids = np.concatenate([flat, symbols.astype(np.uint32)])[shift + np.arange(len(shift))]
        return ids[start - before : stop - before]


def _slot(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A table slot for each pair of neighbouring symbols; different pairs may share one."""
    mixed = left * np.uint32(0x9E3779B1) + right * np.uint32(0x85EBCA77)
    return (mixed >> np.uint32(32 - _SLOT_BITS)).astype(np.intp)


def compress(ids: np.ndarray, first_rule: int, per_round: int = 4096, at_least: int = 16) -> Grammar:
    """A Re-Pair grammar of ``ids``, all below ``first_rule``, in which no pair is left ``at_least`` times.

    Each round replaces up to ``per_round`` of the most frequent pairs. No id is the
    left of one and the right of another chosen pair, so only pairs of two equal ids can
    overlap; runs of those are replaced from left to right.
    """
    seq = ids.astype(np.uint32)
    rules: list[tuple[int, int]] = []
    lengths: list[int] = []
    every_slot = False
    while len(seq) > at_least:
        left, right = seq[:-1], seq[1:]
        slot = _slot(left, right)
        count = np.bincount(slot, minlength=1 << _SLOT_BITS)
        often = np.flatnonzero(count >= at_least)
        if not every_slot and len(often) > per_round:
            often = often[np.argpartition(-count[often], per_round)[:per_round]]
        else:
            every_slot = True
        wanted = np.zeros(1 << _SLOT_BITS, bool)
        wanted[often] = True
        where = np.flatnonzero(wanted[slot])
        key = left[where].astype(np.uint64) << np.uint64(32) | right[where]
        pairs, often = np.unique(key, return_counts=True)
        pairs, often = pairs[often >= at_least], often[often >= at_least]
        pairs = pairs[np.argsort(-often, kind="stable")[:per_round]]
        lefts: set[int] = set()
        rights: set[int] = set()
        chosen = []
        for pair in pairs.tolist():
            a, b = pair >> 32, pair & 0xFFFFFFFF
            if a not in rights and b not in lefts:
                lefts.add(a)
                rights.add(b)
                chosen.append((a, b))
        if not chosen:
            if every_slot:
                break
            # The fullest slots held only rare pairs that share them.
            every_slot = True
            continue
        every_slot = False
        new = np.array(chosen, np.uint32)
        # Of chosen pairs that share a slot one is replaced now, the others in a later round.
        rule_of = np.full(1 << _SLOT_BITS, -1, np.int32)
        rule_of[_slot(new[:, 0], new[:, 1])] = np.arange(len(new))
        used = np.unique(rule_of[rule_of >= 0])
        new = new[used]
        rule_of[_slot(new[:, 0], new[:, 1])] = np.arange(len(new))
        place = rule_of[slot[where]]
        hit = (place >= 0) & ((new[:, 0].astype(np.uint64) << np.uint64(32) | new[:, 1])[place] == key)
        at, place = where[hit], place[hit]
        # Neighbouring places can only belong to one run of equal ids: take every other one.
        index = np.arange(len(at))
        begins = np.maximum.accumulate(np.where(np.diff(at, prepend=-2) == 1, 0, index))
        first = (index - begins) % 2 == 0
        at, place = at[first], place[first]
        seq[at] = first_rule + len(rules) + place
        for a, b in new.tolist():
            rules.append((a, b))
            lengths.append(sum(lengths[x - first_rule] if x >= first_rule else 1 for x in (a, b)))
        keep = np.ones(len(seq), bool)
        keep[at + 1] = False
        seq = seq[keep]
    return Grammar(first_rule, np.array(rules, np.uint32).reshape(-1, 2), np.array(lengths, np.int64), seq)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, block: int = 1 << 19) -> None:
    """Write the token ids of ``docs`` (doc_id, text) to ``path`` in ascending doc_id order.

    ``tokenizer`` is a tokenizer definition (JSON). Each document ends with
    ``end_id``; a null or empty text is that id alone. Blocks close at ``block`` ids
    and hold whole documents. Rows without an id and other columns are
    ignored; no rows make an empty file set.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokens = encoder(shared.value)
        part, number, start = TaskContext.get().partitionId(), 0, 0
        end = np.array([end_id], "<u4").tobytes()
        doc_ids: list[int] = []
        held: list[bytes] = []
        size = 0

        def closed() -> pd.DataFrame:
            g = compress(np.frombuffer(b"".join(held), "<u4"), tokens.vocabulary)
            width = 2 if g.first_rule + len(g.rules) <= 1 << 16 else 4
            row = (
                part, number, start, size, g.first_rule, g.rules.astype("<u4").tobytes(), g.lengths.astype("<u4").tobytes(),
                g.symbols.astype(f"<u{width}").tobytes(), width, doc_ids, [len(x) // 4 for x in held],
            )
            return pd.DataFrame([row], columns=[c.split()[0] for c in _SCHEMA.split(", ")])

        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].tolist(), tokens.batches(batch["text"].tolist())):
                doc_ids.append(doc_id)
                held.append(ids + end)
                size += len(held[-1]) // 4
                if size >= block:
                    yield closed()
                    number, start, size, doc_ids, held = number + 1, start + size, 0, [], []
        if held:
            yield closed()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id IS NOT NULL")
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(blocks, _SCHEMA).write.parquet(path)


def _grammar(row) -> Grammar:
    lengths = np.frombuffer(row.lengths, "<u4").astype(np.int64)
    return Grammar(row.first_rule, np.frombuffer(row.rules, "<u4").reshape(-1, 2), lengths, np.frombuffer(row.symbols, f"<u{row.width}"))


def read_tokens(spark: SparkSession, path: str, with_ids: bool = True, only: list[int] | None = None) -> DataFrame:
    """The documents of a token file set: doc_id, start (ids before it), n_tokens, ids_crc32 and, if wanted, ids.

    With ``only``, a short list of doc_ids, no more than the ids of those documents are decoded.
    ids_crc32 is the checksum of the ids as little-endian unsigned 32-bit integers.
    """
    blocks = spark.read.schema(_SCHEMA).parquet(path)
    order = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(order), F.lit(0)).alias("before"))
    # One row for each task that wrote, so the table stays small at any input size.
    placed = blocks.join(F.broadcast(parts), "part")
    if only is not None:
        placed = placed.where(F.arrays_overlap("doc_ids", F.lit(only).cast("array<long>")))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                grammar, doc_ids = _grammar(row), np.asarray(row.doc_ids)
                size = np.asarray(row.doc_tokens, np.int64)
                stop = np.cumsum(size)
                if only is None:
                    ids = grammar.decode().astype("<u4")
                    texts = [ids[a:b] for a, b in zip(stop - size, stop)]
                else:
                    asked = np.isin(doc_ids, only)
                    doc_ids, size, stop = doc_ids[asked], size[asked], stop[asked]
                    texts = [grammar.decode(a, b).astype("<u4") for a, b in zip(stop - size, stop)]
                out = {"doc_id": doc_ids, "start": row.before + row.start + stop - size, "n_tokens": size}
                out["ids_crc32"] = [zlib.crc32(t.tobytes()) for t in texts]
                if with_ids:
                    out["ids"] = [t.astype(np.int64) for t in texts]
                yield pd.DataFrame(out)

    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids
    return placed.mapInPandas(documents, schema)
