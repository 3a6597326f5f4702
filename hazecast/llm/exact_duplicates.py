"""Exact duplicates by merging sorted runs of text digests along a tree.

Every partition of the documents gives a sorted run with one entry per distinct
text: its digest, the identifier that stays and the number of copies. In each round
partitions exchange parts of their runs, and a task merges those that it gets into
one longer run over a narrower range of digests. After the last round each range
lies in one run. A text with very many copies is one entry of each run, so it
never fills a task.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hazecast.llm.shared import looked_up, stored

_KEY = ["digest", "check"]
_RUN = "digest binary, check long, keep_id long, group_size long"


def _merger(largest: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Joins neighbouring entries of equal texts in a stream sorted by digest."""
    better = np.maximum if largest else np.minimum
    none = np.iinfo(np.int64).min if largest else np.iinfo(np.int64).max

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.table(batch.columns, batch.schema.names)  # all columns nullable, like those held
            if held is not None:
                table = pa.concat_tables([held, table])
            digest = table["digest"].combine_chunks().cast(pa.binary(32))
            words = np.frombuffer(digest.buffers()[1], np.int64, 4 * len(digest), 32 * digest.offset).reshape(-1, 4)
            words = np.column_stack([words, table["check"].to_numpy()])
            first = np.flatnonzero(np.append(True, (words[1:] != words[:-1]).any(axis=1)))
            kept = better.reduceat(table["keep_id"].fill_null(none).to_numpy(), first)
            heads = table.take(pa.array(first)).select(_KEY)
            heads = heads.append_column("keep_id", pa.array(kept, mask=kept == none))
            heads = heads.append_column("group_size", pa.array(np.add.reduceat(table["group_size"].to_numpy(), first)))
            held = heads.slice(len(first) - 1)
            yield from heads.slice(0, len(first) - 1).combine_chunks().to_batches()
        if held is not None:
            yield from held.combine_chunks().to_batches()

    return merge


def _digit(number: Column, base: int, k: int) -> Column:
    """What the k-th digit to ``base`` adds to ``number``."""
    return F.pmod(F.floor(number / base**k), F.lit(base)) * base**k


def exact_duplicates(
    docs: DataFrame, normalised: Callable[[Column], Column] = lambda text: text, largest: bool = False, fan_in: int = 32
) -> DataFrame:
    """Groups of documents in ``docs`` (doc_id, text) with equal texts, one row per document.

    Texts are compared after ``normalised``; null counts as empty. Of equal texts the
    row with the smallest doc_id stays, or the ``largest``. Returns doc_id, keep_id (the
    doc_id that stays), group_size, kept and digest (SHA-256 of the text in UTF-8).
    Texts are equal if their digests, their lengths and a second hash agree; this is
    verified at every merge. Rows that repeat an id and text share one verdict. A row
    without an id counts in its group, and stays only if no copy has an id. Other
    columns are ignored; no rows give no rows. A task merges up to ``fan_in`` runs a round.
    """
    text = F.coalesce(normalised(F.col("text")), F.lit(""))
    rows = stored(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
            F.xxhash64(text, F.octet_length(text)).alias("check"),
            F.spark_partition_id().alias("run"),
        ),
        "digests",
    )
    best = F.max("doc_id") if largest else F.min("doc_id")
    runs = rows.groupBy("run", *_KEY).agg(best.alias("keep_id"), F.count("*").alias("group_size"))

    count = (rows.agg(F.max("run")).first()[0] or 0) + 1
    rounds = max(1, math.ceil(math.log(count, fan_in)))
    fan = max(2, math.ceil(count ** (1 / rounds) - 1e-9))
    ranges = fan**rounds
    # A run's number is written with one digit a round. Each round replaces one by that of the digest's range.
    head = F.conv(F.hex(F.substring("digest", 1, 4)), 16, 10).cast("long")
    goal = F.shiftright(head * ranges, 32).cast("int")
    for k in range(rounds):
        run = F.col("run") + _digit(goal, fan, k) - _digit(F.col("run"), fan, k)
        runs = runs.select(run.cast("int").alias("run"), *_KEY, "keep_id", "group_size")
        merged = runs.repartitionById(ranges, "run").sortWithinPartitions(*_KEY).drop("run").mapInArrow(_merger(largest), _RUN)
        runs = merged.withColumn("run", F.spark_partition_id())
    found = looked_up(rows.drop("run"), runs.drop("run"), _KEY)
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")
