"""Intermediate tables and connected components used by several operators of this package."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.session import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written below the shared checkpoint folder and read back.

    Later jobs read the files instead of repeating the work, and a lost executor
    costs only its unfinished tasks.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sampled(rows: DataFrame, key: str, most: int) -> DataFrame:
    """The ``rows`` of at most ``most`` values of ``key``, chosen by a hash.

    Only keys are sorted; the few chosen ones are sent to where the rows are.
    """
    chosen = rows.select(key).orderBy(F.xxhash64(key), key).limit(most).distinct()
    return rows.join(F.broadcast(chosen), key, "left_semi")


def with_labels(docs: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """Texts of ``docs`` (doc_id, text) with a ``label`` of 0 or 1, for a sample of at most ``most`` rows of ``labels``."""
    some = labels.where(F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias(label))
    some = some.orderBy(F.xxhash64("doc_id"), "doc_id", label).limit(most)
    joined = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id")
    return joined.repartition(docs.sparkSession.sparkContext.defaultParallelism)


def looked_up(rows: DataFrame, table: DataFrame, key: list[str], slots: int = 1024) -> DataFrame:
    """``rows`` joined to ``table``, which has one row for every ``key`` in them.

    Rows are dealt over ``slots`` by a hash. Each slot looks a key up once, so one that
    a large share of ``rows`` holds is joined in many small groups. ``rows`` is read twice.
    """
    dealt = rows.withColumn("_slot", F.pmod(F.xxhash64(*rows.columns), F.lit(slots)).cast("int"))
    found = dealt.select("_slot", *key).distinct().join(table, key)
    return dealt.join(found, ["_slot", *key]).drop("_slot")


def _fingerprint(edges: DataFrame) -> tuple:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003), F.sum(F.xxhash64("b", "a") % 999_983)).first()
    return tuple(row)


def components(edges: DataFrame) -> DataFrame:
    """Connected components of undirected ``edges`` (columns a, b: long).

    Returns (node, component): each node of an edge with the smallest node it
    reaches; nodes without edges to others are left out. The edge list is
    rewritten by alternating "large star" and "small star" steps until every
    node points at its component's smallest node. That takes a number of steps
    that grows with the logarithm of the size, each a grouped minimum and an
    equi-join, so a node with very many edges is pre-aggregated and its join
    partition can be split.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges = stored(edges, "components")
    before = _fingerprint(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy(F.col("a").alias("k")).agg(F.min("b").alias("m"))
        large = both.where("b > a").join(low, F.col("a") == F.col("k")).select(
            F.col("b").alias("a"), F.least("a", "m").alias("b")
        )
        large = large.distinct()
        low = large.groupBy(F.col("a").alias("k")).agg(F.min("b").alias("m"))
        joined = large.join(low, F.col("a") == F.col("k"))
        pairs = F.array(F.struct(F.col("a"), F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))
        edges = stored(joined.select(F.inline(pairs)).where("a != b").distinct(), "components")
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
