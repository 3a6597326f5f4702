"""Near-duplicate vectors by an exact metric range join.

On the unit sphere a cosine bound is a distance bound r. Pivots part the vectors
into cells, each vector's home being the nearest pivot's cell. By the triangle
inequality, a vector within r of one whose home is cell c is at most 2r farther
from c's pivot than from its own, so copying vectors to just those cells lets
every cell be joined on its own without missing a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hazecast.llm.shared import components, stored


def _unit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Vectors as unit-length doubles in bytes; null where a vector can't be compared."""
    for batch in batches:
        out = []
        for vector in batch["vector"]:
            v = np.array([] if vector is None else vector, dtype="<f8")
            norm = np.linalg.norm(v)
            if not np.isfinite(norm) and np.isfinite(v).all():  # squares can overflow
                v = v / np.abs(v).max()
                norm = np.linalg.norm(v)
            out.append((v / norm).tobytes() if np.isfinite(norm) and norm > 0 else None)
        yield pd.DataFrame({"vec_id": batch["vec_id"], "label": batch["label"], "unit": out})


def _matrix(units: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(units), "<f8").reshape(len(units), -1)


def near_vectors(vectors: DataFrame, least: float = 0.93, cell_rows: int = 8192, block: int = 1500, most_pivots: int = 4096) -> DataFrame:
    """Links between ``vectors`` (vec_id, embedding, label) of equal label and a cosine of ``least`` or more.

    Returns one row per vector: vec_id, n_links (other vectors linked directly),
    component_id (the smallest vec_id that links reach, itself included) and kept
    (whether that is the vector itself). Vectors that are null, empty, zero or hold
    null or non-finite components, and those without a label, link with nothing;
    neither do vectors of different length. Equal vectors are compared once and
    counted as often as they occur. Rows without an id and other columns are
    ignored; no rows give no rows.

    There is a pivot for about every ``cell_rows`` different vectors, up to
    ``most_pivots``. A cell is joined in blocks of about ``block`` by ``block`` vectors.
    """
    chosen = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
        F.col("embedding").cast("array<double>").alias("vector"),
    )
    units = stored(chosen.where("vec_id IS NOT NULL").mapInPandas(_unit, "vec_id long, label string, unit binary"), "units")
    usable = units.where("unit IS NOT NULL AND label IS NOT NULL")
    classes = stored(
        usable.groupBy("label", "unit").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), "vector_classes"
    )
    wanted = min(most_pivots, classes.count() // cell_rows + 1)
    pivots = [np.frombuffer(r["unit"], "<f8") for r in classes.orderBy(F.xxhash64("first"), "first").limit(wanted).select("unit").collect()]
    reach = 2 * np.sqrt(2 - 2 * least) + 1e-9

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby(batch["unit"].str.len()):
                own = [p for p in pivots if p.nbytes == size] or [np.eye(1, size // 8)[0]]
                cosine = _matrix(rows["unit"]) @ np.stack(own).T
                distance = np.sqrt(np.maximum(2 - 2 * cosine, 0))
                home = distance.argmin(axis=1)
                row, cell = np.nonzero(distance <= distance.min(axis=1)[:, None] + reach)
                out = rows.iloc[row].assign(size=size, cell=cell, home=cell == home[row])
                yield out[["label", "size", "cell", "home", "first", "copies", "unit"]]

    schema = "label string, size int, cell int, home boolean, first long, copies long, unit binary"
    placed = stored(classes.mapInPandas(place, schema), "cells")
    cells = placed.groupBy("label", "size", "cell").agg(
        F.ceil(F.count_if("home") / block).cast("int").alias("homes"), F.ceil(F.count("*") / block).cast("int").alias("others")
    )
    cells = cells.where("homes > 0")
    dealt = placed.join(cells, ["label", "size", "cell"])
    draw = F.xxhash64("first")
    dealt = dealt.withColumn("x", F.pmod(draw, F.col("homes")).cast("int")).withColumn("y", F.pmod(draw, F.col("others")).cast("int"))
    as_home = F.transform(F.sequence(F.lit(0), F.col("others") - 1), lambda o: F.struct(F.col("x").alias("gx"), o.alias("gy")))
    as_other = F.transform(F.sequence(F.lit(0), F.col("homes") - 1), lambda h: F.struct(h.alias("gx"), F.col("y").alias("gy")))
    tasks = F.when(F.col("home"), F.array_union(as_home, as_other)).otherwise(as_other)
    dealt = dealt.select("label", "size", "cell", "home", "first", "copies", "unit", "x", "y", F.inline(tasks))

    def join(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("first", ignore_index=True)
        home = np.flatnonzero(group["home"] & (group["x"] == group["gx"]))
        other = np.flatnonzero(group["y"] == group["gy"])
        if not len(home) or not len(other):
            return pd.DataFrame({"a": [], "n_links": [], "b": []}, dtype="int64")
        unit, first, copies = _matrix(group["unit"]), group["first"].to_numpy(), group["copies"].to_numpy()
        near = (unit[home] @ unit[other].T >= least) & (home[:, None] != other[None, :])
        root, links = np.arange(len(group)), []
        for i, row in zip(home, near):
            for j in other[row & (root[other] != root[i])]:
                if root[i] != root[j]:
                    links.append((first[i], 0, first[j]))
                    root[root == root[j]] = root[i]
        counts = pd.DataFrame({"a": first[home], "n_links": near @ copies[other], "b": first[home]})
        return pd.concat([counts, pd.DataFrame(links, columns=["a", "n_links", "b"], dtype="int64")])

    found = dealt.groupBy("label", "size", "cell", "gx", "gy").applyInPandas(join, "a long, n_links long, b long")
    found = stored(found, "vector_links")
    joined = components(found.select("a", "b")).withColumnRenamed("node", "first")
    counted = found.groupBy(F.col("a").alias("first")).agg(F.sum("n_links").alias("others"))
    classes = classes.join(counted, "first", "left").join(joined, "first", "left").select(
        "label", "unit", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "first").alias("component_id"),
    )
    component = F.coalesce("component_id", "vec_id")
    return units.join(stored(classes, "vector_groups"), ["label", "unit"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )
