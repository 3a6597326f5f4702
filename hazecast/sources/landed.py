"""Reading landed tables with their declared schemas."""

from __future__ import annotations

import csv
import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hazecast import schemas
from hazecast.session import table_path


def read_landed(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The landed table ``name`` below ``root``, columns in declared order.

    Columns are matched by name, so files whose columns come in another order
    read correctly; a declared column missing from a file reads as null.
    """
    schema = schemas.LANDED[name]
    return spark.read.schema(schema).parquet(table_path(root, name)).select(*schema.fieldNames())


def read_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """A headered CSV file or folder; types from ``schema`` or inferred.

    With a schema, the header must name the declared columns (in any order is
    rejected rather than silently shifted, because Spark's CSV reader assigns by
    position).
    """
    reader = spark.read.option("header", True)
    if schema is None:
        return reader.option("inferSchema", True).csv(path)
    return reader.option("enforceSchema", False).schema(schema).csv(path)


def read_csv_folder(spark: SparkSession, folder: str, columns: list[str], glob: str = "*.csv") -> DataFrame:
    """All matching headered CSV files below a folder as one table of texts, matched by column name.

    Files are grouped by their header and each group is read in one scan, so the order of
    columns may differ between files. A column that a file lacks is null, and others are ignored. The
    file's path is added as source_file. Values are left as text, empty ones null.
    """
    found = spark.read.option("pathGlobFilter", glob).option("recursiveFileLookup", True)
    lines = found.text(folder).select(
        F.col("_metadata.file_path").alias("file"), "value", F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at")
    )
    heads = lines.where("block = 0 AND trim(value) != ''").groupBy("file").agg(F.min_by("value", "at").alias("header"))
    parts = []
    # One path per file reaches the driver, as in any listing of a folder.
    for header, files in heads.groupBy("header").agg(F.sort_array(F.collect_list("file"))).orderBy("header").collect():
        names = next(csv.reader([header.lstrip("\ufeff")]))
        schema = T.StructType([T.StructField(f"c{k}", T.StringType()) for k in range(len(names))])
        paths = [re.sub(r"([\[\]{}*?\\])", r"\\\1", unquote(file)) for file in files]
        rows = spark.read.option("header", True).schema(schema).csv(paths)
        places = {name.strip(): k for k, name in enumerate(names)}
        parts.append(rows.select(*[F.col(f"c{places[c]}").alias(c) for c in columns if c in places], F.col("_metadata.file_path").alias("source_file")))
    wanted = [F.col(c) for c in columns]
    empty = spark.createDataFrame([], T.StructType([T.StructField(c, T.StringType()) for c in [*columns, "source_file"]]))
    return union_chunks([empty, *parts]).select(*wanted, "source_file")


def write_csv(df: DataFrame, path: str) -> None:
    """Write a headered CSV folder, replacing what is there."""
    df.write.mode("overwrite").option("header", True).csv(path)


def union_chunks(frames: list[DataFrame]) -> DataFrame:
    """UNION ALL aligned by column name; columns absent from a frame become null."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out
