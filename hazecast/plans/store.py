"""Versioned offline feature tables and feature views on plain Parquet.

A feature table lives in ``<root>/<name>/v<version>/``. Its rows are spread
over a fixed number of buckets by a hash of the first key column, and a
snapshot is the list of one folder per bucket. An insert rewrites only the
buckets its rows fall in (in one job, into new folders) and then commits a new
manifest entry that points those buckets at the new folders and keeps the
others, so a reader always sees the last fully written snapshot, a stop in the
middle of an insert leaves the previous one current, and the cost of an insert
grows with the buckets it touches, not with the table. Manifest entries are
one-row JSON tables in numbered folders; the highest committed number is
current. Tables that each run replaces as a whole use the same manifest, with
one folder per snapshot. Earlier snapshots stay on disk until someone removes them. Inserts replace stored rows of the same primary key and add the
others; a batch that repeats a key is rejected. A single writer per table is
assumed.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MANIFEST = "_manifest"
BUCKET = "bucket"
DEFAULT_BUCKETS = 32


class DuplicateKeyError(ValueError):
    """An insert batch holds two rows with the same primary key."""


def _entries(spark: SparkSession, folder: str) -> DataFrame | None:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(f"{folder}/{MANIFEST}")
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    committed = [
        s.getPath().toString()
        for s in fs.listStatus(path)
        if s.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(s.getPath(), "_SUCCESS"))
    ]
    if not committed:
        return None
    return spark.read.json(committed)


def latest_entry(spark: SparkSession, folder: str) -> dict | None:
    """The manifest entry committed last below ``folder``, if any."""
    entries = _entries(spark, folder)
    if entries is None:
        return None
    row = entries.orderBy(F.desc("sequence"), F.desc("_metadata.file_path")).limit(1).collect()
    return row[0].asDict(recursive=True) if row else None


def commit_entry(spark: SparkSession, folder: str, entry: dict) -> None:
    """Add a manifest entry under its ``sequence`` number; of two equal numbers one is current for all readers."""
    name = f"{entry['sequence']:010d}-{uuid.uuid4().hex}"
    spark.createDataFrame([entry]).coalesce(1).write.json(f"{folder}/{MANIFEST}/{name}")


def _next_data(spark: SparkSession, folder: str) -> tuple[dict, int, str]:
    """The current manifest entry, the next sequence number and a new folder for its files."""
    current = latest_entry(spark, folder) or {"sequence": 0}
    sequence = current["sequence"] + 1
    return current, sequence, f"{folder}/data/{sequence:010d}-{uuid.uuid4().hex}"


def _read(spark: SparkSession, entry: dict, *paths: str) -> DataFrame:
    schema = T.StructType.fromJson(json.loads(entry["schema"]))
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("header", True).format(entry["format"]).load(list(paths))


def replace_table(df: DataFrame, folder: str, order: list[str], fmt: str = "parquet") -> DataFrame:
    """Make ``df``, sorted by ``order``, the current contents of the table at ``folder``; return the stored rows.

    Readers see the former contents until all files are written, also after a stop on the
    way. CSV files (``fmt``) get a header each.
    """
    spark = df.sparkSession
    _, sequence, target = _next_data(spark, folder)
    df.orderBy(*order).write.option("header", True).format(fmt).save(target)
    entry = {"sequence": sequence, "path": target, "format": fmt, "schema": df.schema.json()}
    commit_entry(spark, folder, entry)
    return _read(spark, entry, target)


def current_table(spark: SparkSession, folder: str) -> DataFrame | None:
    """The current contents of the table at ``folder``, if it was ever written."""
    current = latest_entry(spark, folder)
    return current and _read(spark, current, current["path"])


def replace_chunks(rows: DataFrame, folder: str, column: str, emptied: list | None = None) -> DataFrame:
    """Replace those chunks of the table at ``folder`` that ``rows`` holds, and return the table.

    A chunk is all rows with one value of ``column``; those listed in ``emptied`` lose their rows if
    ``rows`` has none for them. Other chunks stay as they are. All changes become visible together when
    the last file is written, and a stop before that leaves the table as it was.
    """
    spark = rows.sparkSession
    current, sequence, target = _next_data(spark, folder)
    parted = rows.withColumn(BUCKET, F.col(column).cast("string"))
    parted.write.partitionBy(BUCKET).parquet(target)
    # One path per chunk reaches the driver.
    written = spark.read.schema(parted.schema).parquet(target).select(BUCKET, F.regexp_extract("_metadata.file_path", "^(.*)/[^/]*$", 1)).distinct()
    chunks = json.loads(current.get("chunks", "{}"))
    for chunk in emptied or []:
        chunks.pop(str(chunk), None)
    chunks |= dict(map(tuple, written.collect()))
    entry = {"sequence": sequence, "chunks": json.dumps(chunks), "format": "parquet", "schema": rows.schema.json()}
    commit_entry(spark, folder, entry)
    return _read(spark, entry, *chunks.values())


def read_chunks(spark: SparkSession, folder: str, only: list | None = None) -> DataFrame | None:
    """The chunks of the table at ``folder``, or ``only`` the listed ones; None if it was never written."""
    current = latest_entry(spark, folder)
    if current is None:
        return None
    wanted = None if only is None else {str(chunk) for chunk in only}
    return _read(spark, current, *[path for chunk, path in json.loads(current["chunks"]).items() if wanted is None or chunk in wanted])


@dataclass
class FeatureTable:
    spark: SparkSession
    folder: str
    name: str
    version: int
    primary_key: list[str]
    event_time: str
    buckets: int = DEFAULT_BUCKETS

    def manifest(self) -> dict | None:
        return latest_entry(self.spark, self.folder)

    def has_rows(self) -> bool:
        """Whether anything was ever inserted."""
        current = self.manifest()
        return bool(current and current.get("schema"))

    def _bucket_of(self) -> F.Column:
        return F.pmod(F.xxhash64(F.col(self.primary_key[0])), F.lit(self.buckets)).cast("int")

    def read(self) -> DataFrame:
        """The current snapshot."""
        m = self.manifest()
        if m is None or not m.get("schema"):
            raise FileNotFoundError(f"feature table {self.name} v{self.version} has no snapshot yet")
        paths = [p for p in json.loads(m["paths"]) if p]
        schema = T.StructType.fromJson(json.loads(m["schema"]))
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def _staged(self, batch: DataFrame) -> DataFrame:
        """Write the batch once by bucket, reject repeated keys, and return the written copy."""
        staging = f"{self.folder}/staging/{uuid.uuid4().hex}"
        bucketed = batch.withColumn(BUCKET, self._bucket_of())
        bucketed.write.partitionBy(BUCKET).parquet(staging)
        staged = self.spark.read.schema(bucketed.schema).parquet(staging)
        dup = staged.groupBy(*self.primary_key).count().where(F.col("count") > 1).limit(1).count()
        if dup:
            raise DuplicateKeyError(f"batch repeats a key of {self.primary_key}")
        return staged

    def _rewrite(self, staged: DataFrame, remove: DataFrame, remove_on: list[str], touched_from: DataFrame) -> DataFrame:
        """Rewrite the touched buckets: stored rows minus ``remove``, plus the staged batch."""
        current = self.manifest()
        columns = [c for c in staged.columns if c != BUCKET]
        paths = json.loads(current["paths"]) if current and current.get("schema") else [""] * self.buckets
        # At most one entry per bucket reaches the driver.
        touched = sorted(r[0] for r in touched_from.select(BUCKET).distinct().collect())
        old_paths = [paths[b] for b in touched if paths[b]]
        merged = staged.select(*columns, BUCKET)
        if old_paths:
            old = self.spark.read.parquet(*old_paths).select(*columns).withColumn(BUCKET, self._bucket_of())
            merged = old.join(remove, remove_on, "left_anti").unionByName(merged)
        seq = (current["sequence"] if current else 0) + 1
        target = f"{self.folder}/data/{seq:010d}-{uuid.uuid4().hex}"
        merged.hint("rebalance", BUCKET).sortWithinPartitions(*self.primary_key).write.partitionBy(BUCKET).parquet(target)
        stored = self.spark.read.schema(merged.schema).parquet(target)
        written = {r[0] for r in stored.select(BUCKET).distinct().collect()} if touched else set()
        for b in touched:
            paths[b] = f"{target}/{BUCKET}={b}" if b in written else ""
        commit_entry(self.spark, self.folder, self._entry(seq, paths, staged.select(*columns).schema))
        return self.read()

    def insert(self, batch: DataFrame) -> DataFrame:
        """Upsert ``batch`` by primary key into a new snapshot; return the stored table."""
        staged = self._staged(batch)
        return self._rewrite(staged, staged.select(*self.primary_key), self.primary_key, staged)

    def replace_groups(self, groups: DataFrame, rows: DataFrame) -> DataFrame:
        """Replace every stored row of the given groups (e.g. sensors) with ``rows``.

        Rows of those groups missing from ``rows`` are deleted (a group left
        without rows empties its old rows too); other groups are untouched.
        ``groups`` holds the group columns, a prefix of the key starting with
        the bucketing column.
        """
        staged = self._staged(rows)
        marks = groups.withColumn(BUCKET, self._bucket_of()).select(BUCKET).unionByName(staged.select(BUCKET))
        return self._rewrite(staged, groups, groups.columns, marks)

    def _entry(self, seq: int, paths: list[str] | None, schema: T.StructType | None) -> dict:
        return {
            "name": self.name,
            "version": self.version,
            "primary_key": ",".join(self.primary_key),
            "event_time": self.event_time,
            "buckets": self.buckets,
            "sequence": seq,
            "paths": json.dumps(paths or []),
            "schema": schema.json() if schema is not None else "",
        }


def feature_table(
    spark: SparkSession, root: str, name: str, version: int, primary_key: list[str], event_time: str
) -> FeatureTable:
    """Get the named, versioned feature table, creating its manifest if absent."""
    folder = f"{root.rstrip('/')}/{name}/v{version}"
    table = FeatureTable(spark, folder, name, version, list(primary_key), event_time)
    current = table.manifest()
    if current is None:
        commit_entry(spark, folder, table._entry(0, None, None))
    else:
        stored_key = current["primary_key"].split(",")
        if stored_key != list(primary_key) or current["event_time"] != event_time:
            raise ValueError(f"feature table {name} v{version} exists with key {stored_key}")
        table.buckets = int(current["buckets"])
    return table


@dataclass
class FeatureView:
    table: FeatureTable
    name: str
    version: int
    keys: list[str]
    features: list[str]
    label: str

    def read(self) -> DataFrame:
        """Keys, features in view order and the label array of the table's current rows."""
        return self.table.read().select(*self.keys, *self.features, self.label)


def feature_view(
    table: FeatureTable, root: str, name: str, version: int, keys: list[str], features: list[str], label: str
) -> FeatureView:
    """Get or create the named view over ``table``; its definition is stored once."""
    spark = table.spark
    folder = f"{root.rstrip('/')}/_views/{name}/v{version}"
    current = latest_entry(spark, folder)
    if current is None:
        entry = {
            "name": name,
            "version": version,
            "table": table.name,
            "table_version": table.version,
            "keys": ",".join(keys),
            "features": ",".join(features),
            "label": label,
            "sequence": 1,
        }
        commit_entry(spark, folder, entry)
        current = entry
    return FeatureView(
        table,
        current["name"],
        int(current["version"]),
        current["keys"].split(","),
        current["features"].split(","),
        current["label"],
    )
