"""Where jobs keep what they write.

Written tables, checkpoints of streaming queries and saved models go under the
shared folder the cluster names in ``spark.checkpoint.dir``. When a session has
none (a notebook, a local run), one is derived from the warehouse folder and
set, so that every executor and every restart sees the same place.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

_ROOT_CONF = "spark.checkpoint.dir"


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set from the warehouse if unset."""
    root = spark.conf.get(_ROOT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = warehouse.rstrip("/") + "/_checkpoints"
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/hazecast/{job}/run-{uuid.uuid4().hex}"


def published_folder(spark: SparkSession, root: str, name: str) -> str:
    """The one place below the shared root of the table ``name`` made from the landed tables in ``root``."""
    source = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/hazecast/published/{source}/{name}"


def table_path(root: str, name: str) -> str:
    """Path of the landed table ``name`` below ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"
