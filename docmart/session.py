"""Session settings, table locations and the shared work folder.

Jobs that write (lake copies, staging, warehouse tables, stream state) keep
their files under the folder the cluster names in ``spark.checkpoint.dir``,
which must be shared storage reachable from every executor.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession

from docmart import schemas

# Settings every docmart job relies on; a deployment may add its own.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Stream dedup state grows with the number of keys: keep it on local disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "docmart", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to the directory given to ``SparkContext.setCheckpointDir``.
    Raises when neither is set, since executors need shared storage.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; docmart needs a shared folder for its work files")
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A fixed location under the shared folder, stable across runs."""
    return "/".join([checkpoint_root(spark), "docmart", *parts])


def input_tag(tables_dir: str) -> str:
    """Short stable tag of an input folder, so jobs over different inputs never
    share a work folder or a warehouse database."""
    return hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:12]


def job_path(spark: SparkSession, job: str, tables_dir: str, *parts: str) -> str:
    """Work folder of one job over one input folder."""
    return work_path(spark, "jobs", job, input_tag(tables_dir), *parts)


def new_run_path(spark: SparkSession, *parts: str) -> str:
    """A location no earlier run has used, for per-run staging."""
    return work_path(spark, *parts, f"run-{uuid.uuid4().hex}")


def table_path(tables_dir: str, name: str) -> str:
    """Path of table ``name`` in a folder of one-Parquet-per-table tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table of a tables folder under its declared schema when known."""
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))
