"""Full-refresh ETL: documents -> flat lake copy -> staged dim/fact -> warehouse.

Order of work, one Spark application:

1. flatten the documents and write the flat table to the lake (replacing it);
2. read the lake copy once and stage the dimension and fact projections in a
   folder of this run only;
3. replace both warehouse tables from staging, both finished before counting;
4. count the loaded tables; on success delete this run's staging folder.

A failed load raises and leaves staging in place, so the run can be repeated.
Only the two counts come back to the driver.
"""

from __future__ import annotations

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from docmart import schemas, session, storage
from docmart.operators.nested import dimension, fact, flatten_records
from docmart.sources import documents, warehouse

log = logging.getLogger(__name__)

COUNTS = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])


@dataclass(frozen=True)
class Warehouse:
    """Where the lake copy, staging runs and warehouse tables live."""

    lake_path: str
    staging_root: str
    database: str
    database_path: str

    @classmethod
    def under(cls, root: str, database: str) -> Warehouse:
        return cls(f"{root}/lake/flat", f"{root}/staging", database, f"{root}/warehouse/{database}.db")

    @classmethod
    def for_job(cls, spark: SparkSession, job: str, tables_dir: str) -> Warehouse:
        """The warehouse of one job over one input folder (its own database)."""
        return cls.under(session.job_path(spark, job, tables_dir), f"{job}_{session.input_tag(tables_dir)}")

    def table_path(self, table: str) -> str:
        return f"{self.database_path}/{table.lower()}"


def load_dim_fact(spark: SparkSession, flat: DataFrame, wh: Warehouse, staging_dir: str) -> dict[str, int]:
    """Stage the dimension and fact tables, replace both, then count them.

    Both are written before either table changes, so a failed write leaves both
    tables as they were, from one run.
    """
    staged = documents.stage_tables({"table_DIM": dimension(flat), "table_FACT": fact(flat)}, staging_dir)
    warehouse.ensure_database(spark, wh.database, wh.database_path)
    written = []
    for staged_name, table in (("table_DIM", schemas.DIM_TABLE), ("table_FACT", schemas.FACT_TABLE)):
        rows = spark.read.parquet(staged[staged_name])
        written.append((warehouse.write_load(rows, wh.table_path(table)), rows.schema, wh.database, table))
    for load in written:
        warehouse.show_load(spark, *load)
    counted = warehouse.row_counts(spark, wh.database, [schemas.DIM_TABLE, schemas.FACT_TABLE]).collect()
    return {r.table_name: r.row_count for r in counted}


def run_etl(spark: SparkSession, docs: DataFrame, wh: Warehouse) -> DataFrame:
    """Run the full refresh and return (table_name, row_count) of the loaded tables."""
    documents.write_lake(flatten_records(docs), wh.lake_path)
    flat = documents.read_lake(spark, wh.lake_path)
    staging_dir = f"{wh.staging_root}/run-{uuid.uuid4().hex}"
    counts = load_dim_fact(spark, flat, wh, staging_dir)
    for table, n in counts.items():
        log.info("loaded %s.%s: %d rows", wh.database, table, n)
    storage.delete(spark, staging_dir)
    return spark.createDataFrame(list(counts.items()), COUNTS)
