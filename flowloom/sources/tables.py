"""Read Parquet tables with their declared schemas and materialize intermediate results."""

from __future__ import annotations

import math
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.types import StructType

from flowloom.schemas import FLOW_TABLE_FIELDS, TABLE_SCHEMAS, to_ddl
from flowloom.sources.storage import Storage, escape_glob, create_scratch_dir

REPARTITION_BYTES_PER_TASK = 128 * 2**10
REPARTITION_MAX_BYTES_PER_CORE = 32 * 2**20


def load_table(
    spark: SparkSession, data_dir: str, table_name: str, spread: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, which may be a file or a directory.

    Each row group is read by a single task, so a small table can leave most cores idle. Set ``spread``
    to repartition it across cores before expensive per-row work. Large tables are never shuffled.
    """
    path = f"{data_dir}/{table_name}.parquet"
    df = spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(escape_glob(path))
    parallelism = spark.sparkContext.defaultParallelism
    if (
        spread
        and REPARTITION_BYTES_PER_TASK
        < (size_bytes := Storage(spark).size(path))
        < parallelism * REPARTITION_MAX_BYTES_PER_CORE
    ):
        return df.repartition(
            min(parallelism, math.ceil(size_bytes / REPARTITION_BYTES_PER_TASK)),
            df.columns[0],
        )
    return df


def read_output(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read a job's Parquet output directory, or return an empty DataFrame if the job has not written yet."""
    if not Storage(spark).exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(escape_glob(folder))


def read_flow_table(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the flow table written by the ingest job. Filters on ``flow_date`` prune partitions."""
    return read_output(spark, table_path, to_ddl(FLOW_TABLE_FIELDS))


def save_table(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` to a new Parquet table and read it back. Fails if ``folder`` already exists."""
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(folder))


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once into a table on shared storage, which truncates lineage and survives executor loss."""
    return save_table(rows, create_scratch_dir(rows.sparkSession, "table"))


def materialize_with_metric(rows: DataFrame, metric: Column) -> tuple[DataFrame, Any]:
    """Like :func:`materialize`, but also return an aggregate metric observed during the write."""
    observation = Observation()
    materialized_df = materialize(rows.observe(observation, metric.alias("measure")))
    return materialized_df, observation.get["measure"]
