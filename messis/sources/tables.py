"""Table readers and writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from messis.session import scratch_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_delimited(spark: SparkSession, path: str, schema=None, sep: str = ";") -> DataFrame:
    """Read delimited text with a header line (a leading byte-order mark is ignored)."""
    reader = spark.read.option("header", True).option("sep", sep).option("encoding", "UTF-8")
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.csv(path)
    first = df.columns[0] if df.columns else None
    if first and first.startswith("﻿"):
        df = df.withColumnRenamed(first, first.lstrip("﻿"))
    return df


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a table as Parquet, replacing what is there."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_csv(df: DataFrame, path: str, sep: str = ",") -> None:
    """Write a table as delimited text with a header, replacing what is there."""
    df.write.mode("overwrite").option("header", True).option("sep", sep).csv(path)


def save_output(df: DataFrame, name: str, output_dir: str | None = None) -> DataFrame:
    """Write a job's output as the table ``name`` under ``output_dir`` and return it read back.

    A table of that name there is replaced. Without ``output_dir`` it goes to a fresh folder under the session's checkpoint folder.
    """
    spark = df.sparkSession
    path = f"{(output_dir or scratch_path(spark, 'output')).rstrip('/')}/{name}"
    write_parquet(df, path)
    return spark.read.parquet(path)
