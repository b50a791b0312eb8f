"""Streaming queries over the invoice table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from messis.session import scratch_path
from messis.streaming.invoice_upsert import run_monthly_upsert


def invoice_stream_monthly_upsert(spark: SparkSession, data_dir: str, work_dir: str | None = None) -> DataFrame:
    """Monthly (branch, product) totals over the latest version of every line, read as a stream.

    The totals table and the stream checkpoint live under ``work_dir``, or
    under a fresh folder in the session's checkpoint directory.
    """
    root = work_dir or scratch_path(spark, "invoice-upsert")
    source = f"{data_dir.rstrip('/')}/invoice_lines.parquet"
    return run_monthly_upsert(spark, source, f"{root}/totals", f"{root}/checkpoint")
