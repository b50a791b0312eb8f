"""Work and memory of a task stay in proportion to the tables. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from messis.operators import timeseries
from messis.plans import cluster_forecast, clusters
from messis.sources import invoices


@pytest.mark.parametrize("query", [clusters.cluster_by_pattern, cluster_forecast.top_down_allocation])
def test_each_series_is_decomposed_once(spark, sf0001, monkeypatch, query):
    count, original = spark.sparkContext.accumulator(0), timeseries._decompose_batches

    def counting(*args):
        run = original(*args)

        def counted(batches):
            for part in run(batches):
                count.add(len(part))
                yield part

        return counted

    monkeypatch.setattr(timeseries, "_decompose_batches", counting)
    query(spark, sf0001).collect()
    products = spark.read.parquet(f"{sf0001}/product_sales.parquet").where("codigo is not null").select("codigo").distinct().count()
    assert count.value == products


def test_series_are_spread_after_an_aggregation_by_the_same_key(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    parts = spark.sparkContext.defaultParallelism * 2
    spark.conf.set("spark.sql.shuffle.partitions", parts)
    try:
        series = spark.range(500).groupBy((F.col("id") % 100).alias("key")).agg(F.collect_list(F.col("id").cast("double")).alias("y"))
        kept = timeseries.spread(series, "key").mapInPandas(lambda batches: batches, series.schema)
        assert kept.rdd.getNumPartitions() == parts
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_large_line_tables_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(invoices, "LINES_PER_TASK", 50)
    day = dt.datetime(2024, 1, 1)
    rows = [(i, day + dt.timedelta(days=v), f"{i}-{v}") for i in range(500) for v in range(1 + i % 3)]
    table = spark.createDataFrame(rows + rows[::7], "line_id long, received_at timestamp, xprod string")
    current = invoices.current_lines(table)
    assert current.rdd.getNumPartitions() == -(-table.count() // 50)
    assert sorted((r.line_id, r.xprod) for r in current.collect()) == [(i, f"{i}-{i % 3}") for i in range(500)]
