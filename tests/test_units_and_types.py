"""Comparable units and comparisons between product types."""

import pytest
from pyspark.sql import functions as F

from messis.plans import sales, stats


def test_pack_sizes_become_base_units(spark, scratch_dir):
    # Product descriptions made up for the test.
    names = ["Adubo  40kg ", "SEMENTE 2T", "oleo 500ML", "MILHO KG", "SACO 3UN", "sem medida", None, "X40KG"]
    rows = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "line_id long, xprod string")
    rows = rows.select("*", F.lit("a").alias("tipo"), F.lit(2.0).alias("qcom"), F.timestamp_seconds(F.lit(0)).alias("dh_emi"), F.timestamp_seconds(F.lit(0)).alias("received_at"))
    rows.write.parquet(f"{scratch_dir}/invoice_lines.parquet")
    got = {r.unit: (r.amount, r["lines"]) for r in sales.demand_in_base_units(spark, scratch_dir).collect()}
    assert got == {"kg": (pytest.approx(4082.0), 3), "l": (pytest.approx(1000 * 0.001), 1), "un": (6.0, 1), "unknown": (6.0, 3)}


def test_type_pairs_are_complete(spark, sf0001):
    rows = stats.type_tukey(spark, sf0001).collect()
    types = {r.group1 for r in rows} | {r.group2 for r in rows}
    assert len(rows) == len(types) * (len(types) - 1) // 2 > 0
    assert all(r.group1 < r.group2 and r.lower < r.meandiff < r.upper and r.reject == (r.p_adj < 0.05) for r in rows)
