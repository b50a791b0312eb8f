"""The streaming upsert equals a batch computation, also when stopped and restarted."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from messis.streaming.invoice_upsert import run_monthly_upsert
from tests.helpers import assert_same, duck

BATCH_SQL = """
WITH cur AS (SELECT * FROM invoice_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY received_at DESC) = 1)
SELECT codfil, cod, CAST(date_trunc('month', CAST(timezone('UTC', dh_emi) AS DATE)) AS DATE) AS month,
       coalesce(sum(qcom), 0) AS qty, count(*) AS lines
FROM cur GROUP BY ALL
"""


def test_stream_matches_batch(spark, sf001):
    root = tempfile.mkdtemp(prefix="upsert-")
    got = run_monthly_upsert(spark, os.path.join(sf001, "invoice_lines.parquet"), f"{root}/t", f"{root}/c")
    want = duck(sf001).sql(BATCH_SQL).fetchall()
    assert_same([tuple(r) for r in got.collect()], want, got.columns)


def test_restart_in_arrival_order_gives_same_table(spark, sf001):
    src = spark.read.parquet(os.path.join(sf001, "invoice_lines.parquet"))
    root = tempfile.mkdtemp(prefix="upsert-restart-")
    cut = src.select(F.percentile_approx("received_at", 0.5)).first()[0]
    schema = src.schema
    inbox = f"{root}/inbox"
    src.where(F.col("received_at") <= F.lit(cut)).write.parquet(f"{inbox}/part=1")
    first = run_monthly_upsert(spark, inbox, f"{root}/t", f"{root}/c", schema=schema)
    first.count()
    src.where(F.col("received_at") > F.lit(cut)).write.parquet(f"{inbox}/part=2")
    # a re-delivery of already processed rows changes nothing
    src.where(F.col("received_at") <= F.lit(cut)).limit(500).write.parquet(f"{inbox}/part=3")
    resumed = run_monthly_upsert(spark, inbox, f"{root}/t", f"{root}/c", schema=schema)
    want = duck(sf001).sql(BATCH_SQL).fetchall()
    assert_same([tuple(r) for r in resumed.collect()], want, resumed.columns)


def test_correction_moving_a_line_to_another_month_empties_the_old_month(spark):
    import datetime as dt

    schema = ("line_id bigint, ano int, mes int, dh_emi timestamp, cod string, xprod string, codfil string, "
              "xfantemit string, xmun string, tipo string, qcom double, vuncom double, received_at timestamp")
    t0, t1 = dt.datetime(2024, 1, 10, 12), dt.datetime(2024, 2, 1, 12)
    first = [(1, 2024, 1, t0, "p", "x", "b", None, None, None, 5.0, 1.0, t0),
             (2, 2024, 2, dt.datetime(2024, 2, 2, 12), "p", "x", "c", None, None, None, None, 1.0, t0)]
    # line 1 is corrected to another month; line 2 is re-delivered unchanged; line 3 arrives late
    second = [(1, 2024, 3, dt.datetime(2024, 3, 5, 9), "p", "x", "b", None, None, None, 7.0, 1.0, t1),
              (2, 2024, 2, dt.datetime(2024, 2, 2, 12), "p", "x", "c", None, None, None, None, 1.0, t0),
              (3, 2023, 6, dt.datetime(2023, 6, 1, 9), "q", "x", "b", None, None, None, 2.0, 1.0, t1)]
    root = tempfile.mkdtemp(prefix="upsert-move-")
    spark.createDataFrame(first, schema).write.parquet(f"{root}/inbox/part=1")
    run_monthly_upsert(spark, f"{root}/inbox", f"{root}/t", f"{root}/c", schema=spark.createDataFrame(first, schema).schema).count()
    spark.createDataFrame(second, schema).write.parquet(f"{root}/inbox/part=2")
    got = sorted(tuple(r) for r in run_monthly_upsert(
        spark, f"{root}/inbox", f"{root}/t", f"{root}/c", schema=spark.createDataFrame(first, schema).schema
    ).collect())
    assert got == [
        ("b", "p", dt.date(2024, 3, 1), 7.0, 1),
        ("b", "q", dt.date(2023, 6, 1), 2.0, 1),
        ("c", "p", dt.date(2024, 2, 1), 0.0, 1),
    ]


def test_batch_that_failed_halfway_is_replaced(spark, monkeypatch):
    """A batch whose write succeeds but whose commit does not is run again, with the same totals."""
    from messis.streaming import invoice_upsert

    root = tempfile.mkdtemp(prefix="upsert-stop-")
    lines = "select {0} line_id, timestamp'2024-01-10' dh_emi, timestamp'2024-01-{1}' received_at, 'b' codfil, 'p' cod, {2} qcom"
    spark.sql(lines.format(1, 11, "15D")).write.parquet(f"{root}/inbox/part=1")
    schema = spark.read.parquet(f"{root}/inbox/part=1").schema
    run_monthly_upsert(spark, f"{root}/inbox", f"{root}/t", f"{root}/c", schema=schema)
    spark.sql(lines.format(2, 12, "90D")).write.parquet(f"{root}/inbox/part=2")
    write = invoice_upsert._write_batch

    def stops(table_dir):
        def run(batch, batch_id):
            write(table_dir)(batch, batch_id)
            raise RuntimeError("stopped")

        return run

    with monkeypatch.context() as patch:
        patch.setattr(invoice_upsert, "_write_batch", stops)
        try:
            run_monthly_upsert(spark, f"{root}/inbox", f"{root}/t", f"{root}/c", schema=schema)
        except Exception as stop:
            assert "stopped" in str(stop)
    again = run_monthly_upsert(spark, f"{root}/inbox", f"{root}/t", f"{root}/c", schema=schema).collect()
    assert [(r.qty, r.lines) for r in again] == [(105.0, 2)]


def test_batch_rewrites_only_its_months_and_shows_up_whole(spark):
    """A batch copies the months it touches; an unfinished list of copies is never read."""
    from messis.streaming.invoice_upsert import _valid_copies, read_totals

    root = tempfile.mkdtemp(prefix="upsert-months-")
    line = "select {0} line_id, timestamp'2024-{1}-10' dh_emi, timestamp'2024-03-{2}' received_at, 'b' codfil, 'p' cod, {3} qcom"
    lines = [line.format(1, "01", 11, "0.1D"), line.format(2, "01", 11, "0.2D"), line.format(3, "02", 11, "5D")]
    spark.sql(" union all ".join(lines)).write.parquet(f"{root}/inbox/part=1")
    schema = spark.read.parquet(f"{root}/inbox/part=1").schema
    run_monthly_upsert(spark, f"{root}/inbox", f"{root}/t", f"{root}/c", schema=schema)
    assert _valid_copies(spark, f"{root}/t") == {"2024-01-01": 0, "2024-02-01": 0}
    # line 2 loses its quantity, and the rest must be exactly what line 1 brought
    spark.sql(line.format(2, "01", 12, "cast(null as double)")).write.parquet(f"{root}/inbox/part=2")
    got = run_monthly_upsert(spark, f"{root}/inbox", f"{root}/t", f"{root}/c", schema=schema)
    assert _valid_copies(spark, f"{root}/t") == {"2024-01-01": 1, "2024-02-01": 0}
    want = [(0.1, 2), (5.0, 1)]
    assert [(r.qty, r.lines) for r in got.orderBy("month").collect()] == want
    os.makedirs(f"{root}/t/versions/2")
    with open(f"{root}/t/versions/2/part-0.json", "w") as unfinished:
        unfinished.write('{"month": "2024-01-01", "batch": 2}')
    assert [(r.qty, r.lines) for r in read_totals(spark, f"{root}/t").orderBy("month").collect()] == want
