"""Operators on small inputs built by the tests, odd rows included."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from messis.functions.dates import month_of_text
from messis.functions.numbers import parse_locale_number
from messis.operators.panel import product_month_demand
from messis.operators.window import interpolate_linear, shortest_cover
from messis.sources import credit
from messis.sources.invoices import current_lines

D = dt.date


def test_locale_numbers_and_dates(spark):
    df = spark.createDataFrame(
        [("1.234,5", "2019-01-31"), ("-0,07", "01/03/2020"), ("2.924", "1/9/2024"), ("", "Fonte: nota de rodape")],
        "valor string, data string",
    )
    rows = df.select(parse_locale_number("valor").alias("v"), month_of_text("data").alias("m")).collect()
    assert [r.v for r in rows] == [1234.5, -0.07, 2924.0, None]
    assert [r.m for r in rows] == [D(2019, 1, 1), D(2020, 3, 1), D(2024, 9, 1), None]


def test_current_lines_is_unique_and_idempotent(spark):
    t1, t2 = dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 3, 1, 10)
    rows = [(1, t1, 5.0), (1, t1, 5.0), (1, t2, 0.0), (2, t1, None), (3, t2, 7.0), (3, t1, 2.0)]
    df = spark.createDataFrame(rows, "line_id bigint, received_at timestamp, qcom double")
    cur = current_lines(df)
    got = sorted((r.line_id, r.qcom) for r in cur.collect())
    assert got == [(1, 0.0), (2, None), (3, 7.0)]
    again = sorted((r.line_id, r.qcom) for r in current_lines(cur).collect())
    assert again == got


def test_returns_net_before_magnitude(spark):
    df = spark.createDataFrame([(2020, 1, 10, 5.0), (2020, 1, 10, -8.0), (2020, 1, 10, None)],
                               "ano int, mes int, codigo bigint, venda double")
    assert product_month_demand(df).first().y == 3.0


def test_interpolation_by_position(spark):
    df = spark.createDataFrame([("x", i, v) for i, v in enumerate([None, 1.0, None, 3.0, None])],
                               "k string, t int, v double")
    out = interpolate_linear(df, "k", "t", "v").orderBy("t").collect()
    assert [r.v for r in out] == [None, 1.0, 2.0, 3.0, 3.0]
    assert [r.interpolated for r in out] == [False, False, True, False, True]


def test_shortest_cover(spark):
    rows = [("a", "p", 60.0), ("a", "q", 31.0), ("a", "r", 9.0),
            ("b", "p", 60.0), ("b", "q", 30.0), ("b", "r", 10.0),
            ("c", "p", 40.0), ("c", "q", 30.0)]
    df = spark.createDataFrame(rows, "g string, item string, share double")
    counts = {r.g: r["count"] for r in shortest_cover(df, "g", "item", "share", 90.0).groupBy("g").count().collect()}
    assert counts == {"a": 2, "b": 3, "c": 2}
    strict = {r.g: r["count"] for r in shortest_cover(df, "g", "item", "share", 90.0, strict=True).groupBy("g").count().collect()}
    assert strict == {"a": 2, "b": 3}


def _page(records, link=None, spelling="@odata.nextLink"):
    body = {"value": records}
    if link:
        body[spelling] = link
    return json.dumps(body)


def test_credit_pages_accept_latest_complete_attempt(spark):
    # made-up responses of the paged credit service for four municipalities
    def rec(code, v):
        return {"codIbge": code, "AnoEmissao": 2024, "MesEmissao": 5, "VlCusteio": v,
                "AreaCusteio": None, "cdPrograma": "0015", "Municipio": "X"}

    ts = dt.datetime(2025, 9, 15)
    pages = [
        ("1", 1, 1, ts, 200, _page([rec("1", 10.0)], "next?skip=100")),
        ("1", 1, 2, ts, 200, _page([rec("1", 20.0)], None)),
        ("2", 1, 1, ts, 200, _page([])),
        ("3", 1, 1, ts, 503, "<html>Service Unavailable</html>"),
        ("4", 1, 1, ts, 200, _page([rec("4", 1.0)], "next", "odata.nextLink")),
        ("4", 1, 2, ts, 500, None),
        ("4", 2, 1, ts, 200, _page([rec("4", 5.0)], "next", "odata.nextLink")),
        ("4", 2, 2, ts, 200, _page([rec("4", 6.0)])),
    ]
    df = spark.createDataFrame(
        pages, "request_key string, attempt int, page_no int, fetched_at timestamp, http_status int, body string"
    )
    recs = credit.credit_records(df)
    got = sorted((r.request_key, r.page_no, r.VlCusteio, r.AreaCusteio, r.cdPrograma) for r in recs.collect())
    assert got == [("1", 1, 10.0, None, "0015"), ("1", 2, 20.0, None, "0015"),
                   ("4", 1, 5.0, None, "0015"), ("4", 2, 6.0, None, "0015")]
    status = {r.request_key: r.status for r in credit.key_status(df).collect()}
    assert status == {"1": "ok", "2": "empty", "3": "failed", "4": "ok"}
    assert credit.failed_pages(df).count() == 2


def test_apply_per_series_sees_ordered_series(spark):
    from messis.operators.udf import apply_per_series, with_features

    df = spark.createDataFrame([("a", 3, 1.0), ("a", 1, 5.0), ("a", 2, 2.0), ("b", 1, 7.0)], "k string, t int, y double")

    def first_value(pdf):
        return pdf.head(1)[["k", "y"]]

    got = {r.k: r.y for r in apply_per_series(df, ["k"], "t", first_value, "k string, y double").collect()}
    assert got == {"a": 5.0, "b": 7.0}
    doubled = with_features(df, y2=lambda d: d["y"] * 2)
    assert sorted(r.y2 for r in doubled.collect()) == [2.0, 4.0, 10.0, 14.0]
