"""Product and branch reports against plain computations over the same tables."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pandas as pd
import pytest

from messis.operators.correlation import group_lag_correlation
from messis.operators.timeseries import seasonally_adjust
from messis.plans import branches, clusters
from messis.plans.sales import dense_product_panel
from messis.plans.series import acf_pattern, ljung_box, seasonal_strength
from tests.helpers import close, duck


@pytest.fixture(scope="module")
def panel(spark, sf0001) -> pd.DataFrame:
    """Demand by product (rows) and month (columns)."""
    return dense_product_panel(spark, sf0001).toPandas().pivot(index="codigo", columns="month", values="y")


def plain_forecast(y: list[float]) -> tuple[str, float | None, float | None, list[float]]:
    """The best simple method over a product's past, by loops."""
    predict = {
        "mean3": lambda known, h: np.mean(known[-3:]),
        "mean12": lambda known, h: np.mean(known[-12:]),
        "year_ago": lambda known, h: (list(known) + [0, 0, 0])[len(known) + h - 12],
    }
    n = len(y)
    error = lambda m, k: np.mean([abs(predict[m](y[:k], h) - y[k + h]) for h in range(3)])
    scores = {m: np.mean([error(m, k) for k in range(n - 17, n - 5)]) for m in predict} if n >= 29 else {}
    best = next((m for m in predict if scores and scores[m] <= min(scores.values()) * (1 + 1e-9)), "mean3")
    return best, scores.get(best), error(best, n - 3) if n >= 4 else None, [predict[best](y, h) for h in range(3)]


def test_cluster_profile_counts_every_product_month(spark, sf0001):
    rows = clusters.seasonal_profile_by_cluster(spark, sf0001).collect()
    want = duck(sf0001).sql("SELECT count(*) FROM (SELECT DISTINCT codigo, ano, mes FROM product_sales WHERE codigo IS NOT NULL)").fetchall()[0][0]
    assert sum(r.product_months for r in rows) == want
    assert len({r.cluster for r in rows}) == len({(r.centre_mean, r.centre_std, r.centre_n) for r in rows}) == 3


def test_rollup_keeps_quantities_and_counts_credit_once(spark, sf0001):
    rollup = branches.branch_cluster_rollup(spark, sf0001).toPandas()
    con = duck(sf0001)
    current = "(SELECT * FROM invoice_lines QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY received_at DESC) = 1)"
    totals = dict(con.sql(f"SELECT make_date(ano, mes, 1), sum(qcom) FROM {current} WHERE ano IS NOT NULL AND mes BETWEEN 1 AND 12 GROUP BY 1").fetchall())
    assert {m: round(q, 4) for m, q in rollup.groupby("month").qty.sum().items()} == {m: round(q, 4) for m, q in totals.items()}
    from messis.plans.regional import credit_monthly_totals

    credit = credit_monthly_totals(spark, sf0001).toPandas().set_index(["cod_ibge", "month"])
    labels = clusters.cluster_branches(spark, sf0001).toPandas()
    centres = labels.groupby("cluster")[["mean_qcom"]].mean()
    con.register("labels", labels)
    places = con.sql(
        f"SELECT DISTINCT l.cluster, make_date(ano, mes, 1) AS m, g.cod_ibge FROM {current} JOIN labels l USING (codfil) JOIN place_aliases a USING (xmun) "
        "JOIN gazetteer g ON a.nome_correto = g.nome_correto WHERE ano IS NOT NULL AND mes BETWEEN 1 AND 12"
    ).fetchall()
    for row in rollup.itertuples():
        own = (centres.mean_qcom - row.centre_mean).abs().idxmin()
        here = [code for cluster, m, code in places if cluster == own and m == row.month]
        assert row.municipalities == len(here)
        known = [credit.credit[code, row.month] for code in here if (code, row.month) in credit.index]
        assert close(None if np.isnan(row.credit) else row.credit, float(sum(known)) if known else None)


def test_group_lags_match_pandas(spark):
    """Two made-up groups with calendars of their own, gaps, and a constant driver."""
    rng = np.random.default_rng(3)
    start = {"a": 0, "b": 20}
    month = lambda i: dt.date(2018 + i // 12, i % 12 + 1, 1)
    sales = [(g, month(i), float(rng.integers(1, 9) + 5 * (i % 12 == 2))) for g in start for i in range(start[g], 50) if i % 7 or i in (start[g], 49)]
    drivers = [(g, d, month(i), None if i % 11 == 5 else 1.5 if d == "flat" else float(rng.integers(0, 5))) for g in start for d in ("flat", "price") for i in range(45)]
    target = seasonally_adjust(spark.createDataFrame(sales, "g string, month date, y double"), "g")
    got = {(r.g, r.driver, r.lag): r for r in group_lag_correlation(target, spark.createDataFrame(drivers, "g string, driver string, month date, value double"), "g").collect()}
    assert len(got) == 2 * 2 * 13
    series = target.toPandas()
    assert len(series) == 80 and series.y.eq(0).sum() > 3 and not np.allclose(series.y, series.adjusted)
    for (g, d, lag), row in got.items():
        own = series[series.g == g].set_index("month").sort_index()
        x = pd.Series({month(i + lag): v for (h, e, _, v), i in zip(drivers, list(range(45)) * 4, strict=True) if (h, e) == (g, d)}, dtype=float)
        both = own.join(x.rename("x"), how="inner").dropna()
        assert row.n == len(both)
        for value in ("y", "adjusted"):
            for method in ("pearson", "spearman"):
                sides = both[["x", value]].rank() if method == "spearman" else both[["x", value]]
                want = None if d == "flat" else float(np.corrcoef(sides.x, sides[value])[0, 1])
                assert close(row[f"{method}_{value}"], want)
