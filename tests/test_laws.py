"""Laws and independent recomputations on the sf0.01 tables."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from messis.plans import cluster_forecast, clusters, indicators, sales, series, stats
from tests.helpers import duck

DEMAND_SQL = """
WITH d AS (SELECT codigo, make_date(ano, mes, 1) AS month, abs(coalesce(sum(venda), 0)) AS y
           FROM product_sales WHERE codigo IS NOT NULL GROUP BY ALL),
p AS (SELECT DISTINCT codigo FROM product_sales WHERE codigo IS NOT NULL),
m AS (SELECT DISTINCT make_date(ano, mes, 1) AS month FROM product_sales)
SELECT p.codigo, m.month, coalesce(d.y, 0) AS y FROM p CROSS JOIN m LEFT JOIN d USING (codigo, month) ORDER BY 1, 2
"""


def _dense(sf001) -> dict[int, np.ndarray]:
    df = duck(sf001).sql(DEMAND_SQL).df()
    return {k: g["y"].to_numpy(float) for k, g in df.groupby("codigo")}


def test_acf_and_ljung_box_match_numpy(spark, sf001):
    dense = _dense(sf001)
    acf = {(r.codigo, r.lag): r.acf for r in series.acf_bands(spark, sf001).collect()}
    lb = {r.codigo: r for r in series.ljung_box(spark, sf001).collect()}
    for code, x in list(dense.items())[:25]:
        c = x - x.mean()
        den = (c * c).sum()
        n = len(x)
        r = [(c[: n - k] * c[k:]).sum() / den for k in range(min(24, n - 2) + 1)]
        for k, v in enumerate(r):
            assert acf[(code, k)] == pytest.approx(v, abs=1e-9)
        q = n * (n + 2) * sum(r[k] ** 2 / (n - k) for k in range(1, 13))
        assert lb[code].q_stat == pytest.approx(q, rel=1e-9)


def test_lag_correlation_matches_pandas(spark, sf001):
    demand, ind, _ = indicators.demand_and_indicators(spark, sf001)
    d = demand.toPandas().set_index("month")["demand"]
    x = ind.toPandas()
    got = {(r.measure, r.lag): r for r in indicators.indicator_lag_correlation(spark, sf001).collect()}
    for measure in sorted(x["measure"].unique())[:5]:
        xs = x[(x["measure"] == measure) & x["value"].notna()].set_index("month")["value"]
        for lag in (0, 3, 12):
            shifted = xs.copy()
            shifted.index = [(pd.Timestamp(m) + pd.DateOffset(months=lag)).date() for m in shifted.index]
            pair = pd.concat([d.rename("d"), shifted.rename("x")], axis=1, join="inner").dropna()
            row = got[(measure, lag)]
            assert row.n == len(pair)
            if len(pair) >= 3:
                assert row.pearson == pytest.approx(pair["d"].corr(pair["x"]), abs=1e-9)
                assert row.spearman == pytest.approx(pair["d"].rank().corr(pair["x"].rank()), abs=1e-9)


def test_month_anova_matches_numpy(spark, sf001):
    net = stats._monthly_net(spark, sf001).toPandas()
    groups = [g["net"].to_numpy(float) for _, g in net.groupby("mes")]
    allv = np.concatenate(groups)
    ssb = sum(len(g) * (g.mean() - allv.mean()) ** 2 for g in groups)
    ssw = sum(((g - g.mean()) ** 2).sum() for g in groups)
    k, n = len(groups), len(allv)
    row = stats.month_anova(spark, sf001).first()
    assert row.f_stat == pytest.approx((ssb / (k - 1)) / (ssw / (n - k)), rel=1e-9)
    assert 0.0 <= row.p_value <= 1.0


def test_branch_clusters_are_a_kmeans_fixed_point(spark, sf001):
    pdf = clusters.cluster_branches(spark, sf001).toPandas()
    feats = pdf[["mean_qcom", "std_qcom", "n"]].astype(float)
    z = (feats - feats.mean()) / feats.std(ddof=0).replace(0, 1)
    z = z.fillna(0.0).to_numpy()
    labels = pdf["cluster"].to_numpy()
    assert set(labels) == {0, 1, 2}
    centres = np.stack([z[labels == c].mean(axis=0) for c in range(3)])
    nearest = ((z[:, None, :] - centres[None]) ** 2).sum(-1).argmin(1)
    assert (nearest == labels).all()


def test_allocations_add_up_to_cluster_forecasts(spark, sf001):
    _, _, fc, alloc = cluster_forecast._run(spark, sf001)
    per = alloc.groupBy("cluster", "ds").agg(F.sum("y_pred").alias("s")).join(fc, ["cluster", "ds"]).collect()
    assert per
    for r in per:
        assert r.s == pytest.approx(r.y_pred, rel=1e-9, abs=1e-6)


def test_current_lines_on_table_is_idempotent(spark, sf001):
    cur = sales.invoice_lines_current(spark, sf001)
    from messis.sources.invoices import current_lines

    again = current_lines(cur)
    assert cur.count() == cur.select("line_id").distinct().count()
    assert cur.exceptAll(again).count() == 0 and again.exceptAll(cur).count() == 0
