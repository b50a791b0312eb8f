"""Exact quantiles by rank against numpy, with hot groups, ties and odd rows made up here."""

from __future__ import annotations

import random

import numpy as np

from messis.operators import profile


def test_describe_and_box_equal_numpy(spark):
    rng = random.Random(1)
    rows = [(rng.choice(["hot"] * 8 + ["b", None]), rng.choice([round(rng.gauss(0, 50), 1), 7.0, -1e6])) for _ in range(6000)]
    rows += [("one", 3.5), ("two", 1.0), ("two", 2.0), ("same", 4.0), ("same", 4.0), ("none", None), ("b", None)]
    table = spark.createDataFrame(rows, "k string, v double").repartition(7)
    got = {r.k: r for r in profile.describe_by(table, ["k"], "v").collect()}
    boxes = {r.k: r for r in profile.box_stats(table, "k", "v").collect()}
    groups = {k for k, v in rows if v is not None}
    assert set(got) == set(boxes) == groups
    for k in groups:
        x = np.array([v for g, v in rows if g == k and v is not None])
        q = np.percentile(x, [25, 50, 75])
        r, b = got[k], boxes[k]
        np.testing.assert_allclose([r.n, r.mean, r.min, r.q25, r.median, r.q75, r.max], [len(x), x.mean(), x.min(), *q, x.max()], rtol=1e-9)
        assert (r.std is None) if len(x) == 1 else np.isclose(r.std, x.std(ddof=1))
        low, high = q[0] - 1.5 * (q[2] - q[0]), q[2] + 1.5 * (q[2] - q[0])
        want = [len(x), *q, x[x >= low].min(), x[x <= high].max(), ((x < low) | (x > high)).sum()]
        np.testing.assert_allclose([b.n, b.q1, b.median, b.q3, b.whisker_low, b.whisker_high, b.outliers], want, rtol=1e-9)


def test_no_task_holds_a_whole_group(spark):
    """A group of one key is dealt over several ranges."""
    from messis.operators.quantiles import ranged_counts

    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    counts = ranged_counts(spark.range(20_000).selectExpr("1 k", "double(id) v"), ["k"], "v")
    sizes = [r["count"] for r in counts.groupBy("part").count().collect()]
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(sizes) < 20_000 / 4
