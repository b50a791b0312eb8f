"""Branch clusters beside rural credit and crop prices: monthly totals, and by how much the latter lead sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from messis.functions.dates import month_from_parts
from messis.operators.correlation import group_lag_correlation
from messis.operators.profile import sum_or_zero
from messis.operators.timeseries import seasonally_adjust
from messis.plans.clusters import BRANCH_FEATURES, cluster_centres, label_branches
from messis.session import cut_lineage
from messis.sources import credit, crops
from messis.sources.invoices import current_lines
from messis.sources.places import resolve_places
from messis.sources.tables import read_table, save_output

PRICES = ["preco_feijao", "preco_laranja", "preco_trigo", "preco_soja", "preco_milho"]


def branch_cluster_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly quantity per branch cluster, with credit and crop prices of the municipalities that its lines come from.

    Lines are first added up by municipality, so that its credit and its state's prices count once a month however many lines it
    has. Lines whose municipality isn't known count in the quantity only.
    """
    lines = cut_lineage(current_lines(read_table(spark, data_dir, "invoice_lines"), columns=["ano", "mes", "codfil", "xmun", "qcom"]))
    branches = cut_lineage(label_branches(lines))
    dated = lines.withColumn("month", month_from_parts("ano", "mes")).where("month IS NOT NULL").join(branches.select("codfil", "cluster"), "codfil")
    spellings = dated.groupBy("cluster", "month", "xmun").agg(sum_or_zero("qcom").alias("qty"))
    places = resolve_places(spellings, read_table(spark, data_dir, "place_aliases"), read_table(spark, data_dir, "gazetteer"))
    municipal = places.groupBy("cluster", "month", "cod_ibge", F.col("uf_oficial").alias("uf")).agg(F.sum("qty").alias("qty"))
    totals = credit.credit_monthly_totals(credit.credit_records(read_table(spark, data_dir, "credit_pages")))
    prices = crops.price_columns(crops.price_months(read_table(spark, data_dir, "crop_prices")))
    joined = municipal.join(totals.select("cod_ibge", "month", "credit", "area"), ["cod_ibge", "month"], "left").join(prices, ["uf", "month"], "left")
    months = joined.groupBy("cluster", "month").agg(
        F.sum("qty").alias("qty"),
        F.count("cod_ibge").alias("municipalities"),
        F.sum("credit").alias("credit"),
        F.sum("area").alias("area"),
        *[F.avg(c).alias(c) for c in PRICES],
    )
    return months.join(cluster_centres(branches, BRANCH_FEATURES), "cluster")


def branch_cluster_driver_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Correlation of each branch cluster's sales, as they are and seasonally adjusted, with drivers 0 to 12 months earlier.

    Writes the monthly table as ``branch_clusters`` and the correlations as ``branch_cluster_drivers``.
    """
    rollup = save_output(branch_cluster_rollup(spark, data_dir), "branch_clusters", output_dir)
    drivers = rollup.unpivot(["cluster", "month"], ["credit", "area", *PRICES], "driver", "value")
    found = group_lag_correlation(seasonally_adjust(rollup, "cluster", "qty"), drivers, "cluster")
    columns = [F.col(f"{kind}_{value}").alias(kind + suffix) for value, suffix in (("y", ""), ("adjusted", "_adjusted")) for kind in ("pearson", "spearman")]
    return save_output(found.select("cluster", "driver", "lag", "n", *columns), "branch_cluster_drivers", output_dir)
