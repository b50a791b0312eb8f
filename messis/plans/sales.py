"""Queries over the invoice lines and the monthly product sales export.

Invoice-line queries start from the current version of every line (the latest
``received_at`` per ``line_id``), then aggregate to the grain they report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from messis.functions.dates import utc_date
from messis.functions.text import COMMODITY_RULES, commodity_rank
from messis.operators import profile
from messis.operators.panel import dense_panel, product_month_demand, resample_monthly
from messis.session import cut_lineage
from messis.sources.invoices import current_lines, with_utc_calendar
from messis.sources.places import place_resolution as resolve_spellings
from messis.sources.tables import read_table


def _invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_lines")


def current(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """Current invoice lines with their UTC emission date ``ds`` and ``month``."""
    cols = None if columns is None else ["dh_emi", *columns]
    return with_utc_calendar(current_lines(_invoices(spark, data_dir), columns=cols))


def invoice_lines_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current row per line_id: the newest received_at wins, every column as stored."""
    return current_lines(_invoices(spark, data_dir))


def place_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw municipality spellings resolved to canonical name, code and state, with a status."""
    return resolve_spellings(
        _invoices(spark, data_dir),
        read_table(spark, data_dir, "place_aliases"),
        read_table(spark, data_dir, "gazetteer"),
    )


def commodity_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: the crop commodity its descriptions name (first rule in order), and its line count."""
    inv = _invoices(spark, data_dir)
    labels = F.array(*[F.lit(label) for _, label in COMMODITY_RULES])
    agg = inv.groupBy("cod").agg(F.min(commodity_rank("xprod")).alias("_r"), F.count("*").alias("lines"))
    label = F.when(F.col("_r").isNotNull(), F.element_at(labels, F.col("_r")))
    return agg.select("cod", label.alias("category"), "lines")


def product_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-free monthly signed net sales per product, from its first to its last month."""
    return resample_monthly(read_table(spark, data_dir, "product_sales"))


def dense_product_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand of every product over every month seen in any product, 0 in gaps."""
    return dense_panel(read_table(spark, data_dir, "product_sales"))


def quantity_describe_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of current line quantities per product type."""
    lines = current_lines(_invoices(spark, data_dir), columns=["tipo", "qcom"]).where(F.col("tipo").isNotNull())
    return profile.describe_by(lines, ["tipo"], "qcom")


def approx_quantiles_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count and approximate median and 90th percentile of line quantity per branch."""
    return profile.approx_quantiles(_invoices(spark, data_dir), ["codfil"], "qcom", (0.5, 0.9))


def branch_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch: count, mean and sample std of current line quantities, and its most frequent name."""
    lines = current_lines(_invoices(spark, data_dir), columns=["codfil", "qcom", "xfantemit"])
    prof = profile.entity_profile(lines, "codfil", "qcom")
    names = profile.most_frequent(lines, "codfil", "xfantemit", "name")
    return prof.join(names, "codfil", "left").select(
        "codfil",
        F.col("n").cast("bigint").alias("n"),
        F.col("mean").alias("mean_qcom"),
        F.col("std").alias("std_qcom"),
        "name",
    )


def invoice_table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per column of the raw invoice table: type, rows, nulls, distinct count and range."""
    return profile.table_profile(_invoices(spark, data_dir))


def seasonal_profile_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand by product type and calendar month: total over years, mean per year, years."""
    lines = current(spark, data_dir, ["tipo", "qcom"]).where(F.col("tipo").isNotNull())
    yearly = lines.groupBy("tipo", F.year("ds").alias("year"), F.month("ds").alias("calendar_month")).agg(
        profile.sum_or_zero("qcom").alias("t")
    )
    return yearly.groupBy("tipo", F.col("calendar_month").cast("int").alias("calendar_month")).agg(
        F.sum("t").alias("total"), F.avg("t").alias("mean"), F.count("*").alias("years")
    )


def _product_months(spark: SparkSession, data_dir: str) -> DataFrame:
    return product_month_demand(read_table(spark, data_dir, "product_sales"))


def quantity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of product-month demand in bins of 500 from the minimum."""
    return profile.histogram(_product_months(spark, data_dir), "y", 500.0)


def demand_density_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian kernel density of product-month demand on 200 points."""
    return profile.density_curve(_product_months(spark, data_dir), "y", 200)


def box_stats_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of observed product-month demand per calendar month."""
    sales = read_table(spark, data_dir, "product_sales")
    values = (
        sales.where(F.col("codigo").isNotNull())
        .groupBy("codigo", "ano", "mes")
        .agg(F.abs(profile.sum_or_zero("venda")).alias("y"))
        .withColumn("calendar_month", F.col("mes").cast("int"))
    )
    return profile.box_stats(values, "calendar_month", "y")


def history_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products per history length in months, with the cumulative share up to each length."""
    sales = read_table(spark, data_dir, "product_sales").where(F.col("codigo").isNotNull())
    lengths = sales.select("codigo", "ano", "mes").distinct().groupBy("codigo").agg(F.count("*").alias("months"))
    return profile.length_distribution(lengths, "months", "products", 80.0)


def top_products_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best-selling products with their monthly totals."""
    lines = current(spark, data_dir, ["cod", "qcom"])
    monthly = lines.groupBy("cod", "month").agg(profile.sum_or_zero("qcom").alias("qty"))
    top = profile.top_entities(monthly, "cod", "qty", 10)
    return monthly.join(F.broadcast(top), "cod").select("rank", "cod", "month", "qty", "total")


def top_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest branches with their quantity per product."""
    lines = current_lines(_invoices(spark, data_dir), columns=["codfil", "cod", "qcom"])
    per_product = lines.groupBy("codfil", "cod").agg(profile.sum_or_zero("qcom").alias("qty"))
    top = profile.top_entities(per_product, "codfil", "qty", 5)
    return per_product.join(F.broadcast(top), "codfil").select("rank", "codfil", "cod", "qty", "total")


def _product_type(lines: DataFrame) -> DataFrame:
    return profile.most_frequent(lines, "cod", "tipo", "tipo")


def type_zscore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly product demand standardised within its product type (population z-score).

    Moments are aggregated per type and joined back, so a dominant type does
    not pile into one window partition.
    """
    lines = current(spark, data_dir, ["cod", "tipo", "qcom"])
    types = _product_type(lines)
    monthly = lines.groupBy("cod", "month").agg(profile.sum_or_zero("qcom").alias("y")).join(types, "cod")
    moments = monthly.groupBy("tipo").agg(F.avg("y").alias("_m"), F.stddev_pop("y").alias("_s"))
    z = F.when(F.col("_s") > 0, (F.col("y") - F.col("_m")) / F.col("_s")).otherwise(F.lit(0.0))
    return monthly.join(F.broadcast(moments), "tipo").select("tipo", "cod", "month", "y", z.alias("z"))


def recent_product_shares(spark: SparkSession, data_dir: str, recent: int = 6) -> DataFrame:
    """Each product's share of its type's mean demand over the last ``recent`` panel months."""
    lines = current(spark, data_dir, ["cod", "tipo", "qcom"])
    types = _product_type(lines)
    months = sorted(r[0] for r in lines.select("month").distinct().collect())
    last = months[-recent:]
    window_sum = (
        lines.where(F.col("month").isin(last))
        .groupBy("cod")
        .agg(profile.sum_or_zero("qcom").alias("_s"))
    )
    per = types.join(window_sum, "cod", "left").select(
        "tipo", "cod", (F.coalesce("_s", F.lit(0.0)) / F.lit(float(len(last)) if last else 1.0)).alias("recent_mean")
    )
    tot = per.groupBy("tipo").agg(F.sum("recent_mean").alias("_t"))
    share = F.when(F.col("_t") != 0, F.col("recent_mean") / F.col("_t")).otherwise(F.lit(0.0))
    return per.join(F.broadcast(tot), "tipo").select("tipo", "cod", "recent_mean", share.alias("share"))


def demand_in_base_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly demand per product type in kilograms, litres or pieces, by the pack size in the description.

    The first word such as 40KG gives the size; without one, a word that is just KG, L or UN counts as 1.
    """
    lines = current(spark, data_dir, ["tipo", "xprod", "qcom"]).where(F.col("tipo").isNotNull() & F.col("qcom").isNotNull())
    sized = r"(?i)(?:^| )([0-9]+)(KG|ML|UN|T|G|L)(?= |$)"
    number = F.regexp_extract("xprod", sized, 1)
    word = F.upper(F.when(number != "", F.regexp_extract("xprod", sized, 2)).otherwise(F.regexp_extract("xprod", r"(?i)(?:^| )(KG|L|UN)(?= |$)", 1)))
    unit = F.when(word.isin("T", "KG", "G"), "kg").when(word.isin("L", "ML"), "l").when(word == "UN", "un").otherwise("unknown")
    scale = F.when(word == "T", 1000.0).when(word.isin("G", "ML"), 0.001).otherwise(1.0)
    size = F.when(number != "", number.cast("double")).otherwise(1.0) * scale
    return lines.groupBy("tipo", "month", unit.alias("unit")).agg(F.sum(F.col("qcom") * size).alias("amount"), F.count("*").alias("lines"))


def demand_revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each month's demand was known one to twelve months on, before late and corrected lines came in.

    A version of a line is valid from the month after it was received until the month in which the next one is, so versions are
    first added up by month and by the ages at which they are valid.
    """
    number = lambda ts: (F.year(utc_date(ts)) * 12 + F.month(utc_date(ts)) - 1).cast("int")
    lines = _invoices(spark, data_dir).select("line_id", "received_at", number("dh_emi").alias("month"), number("received_at").alias("received"), F.col("qcom").cast("double").alias("qcom"))
    last = lines.agg(F.max("received").alias("last"))
    versions = lines.groupBy("line_id").agg(F.sort_array(F.collect_set(F.struct("received_at", "month", "received", "qcom"))).alias("v"))
    ended = F.transform("v", lambda x, i: F.struct(x["month"].alias("month"), x["received"].alias("received"), x["qcom"].alias("qcom"), F.get("v", i + 1)["received"].alias("replaced")))
    each = versions.select(F.explode(ended).alias("x")).select("x.*")
    final = F.col("replaced").isNull()
    first_age = F.greatest(F.lit(1), F.col("received") + 1 - F.col("month"))
    last_age = F.least(F.lit(12), F.coalesce(F.col("replaced") - F.col("month"), F.lit(12)))
    spans = each.groupBy("month", first_age.alias("from_age"), last_age.alias("to_age"), final.alias("final")).agg(F.count("*").alias("lines"), F.sum("qcom").alias("qty"))
    spans = cut_lineage(spans)
    totals = spans.where("final").groupBy("month").agg(F.sum("lines").alias("final_lines"), F.coalesce(F.sum("qty"), F.lit(0.0)).alias("final_qty"))
    ages = F.explode(F.sequence(F.lit(1), F.lit(12))).alias("age")
    grid = profile.attach_scalars(totals, last).select("*", ages).where(F.col("month") + F.col("age") <= F.col("last"))
    valid = spans.where("from_age <= to_age").select("month", F.explode(F.sequence("from_age", "to_age")).alias("age"), "lines", "qty")
    known = valid.groupBy("month", "age").agg(F.sum("lines").alias("known_lines"), F.sum("qty").alias("known_qty"))
    report = grid.join(known, ["month", "age"], "left").withColumn("known_lines", F.coalesce("known_lines", F.lit(0)))
    month = F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1))
    return report.select(
        month.alias("month"), "age", "known_lines", F.coalesce("known_qty", F.lit(0.0)).alias("known_qty"), "final_lines", "final_qty", (F.col("known_lines") / F.col("final_lines")).alias("completeness")
    )
