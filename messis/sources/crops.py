"""Crop production sheets and regional crop prices."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from messis.functions.dates import month_of_text

PRICE_DATE_FORMATS = ("dd/MM/yyyy", "yyyy-MM-dd HH:mm:ss", "d/M/yyyy", "yyyy-MM-dd")


def complete_crop_sheet(sheet: DataFrame) -> DataFrame:
    """Fill merged key cells down: within each file in sheet order, a null
    ``municipio`` or ``produto`` takes the nearest earlier non-null value.

    Values never cross from one file into another. The window is partitioned by
    file, and a sheet is bounded by what a spreadsheet holds.
    """
    w = Window.partitionBy("source_file").orderBy("sheet_row").rowsBetween(Window.unboundedPreceding, 0)
    return sheet.select(
        "source_file",
        "sheet_row",
        F.last("municipio", ignorenulls=True).over(w).alias("municipio"),
        F.last("produto", ignorenulls=True).over(w).alias("produto"),
        "ano",
        F.col("codigo").alias("cod_ibge"),
        "quant_produzida_t",
        "percentual_utilizado",
    )


def crop_sequence_runs(sheet: DataFrame) -> DataFrame:
    """Crops in sheet order with consecutive repeats removed, per file."""
    named = sheet.where(F.col("produto").isNotNull())
    w = Window.partitionBy("source_file").orderBy("sheet_row")
    prev = F.lag("produto").over(w)
    return (
        named.select("source_file", "sheet_row", "produto", prev.alias("_prev"))
        .where(F.col("_prev").isNull() | (F.col("_prev") != F.col("produto")))
        .drop("_prev")
    )


def price_months(prices: DataFrame) -> DataFrame:
    """One mean price per (commodity, state, month), with the number of quotes averaged."""
    month = month_of_text("data", PRICE_DATE_FORMATS)
    return (
        prices.where(F.col("preco").isNotNull())
        .withColumn("month", month)
        .where(F.col("month").isNotNull())
        .groupBy("commodity", "uf", "month")
        .agg(F.avg("preco").alias("preco"), F.count("*").alias("quotes"))
    )


def price_columns(months: DataFrame, commodities=("feijao", "laranja", "trigo", "soja", "milho")) -> DataFrame:
    """Wide price table keyed by (uf, month) with one ``preco_<commodity>`` column each.

    The pivot values are given, so Spark needs no extra pass to find them; the
    table is bounded by states x months.
    """
    wide = months.groupBy("uf", "month").pivot("commodity", list(commodities)).agg(F.first("preco"))
    for c in commodities:
        wide = wide.withColumnRenamed(c, f"preco_{c}")
    return wide
