"""Regional enrichment: places, rural credit, crop production and crop prices.

The lookup tables (aliases, gazetteer, credit totals, prices) grow with the
number of municipalities and months, not with sales; Spark broadcasts them when
their measured size is under the broadcast threshold and shuffles otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from messis.functions.dates import month_from_parts
from messis.functions.text import COMMODITY_RULES, commodity_of
from messis.operators.profile import sum_or_zero
from messis.operators.window import shortest_cover
from messis.sources import credit, crops
from messis.sources.indicators import parse_indicator_feed
from messis.sources.invoices import current_lines
from messis.sources.places import resolve_places
from messis.sources.tables import read_table, save_output


def credit_pages_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed credit records of each municipality's accepted (latest complete) fetch."""
    return credit.credit_records(read_table(spark, data_dir, "credit_pages"))


def credit_key_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status per requested municipality: ok, empty or failed."""
    return credit.key_status(read_table(spark, data_dir, "credit_pages"))


def credit_failed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages that failed, with their HTTP status."""
    return credit.failed_pages(read_table(spark, data_dir, "credit_pages"))


def credit_monthly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit amount, area and record count per municipality and month."""
    records = credit.credit_records(read_table(spark, data_dir, "credit_pages"))
    return credit.credit_monthly_totals(records).select("cod_ibge", "month", "credit", "area", "records")


def crop_sheet_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Production sheet rows with merged municipality and crop cells filled down."""
    return crops.complete_crop_sheet(read_table(spark, data_dir, "crop_production"))


def crop_sequence_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crops of the production sheet in sheet order without consecutive repeats."""
    return crops.crop_sequence_runs(read_table(spark, data_dir, "crop_production"))


def regional_price_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """One mean price per commodity, state and month."""
    return crops.price_months(read_table(spark, data_dir, "crop_prices")).select(
        "commodity", "uf", "month", "preco", "quotes"
    )


def indicator_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed value per feed, measure and month; unparseable dates set aside."""
    return parse_indicator_feed(read_table(spark, data_dir, "indicator_feed")).select(
        "feed", "measure", "month", "value", "line_no"
    )


def _resolved_current_lines(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    lines = current_lines(read_table(spark, data_dir, "invoice_lines"), columns=columns)
    return resolve_places(lines, read_table(spark, data_dir, "place_aliases"), read_table(spark, data_dir, "gazetteer"))


def main_crops_per_municipality(spark: SparkSession, data_dir: str, cover: float = 90.0) -> DataFrame:
    """Fewest crops, by mean share of area, covering more than ``cover`` percent per selling municipality.

    A municipality whose crops never pass the mark keeps all of them.
    """
    sheet = crops.complete_crop_sheet(read_table(spark, data_dir, "crop_production"))
    inv = read_table(spark, data_dir, "invoice_lines").select("xmun").where("xmun is not null").distinct()
    selling = resolve_places(inv, read_table(spark, data_dir, "place_aliases"), read_table(spark, data_dir, "gazetteer"))
    codes = selling.where(F.col("cod_ibge").isNotNull()).select("cod_ibge").distinct()
    kept = sheet.where(F.col("quant_produzida_t").isNotNull()).join(codes, "cod_ibge", "left_semi")
    shares = kept.groupBy("municipio", "produto").agg(F.avg("percentual_utilizado").alias("share"))
    return shortest_cover(shares, "municipio", "produto", "share", cover).select(
        "municipio", "produto", "rank", "share", "cumulative"
    )


def state_month_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly quantity per state, with each municipality's monthly credit counted once.

    Sales are first reduced to (state, month, municipality); credit totals are
    joined at that grain, so a municipality's credit is never multiplied by its
    number of sales lines.
    """
    lines = _resolved_current_lines(spark, data_dir, columns=["ano", "mes", "xmun", "qcom"])
    lines = lines.withColumn("month", month_from_parts("ano", "mes")).where(
        F.col("month").isNotNull() & F.col("cod_ibge").isNotNull() & F.col("uf_oficial").isNotNull()
    )
    per_mun = lines.groupBy(F.col("uf_oficial").alias("uf"), "month", "cod_ibge").agg(sum_or_zero("qcom").alias("qty"))
    totals = credit.credit_monthly_totals(credit.credit_records(read_table(spark, data_dir, "credit_pages")))
    per_mun = per_mun.join(totals.select("cod_ibge", "month", "credit"), ["cod_ibge", "month"], "left")
    return per_mun.groupBy("uf", "month").agg(
        F.sum("qty").alias("qty"),
        F.count("*").alias("municipalities"),
        F.sum("credit").alias("credit"),
    )


def regional_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current invoice lines with resolved place, monthly credit and five regional crop prices."""
    lines = _resolved_current_lines(
        spark, data_dir, columns=["ano", "mes", "cod", "codfil", "xmun", "tipo", "qcom"]
    ).withColumn("data", month_from_parts("ano", "mes"))
    records = credit.credit_records(read_table(spark, data_dir, "credit_pages"))
    totals = (
        records.withColumn("data", month_from_parts("AnoEmissao", "MesEmissao"))
        .where(F.col("data").isNotNull())
        .groupBy(F.col("codIbge").alias("cod_ibge"), "data")
        .agg(F.sum("VlCusteio").alias("VlCusteio"), F.sum("AreaCusteio").alias("AreCusteio"))
    )
    prices = crops.price_columns(crops.price_months(read_table(spark, data_dir, "crop_prices"))).withColumnRenamed(
        "uf", "uf_oficial"
    ).withColumnRenamed("month", "data")
    out = lines.join(totals, ["cod_ibge", "data"], "left").join(prices, ["uf_oficial", "data"], "left")
    return out.select(
        "line_id", "ano", "mes", "cod", "codfil", "xmun", "tipo", "qcom",
        "nome_correto", "cod_ibge", "nome_oficial", "uf_oficial", "data",
        "VlCusteio", "AreCusteio",
        "preco_feijao", "preco_laranja", "preco_trigo", "preco_soja", "preco_milho",
    )


def regional_enrichment_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build, write and return the table ``enriched_sales``."""
    return save_output(regional_enrichment(spark, data_dir), "enriched_sales", output_dir)


def crop_market_gap_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per municipality, each commodity's share of the area grown minus its share of the value sold.

    Writes and returns the table ``crop_market_gap`` with five rows for every municipality that has sales and crops.
    """
    lines = _resolved_current_lines(spark, data_dir, columns=["xmun", "xprod", "qcom", "vuncom"])
    value = F.coalesce(F.col("qcom") * F.col("vuncom"), F.lit(0.0))
    sales = lines.groupBy("cod_ibge", commodity_of("xprod").alias("commodity")).agg(F.sum(value).alias("sold"))
    sheet = crops.complete_crop_sheet(read_table(spark, data_dir, "crop_production")).where("quant_produzida_t IS NOT NULL")
    grown = sheet.groupBy("cod_ibge", commodity_of("produto").alias("commodity")).agg(F.sum("percentual_utilizado").alias("area"))
    known = "cod_ibge IS NOT NULL AND commodity IS NOT NULL"
    amounts = sales.where(known).join(grown.where(known), ["cod_ibge", "commodity"], "full")
    rules = [label for _, label in COMMODITY_RULES]
    amount = lambda c, name: F.coalesce(F.sum(F.when(F.col("commodity") == name, F.col(c))), F.lit(0.0))
    rows = F.array(*[F.struct(F.lit(name).alias("commodity"), amount("area", name).alias("area"), amount("sold", name).alias("sold")) for name in rules])
    municipal = amounts.groupBy("cod_ibge").agg(F.sum("area").alias("all_area"), F.sum("sold").alias("all_sold"), rows.alias("rows"))
    both = municipal.where("all_area IS NOT NULL AND all_sold IS NOT NULL").select("cod_ibge", "all_area", "all_sold", F.explode("rows").alias("row"))
    share = lambda c: F.when(F.col(f"all_{c}") > 0, F.col(f"row.{c}") / F.col(f"all_{c}"))
    shares = both.select("cod_ibge", "row.commodity", share("area").alias("area_share"), share("sold").alias("sales_share"))
    return save_output(shares.withColumn("gap", F.col("area_share") - F.col("sales_share")), "crop_market_gap", output_dir)


def indicator_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator feed lines whose date does not parse, set aside with their text."""
    from messis.sources.indicators import quarantined_lines

    return quarantined_lines(read_table(spark, data_dir, "indicator_feed"))


def indicator_repeated_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Months given on more than one line of a feed, with the line numbers."""
    from messis.sources.indicators import repeated_months

    return repeated_months(read_table(spark, data_dir, "indicator_feed"))
