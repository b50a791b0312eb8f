"""Raw pages of the paged rural-credit service.

Each fetched page is one row: request key, attempt, page number, HTTP status and
the JSON body ``{"value": [records], "@odata.nextLink" | "odata.nextLink": url}``.
An attempt is complete when its pages 1..n all have status 200 and page n has
no next link; each key's highest complete attempt is the accepted one.
Parsing uses ``from_json`` with an explicit schema, so it stays in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from messis.functions.dates import month_from_parts

TEXT_FIELDS = [
    "codIbge",
    "Municipio",
    "nomeProduto",
    "cdPrograma",
    "cdSubPrograma",
    "cdFonteRecurso",
    "cdTipoSeguro",
    "cdEstado",
    "cdProduto",
    "codCadMu",
    "Atividade",
    "cdModalidade",
]

RECORD_SCHEMA = T.StructType(
    [T.StructField(name, T.StringType()) for name in TEXT_FIELDS]
    + [
        T.StructField("AnoEmissao", T.StringType()),
        T.StructField("MesEmissao", T.StringType()),
        T.StructField("VlCusteio", T.StringType()),
        T.StructField("AreaCusteio", T.StringType()),
    ]
)

PAGE_SCHEMA = T.StructType(
    [
        T.StructField("value", T.ArrayType(RECORD_SCHEMA)),
        T.StructField("@odata.nextLink", T.StringType()),
        T.StructField("odata.nextLink", T.StringType()),
    ]
)

RECORD_COLUMNS = [
    "request_key",
    "page_no",
    "codIbge",
    "Municipio",
    "nomeProduto",
    "AnoEmissao",
    "MesEmissao",
    "VlCusteio",
    "AreaCusteio",
    "cdPrograma",
    "cdSubPrograma",
    "cdFonteRecurso",
    "cdTipoSeguro",
    "cdEstado",
    "cdProduto",
    "codCadMu",
    "Atividade",
    "cdModalidade",
]


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each page body; adds ``parsed`` (struct) and ``has_next`` (boolean)."""
    parsed = F.from_json(F.col("body"), PAGE_SCHEMA)
    return pages.withColumn("parsed", parsed).withColumn(
        "has_next",
        F.coalesce(
            F.col("parsed").getField("@odata.nextLink").isNotNull()
            | F.col("parsed").getField("odata.nextLink").isNotNull(),
            F.lit(False),
        ),
    )


def attempt_summary(pages: DataFrame) -> DataFrame:
    """Per (request_key, attempt): page count, completeness and record count."""
    p = parse_pages(pages).dropDuplicates(["request_key", "attempt", "page_no"])
    return p.groupBy("request_key", "attempt").agg(
        F.count("*").alias("pages"),
        F.min("page_no").alias("first_page"),
        F.max("page_no").alias("last_page"),
        F.count_if(F.col("http_status") != 200).alias("failed_pages"),
        F.max_by(F.col("has_next"), F.col("page_no")).alias("last_has_next"),
        F.sum(F.coalesce(F.size(F.col("parsed.value")), F.lit(0))).alias("records"),
    ).withColumn(
        "complete",
        (F.col("failed_pages") == 0)
        & (F.col("first_page") == 1)
        & (F.col("last_page") == F.col("pages"))
        & ~F.col("last_has_next"),
    )


def accepted_attempts(pages: DataFrame) -> DataFrame:
    """(request_key, attempt) of each key's highest complete attempt."""
    return (
        attempt_summary(pages)
        .where("complete")
        .groupBy("request_key")
        .agg(F.max("attempt").alias("attempt"))
    )


def credit_records(pages: DataFrame) -> DataFrame:
    """Typed credit records of every key's accepted attempt, not deduplicated."""
    accepted = accepted_attempts(pages)
    p = parse_pages(pages.join(accepted, ["request_key", "attempt"], "left_semi"))
    p = p.dropDuplicates(["request_key", "attempt", "page_no"])
    rec = p.select("request_key", "page_no", F.explode(F.col("parsed.value")).alias("r"))
    return rec.select(
        "request_key",
        "page_no",
        *[F.col(f"r.{f}").alias(f) for f in ("codIbge", "Municipio", "nomeProduto")],
        F.col("r.AnoEmissao").try_cast("double").cast("int").alias("AnoEmissao"),
        F.col("r.MesEmissao").try_cast("double").cast("int").alias("MesEmissao"),
        F.col("r.VlCusteio").try_cast("double").alias("VlCusteio"),
        F.col("r.AreaCusteio").try_cast("double").alias("AreaCusteio"),
        *[F.col(f"r.{f}").alias(f) for f in TEXT_FIELDS if f not in ("codIbge", "Municipio", "nomeProduto")],
    ).select(*RECORD_COLUMNS)


def key_status(pages: DataFrame) -> DataFrame:
    """Status per requested key: 'ok', 'empty' (accepted with no records) or 'failed'."""
    summary = attempt_summary(pages)
    best = (
        summary.where("complete")
        .groupBy("request_key")
        .agg(F.max_by("records", "attempt").alias("records"), F.max("attempt").alias("attempt"))
    )
    keys = summary.groupBy("request_key").agg(F.max("attempt").alias("attempts"))
    return keys.join(best, "request_key", "left").select(
        "request_key",
        "attempts",
        F.col("attempt").alias("accepted_attempt"),
        F.coalesce("records", F.lit(0)).cast("bigint").alias("records"),
        F.when(F.col("attempt").isNull(), "failed")
        .when(F.col("records") > 0, "ok")
        .otherwise("empty")
        .alias("status"),
    )


def failed_pages(pages: DataFrame) -> DataFrame:
    """Pages fetched with a non-200 status, kept apart with their status and body."""
    return pages.where(F.col("http_status") != 200).select(
        "request_key", "attempt", "page_no", "fetched_at", "http_status", "body"
    )


def credit_monthly_totals(records: DataFrame) -> DataFrame:
    """Credit amount, area and record count per (municipality code, month)."""
    month = month_from_parts("AnoEmissao", "MesEmissao")
    return (
        records.withColumn("month", month)
        .where(F.col("month").isNotNull())
        .groupBy(F.col("codIbge").alias("cod_ibge"), "month")
        .agg(
            F.sum("VlCusteio").alias("credit"),
            F.coalesce(F.sum("AreaCusteio"), F.lit(0.0)).alias("area"),
            F.count("*").alias("records"),
            F.sum("AreaCusteio").alias("area_or_null"),
        )
    )


def page_chain(pages: DataFrame) -> DataFrame:
    """Pages of every attempt in order with the link each page points to."""
    w = Window.partitionBy("request_key", "attempt").orderBy("page_no")
    return parse_pages(pages).select(
        "request_key",
        "attempt",
        "page_no",
        "http_status",
        F.coalesce(F.col("parsed").getField("@odata.nextLink"), F.col("parsed").getField("odata.nextLink")).alias(
            "next_link"
        ),
        F.lag("page_no").over(w).alias("previous_page"),
    )
