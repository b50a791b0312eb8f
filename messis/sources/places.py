"""Municipality names typed on invoices, resolved through aliases and a gazetteer."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_places(df: DataFrame, aliases: DataFrame, gazetteer: DataFrame, col: str = "xmun") -> DataFrame:
    """Attach nome_correto, cod_ibge, nome_oficial and uf_oficial to each row.

    The raw spelling is matched exactly as written to the alias list (exact
    copies of an alias count once), and the canonical name to the gazetteer.
    Unmatched parts stay null. Both lookup tables grow with the number of
    municipalities, not with sales, so Spark's size-checked broadcast applies.
    """
    alias = aliases.select(F.col("xmun").alias("_raw"), "nome_correto").dropDuplicates(["_raw"])
    gaz = gazetteer.select("nome_correto", "cod_ibge", "nome_oficial", "uf_oficial")
    out = df.join(alias, df[col] == alias["_raw"], "left").drop("_raw")
    return out.join(gaz, "nome_correto", "left")


def place_resolution(invoices: DataFrame, aliases: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """One row per distinct raw spelling with its line count, resolution and status.

    status: 'matched' (gazetteer row found), 'stale' (alias target in no
    gazetteer row) or 'unknown' (no alias).
    """
    spellings = invoices.where(F.col("xmun").isNotNull()).groupBy("xmun").agg(F.count("*").alias("lines"))
    alias = aliases.select(F.col("xmun").alias("_raw"), "nome_correto").dropDuplicates(["_raw"])
    gaz = gazetteer.select(F.col("nome_correto").alias("_canon"), "cod_ibge", "nome_oficial", "uf_oficial")
    out = spellings.join(alias, spellings["xmun"] == alias["_raw"], "left").drop("_raw")
    out = out.join(gaz, out["nome_correto"] == gaz["_canon"], "left")
    status = (
        F.when(F.col("_canon").isNotNull(), "matched")
        .when(F.col("nome_correto").isNotNull(), "stale")
        .otherwise("unknown")
    )
    return out.select(
        "xmun", "lines", "nome_correto", "cod_ibge", "nome_oficial", "uf_oficial", status.alias("status")
    )
