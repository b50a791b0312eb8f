"""Monthly economic indicator files, stored as raw text lines.

Each feed line carries a date text (ISO or day-first, padded or not, month-start
or month-end) and a decimal-comma value. Parsing is done with built-in
expressions; lines whose date does not parse (footers) are set aside.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from messis.functions.dates import month_of_text
from messis.functions.numbers import parse_locale_number

# Measures published in more than one feed, and the feed each is taken from.
PREFERRED_FEED = {
    "paridade_compra_salario": "rendimento_real_medio_mensal.csv",
    "renda_nacional_disponivel_mi": "rendimento_real_medio_mensal.csv",
}


def _typed(feed_lines: DataFrame) -> DataFrame:
    return feed_lines.select(
        "feed",
        "measure",
        "line_no",
        "data",
        "valor",
        month_of_text("data").alias("month"),
        parse_locale_number("valor").alias("value"),
    )


def parse_indicator_feed(feed_lines: DataFrame) -> DataFrame:
    """One typed value per (feed, measure, month).

    A month given on several lines of a feed keeps the line with the largest
    ``line_no``. Output: feed, measure, month, value, line_no.
    """
    typed = _typed(feed_lines).where(F.col("month").isNotNull())
    latest = typed.groupBy("feed", "measure", "month").agg(
        F.max(F.struct("line_no", "value")).alias("_l")
    )
    return latest.select(
        "feed", "measure", "month", F.col("_l.value").alias("value"), F.col("_l.line_no").alias("line_no")
    )


def quarantined_lines(feed_lines: DataFrame) -> DataFrame:
    """Feed lines whose date text does not parse (footers, prose)."""
    return _typed(feed_lines).where(F.col("month").isNull()).select("feed", "line_no", "measure", "data", "valor")


def repeated_months(feed_lines: DataFrame) -> DataFrame:
    """Months given on more than one line of a feed, with the lines involved."""
    typed = _typed(feed_lines).where(F.col("month").isNotNull())
    return (
        typed.groupBy("feed", "measure", "month")
        .agg(F.count("*").alias("lines"), F.sort_array(F.collect_list("line_no")).alias("line_nos"))
        .where(F.col("lines") > 1)
    )


def indicator_values(feed_lines: DataFrame, preferred_feed: dict[str, str] = PREFERRED_FEED) -> DataFrame:
    """Long table (measure, month, value) with one source feed per measure.

    A measure present in several feeds is taken from its preferred feed.
    The table is bounded by the calendar times the number of measures.
    """
    parsed = parse_indicator_feed(feed_lines)
    cond = None
    for measure, feed in preferred_feed.items():
        c = (F.col("measure") != F.lit(measure)) | (F.col("feed") == F.lit(feed))
        cond = c if cond is None else (cond & c)
    if cond is not None:
        parsed = parsed.where(cond)
    return parsed.select("measure", "month", "value")
