"""Electronic-invoice lines: current versions of re-delivered and corrected lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from messis.functions.dates import utc_date, utc_month

#: Lines that one task sorts to find the latest versions, on average; larger tables are dealt to more tasks.
LINES_PER_TASK = 1_000_000


def current_lines(invoices: DataFrame, key: str = "line_id", version: str = "received_at",
                  columns: list[str] | None = None) -> DataFrame:
    """One row per line: the version with the greatest ``received_at``.

    Exact re-deliveries collapse and a correction replaces the earlier version.
    Rows equal in (line_id, received_at) are identical, so the latest version
    is unique. This is a single aggregation by line id. The versions are sorted
    by line, so a table too large for the session's shuffle partitions is dealt
    to as many tasks as it needs, and a task's memory doesn't grow with the table.
    The result is idempotent: applying it to its own output changes nothing.
    ``columns`` keeps only the columns a caller needs, so the scan and the
    shuffle carry nothing else.
    """
    if columns is not None:
        keep = [key, version] + [c for c in columns if c not in (key, version)]
        invoices = invoices.select(*keep)
    others = [c for c in invoices.columns if c not in (key, version)]
    tasks = -(-invoices.count() // LINES_PER_TASK)
    if tasks > int(invoices.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        invoices = invoices.repartition(tasks, key)
    latest = invoices.groupBy(key).agg(F.max(F.struct(version, *others)).alias("_v"))
    return latest.select(*[F.col(key) if c == key else F.col(f"_v.{c}").alias(c) for c in invoices.columns])


def with_utc_calendar(lines: DataFrame, ts: str = "dh_emi") -> DataFrame:
    """Add the UTC emission date ``ds`` and month ``month`` of each line."""
    return lines.withColumn("ds", utc_date(ts)).withColumn("month", utc_month(ts))


def merge_current(target: DataFrame, updates: DataFrame, key: str = "line_id", version: str = "received_at") -> DataFrame:
    """Upsert ``updates`` into a current-lines table: the newest version of each key wins."""
    return current_lines(target.unionByName(updates), key=key, version=version)
