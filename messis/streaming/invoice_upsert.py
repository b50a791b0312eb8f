"""Monthly branch-product totals over a stream of invoice lines, kept in a table on disk.

The stream's state holds the versions of every line by line_id. When a batch brings a newer version, the quantity that
the line counted with before is taken from its old key and the new one is added to its key, so a batch costs what
it touches, whatever has been read before, and late lines and corrections need no special treatment.

The totals table is stored by month. A batch writes new copies of the months it touches and then a list of which copy of each
month is valid. Readers follow the newest complete list, so a table is never seen half updated, and a batch that is run
again after a stop starts from the list before its own. Superseded copies stay until they are deleted by hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from messis.functions.dates import utc_month

KEYS = ["codfil", "cod", "month"]
TOTALS_SCHEMA = "codfil string, cod string, month date, qty decimal(38,12), lines bigint"
#: Quantities are summed as decimals, so that taking one away again leaves no rounding error behind.
QUANTITY = "decimal(38,12)"
VERSION = ["received_at", "codfil", "cod", "month", "qcom"]
STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _files(spark: SparkSession, path: str):
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def _is_dir(spark: SparkSession, path: str) -> bool:
    files, place = _files(spark, path)
    return files.exists(place) and files.getFileStatus(place).isDirectory()


def _valid_copies(spark: SparkSession, table_dir: str, before: int | None = None) -> dict[str, int]:
    """Which batch wrote the valid copy of each month, by the newest complete list (of batches before ``before``)."""
    files, place = _files(spark, f"{table_dir}/versions")
    if not files.exists(place):
        return {}
    ids = [int(entry.getPath().getName()) for entry in files.listStatus(place)]
    for batch_id in sorted(ids, reverse=True):
        path = f"{table_dir}/versions/{batch_id}"
        if (before is None or batch_id < before) and files.exists(_files(spark, f"{path}/_SUCCESS")[1]):
            return {r.month: r.batch for r in spark.read.schema("month string, batch int").json(path).collect()}
    return {}


def _read_months(spark: SparkSession, table_dir: str, copies: dict[str, int]) -> DataFrame:
    paths = [f"{table_dir}/data/{batch}/part={month}" for month, batch in sorted(copies.items())]
    return spark.read.schema(TOTALS_SCHEMA).parquet(*paths) if paths else spark.createDataFrame([], TOTALS_SCHEMA)


def read_totals(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current totals (codfil, cod, month, qty, lines)."""
    table_dir = table_dir.rstrip("/")
    totals = _read_months(spark, table_dir, _valid_copies(spark, table_dir))
    return totals.withColumn("qty", F.col("qty").cast("double"))


def merge_totals(totals: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``changes`` to ``totals`` by key; keys of either table are kept as long as they have lines."""
    merged = totals.unionByName(changes).groupBy(*KEYS).agg(F.sum("qty").cast(QUANTITY).alias("qty"), F.sum("lines").alias("lines"))
    return merged.where("lines > 0")


def line_versions(lines: DataFrame) -> DataFrame:
    """Streaming state: per line_id all its versions, each with the time of the batch that brought it."""
    quantity = F.col("qcom").try_cast(QUANTITY)
    version = F.struct(*[quantity.alias("qcom") if c == "qcom" else utc_month("dh_emi").alias("month") if c == "month" else F.col(c) for c in VERSION])
    rows = lines.select("line_id", version.alias("version"), F.current_timestamp().alias("since"))
    return rows.groupBy("line_id").agg(F.collect_set(F.struct("version", "since")).alias("seen"))


def total_changes(versions: DataFrame) -> DataFrame:
    """What the newest batch changes in the totals: lines leave the key of their last version and join that of their new one."""
    batch = F.array_max(F.transform("seen", lambda x: x["since"]))
    newest = lambda seen: F.array_max(F.transform(seen, lambda x: x["version"]))
    both = versions.select(newest(F.col("seen")).alias("new"), newest(F.filter("seen", lambda x: x["since"] < batch)).alias("old"))
    moved = both.where(~F.col("new").eqNullSafe(F.col("old")))
    signed = F.array(F.struct("new.*", F.lit(1).alias("sign")), F.struct("old.*", F.when(F.col("old").isNotNull(), -1).alias("sign")))
    rows = moved.select(F.explode(signed).alias("row")).select("row.*").where("sign IS NOT NULL")
    quantity = F.coalesce(F.sum(F.when(F.col("sign") > 0, F.col("qcom")).otherwise(-F.col("qcom"))), F.lit(0)).cast(QUANTITY)
    return rows.groupBy(*KEYS).agg(quantity.alias("qty"), F.sum("sign").cast("bigint").alias("lines"))


def _write_batch(table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        total_changes(batch).write.mode("overwrite").parquet(f"{table_dir}/changes/{batch_id}")
        changes = spark.read.schema(TOTALS_SCHEMA).parquet(f"{table_dir}/changes/{batch_id}")
        part = F.coalesce(F.col("month").cast("string"), F.lit("none")).alias("part")
        touched = {r.part for r in changes.select(part).distinct().collect()}
        copies = _valid_copies(spark, table_dir, before=batch_id)
        merged = merge_totals(_read_months(spark, table_dir, {m: b for m, b in copies.items() if m in touched}), changes)
        path = f"{table_dir}/data/{batch_id}"
        merged.select("*", part).write.mode("overwrite").partitionBy("part").parquet(path)
        files, place = _files(spark, path)
        written = {entry.getPath().getName().removeprefix("part=") for entry in files.listStatus(place) if entry.isDirectory()}
        valid = {m: b for m, b in copies.items() if m not in touched} | dict.fromkeys(written, batch_id)
        spark.createDataFrame(list(valid.items()), "month string, batch int").coalesce(1).write.mode("overwrite").json(f"{table_dir}/versions/{batch_id}")

    return write


def run_monthly_upsert(spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str,
                       schema=None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Process every invoice file in ``source_dir`` the checkpoint has not seen, then return the totals.

    Runs with ``availableNow``, so it stops when the source is drained; calling
    it again after new files land (or after an interruption) resumes from the
    last committed batch. The line versions are kept in RocksDB, so they need not fit into memory.
    """
    table_dir = table_dir.rstrip("/")
    if schema is None:
        schema = spark.read.parquet(source_dir).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, source_dir):
        stream = reader.parquet(source_dir)
    else:
        # a single file is read through a one-file glob, which the file stream source accepts
        path = source_dir.rstrip("/")
        stream = reader.parquet(path[:-1] + "[" + path[-1] + "]")
    store = spark.conf.get(STORE, None)
    spark.conf.set(STORE, ROCKSDB)
    try:
        query = (
            line_versions(stream).writeStream.outputMode("update").foreachBatch(_write_batch(table_dir))
            .option("checkpointLocation", checkpoint_dir)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    finally:
        spark.conf.set(STORE, store) if store else spark.conf.unset(STORE)
    return read_totals(spark, table_dir)
