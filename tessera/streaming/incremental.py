"""Incremental jobs with Structured Streaming.

Every job reads its source as an unbounded file stream, keeps its state in a checkpoint under
the session's shared checkpoint folder, and writes each micro-batch with ``foreachBatch`` into a
folder named after the batch id. Writing batch ``N`` replaces folder ``N``, so a batch replayed
after a failure overwrites its own output instead of adding to it: together with the stream
checkpoint this gives exactly-once results across stops and restarts.

``read_*`` functions return the current result from those folders as a batch DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tessera.context import job_state_dir
from tessera.functions.text import month_start
from tessera.plans.cleaning import REGISTER_COLUMNS, dedupe_keep_first, flag_junk, standardize, trim_cells
from tessera.plans.invoices import REGISTER_COLUMNS as INVOICE_COLUMNS
from tessera.plans.invoices import extracted
from tessera.plans.reconciliation import RULES, StatusRules
from tessera.plans.sales import validate_sales_rows

MONEY = "decimal(18,2)"


def _is_folder(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, path: str, max_files: int | None = None) -> DataFrame:
    """A Parquet table as an unbounded stream with the table's own schema.

    A table stored as a folder is watched for new part files. A table stored as one file is
    watched in its folder for files of exactly that name.
    """
    schema: StructType = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if _is_folder(spark, path):
        return reader.parquet(path)
    folder, _, name = path.rstrip("/").rpartition("/")
    return reader.option("pathGlobFilter", name).parquet(folder)


def _batch_dir(base: str, batch_id: int) -> str:
    return f"{base}/batch={batch_id}"


def _run(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append", once: bool = True) -> None:
    """Run a stream until the available input is processed (``once``) or forever."""
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    if once:
        query.awaitTermination()


def _latest_snapshot(spark: SparkSession, base: str, schema: str) -> DataFrame:
    """Rows of the newest batch folder under ``base`` (empty when none was written).

    Only a folder that does not exist counts as empty; any other fault stops the run.
    """
    if not _is_folder(spark, base):
        return spark.createDataFrame([], schema)
    df = spark.read.schema(f"{schema}, batch bigint").parquet(base)
    newest = df.agg(F.max("batch").alias("batch"))
    return df.join(newest, "batch").drop("batch")


# ---- monthly sales ----------------------------------------------------------------------------


def sales_by_month_stream(spark: SparkSession, source: str, state: str, once: bool = True, max_files: int | None = None) -> None:
    """Keep monthly revenue and line counts of the sales export current.

    Aggregation state is one row per month (plus one for invalid rows), so ``complete`` output
    stays small; no row is ever dropped as late. Invalid rows are counted to a side table.
    """
    checked = validate_sales_rows(stream_table(spark, source, max_files))
    valid = F.col("error").isNull()
    agg = checked.groupBy(F.when(valid, month_start(F.col("order_date"))).alias("month"), valid.alias("valid")).agg(
        F.sum(F.when(valid, F.col("value"))).alias("revenue"), F.count(F.lit(1)).alias("lines")
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        batch.filter(F.col("valid")).select("month", F.col("revenue").cast(MONEY).alias("revenue"), "lines").write.mode(
            "overwrite"
        ).parquet(_batch_dir(f"{state}/months", batch_id))
        batch.filter(~F.col("valid")).select(F.col("lines").alias("rejected_rows")).write.mode("overwrite").parquet(
            _batch_dir(f"{state}/rejected", batch_id)
        )
        batch.unpersist()

    _run(agg, sink, f"{state}/checkpoint", "complete", once)


def read_sales_by_month(spark: SparkSession, state: str) -> DataFrame:
    return _latest_snapshot(spark, f"{state}/months", "month date, revenue decimal(18,2), lines bigint")


def run_sales_by_month_stream(spark: SparkSession, root: str) -> DataFrame:
    source = f"{root.rstrip('/')}/shop_orders.parquet"
    state = job_state_dir(spark, "sales_by_month", source)
    sales_by_month_stream(spark, source, state)
    return read_sales_by_month(spark, state)


# ---- payment revenue with late records --------------------------------------------------------


def payment_revenue_stream(
    spark: SparkSession, source: str, state: str, once: bool = True, max_files: int | None = None,
    rules: StatusRules = RULES,
) -> None:
    """Monthly succeeded and refunded sums over payment records arriving late and out of order.

    A payment id counts once, however late or often it is delivered. The state keeps every id and
    drops none by date: one payment with a mistyped future date would otherwise make all later
    ones count as late.
    """
    unique = stream_table(spark, source, max_files).dropDuplicates(["payment_id"])
    status = F.col("status")
    agg = unique.groupBy(month_start(F.col("paid_on")).alias("month")).agg(
        F.sum(F.when(status == rules.succeeded, F.col("amount"))).alias("revenue"),
        F.sum(F.when(status == rules.refunded, F.col("amount"))).alias("refunds"),
        F.count_if(status == rules.succeeded).alias("succeeded"),
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            "month",
            F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY).alias("revenue"),
            F.coalesce(F.col("refunds"), F.lit(0)).cast(MONEY).alias("refunds"),
            "succeeded",
        ).write.mode("overwrite").parquet(_batch_dir(f"{state}/months", batch_id))

    _run(agg, sink, f"{state}/checkpoint", "complete", once)


def read_payment_revenue(spark: SparkSession, state: str) -> DataFrame:
    snap = _latest_snapshot(spark, f"{state}/months", "month date, revenue decimal(18,2), refunds decimal(18,2), succeeded bigint")
    return snap.filter(F.col("succeeded") > 0).select("month", "revenue", "refunds")


def run_payment_revenue_stream(spark: SparkSession, root: str) -> DataFrame:
    source = f"{root.rstrip('/')}/payments.parquet"
    state = job_state_dir(spark, "payment_revenue", source)
    payment_revenue_stream(spark, source, state)
    return read_payment_revenue(spark, state)


# ---- reconciliation lists ---------------------------------------------------------------------


def reconciliation_stream(
    spark: SparkSession, bookings_src: str, payments_src: str, state: str, once: bool = True,
    max_files: int | None = None, rules: StatusRules = RULES,
) -> None:
    """Keep per-key paid/unpaid status of confirmed bookings and succeeded payments current.

    Both streams are reduced to ``(e-mail, month)`` keys. A streaming aggregation keeps, per
    key, how many confirmed bookings and succeeded payments exist (two counters per key), and
    every micro-batch writes the keys it changed; a late payment flips its key from unpaid to
    paid, which withdraws the booking from the list. The rows themselves go to an append-only
    log. No record is dropped for lateness: a payment weeks after its booking still counts.
    """
    books = stream_table(spark, bookings_src, max_files).filter(F.col("status") == rules.confirmed)
    pays = stream_table(spark, payments_src, max_files).filter(F.col("status") == rules.succeeded)
    book_rows = books.select(
        F.lit("unpaid_booking").alias("kind"), F.col("booking_id").alias("id"), F.col("start_date").alias("day"), "email",
        F.col("course").alias("detail"), F.col("price").alias("amount"), "client",
    )
    pay_rows = pays.select(
        F.lit("orphan_payment").alias("kind"), F.col("payment_id").alias("id"), F.col("paid_on").alias("day"), "email",
        F.col("description").alias("detail"), "amount", F.lit(None).cast("string").alias("client"),
    )
    rows = book_rows.unionByName(pay_rows).withColumns(
        {"_ek": F.coalesce(F.col("email"), F.lit("")), "_mk": month_start(F.col("day"))}
    )

    def log_rows(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_dir(f"{state}/rows", batch_id))

    status = rows.groupBy("_ek", "_mk").agg(
        F.count_if(F.col("kind") == "unpaid_booking").alias("bookings"), F.count_if(F.col("kind") == "orphan_payment").alias("payments")
    )

    def log_status(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_dir(f"{state}/status", batch_id))

    _run(rows, log_rows, f"{state}/checkpoint_rows", "append", once)
    _run(status, log_status, f"{state}/checkpoint_status", "update", once)


def read_reconciliation(spark: SparkSession, state: str) -> DataFrame:
    """Current unpaid bookings and orphan payments: logged rows whose key status makes them one."""
    status = spark.read.parquet(f"{state}/status")
    newest = status.groupBy("_ek", "_mk").agg(F.max("batch").alias("batch"))
    current = status.join(newest, ["_ek", "_mk", "batch"]).drop("batch")
    rows = spark.read.parquet(f"{state}/rows").drop("batch").dropDuplicates(["kind", "id"])
    joined = rows.join(current, ["_ek", "_mk"])
    keep = ((F.col("kind") == "unpaid_booking") & (F.col("payments") == 0)) | (
        (F.col("kind") == "orphan_payment") & (F.col("bookings") == 0)
    )
    return joined.filter(keep).select("kind", "id", "day", "email", "detail", "amount", "client")


def run_reconciliation_stream(spark: SparkSession, root: str) -> DataFrame:
    b = f"{root.rstrip('/')}/bookings.parquet"
    p = f"{root.rstrip('/')}/payments.parquet"
    state = job_state_dir(spark, "reconciliation", b, p)
    reconciliation_stream(spark, b, p, state)
    return read_reconciliation(spark, state)


# ---- invoice register -------------------------------------------------------------------------


def invoice_register_stream(spark: SparkSession, source: str, state: str, once: bool = True, max_files: int | None = None) -> None:
    """Extract each newly arriving invoice once into the invoice and line-item registers.

    Page-1 rows are extracted first (a narrow projection), so that only the short extracted rows
    are shuffled and not whole pages with all their words. The set of files already seen is streaming de-duplication state, so a repeated page 1 adds nothing, also
    after a restart.
    """
    pages = stream_table(spark, source, max_files).filter(F.col("page_no") == 1)
    fresh = extracted(pages).dropDuplicates(["file"])

    def sink(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        rows.select(*INVOICE_COLUMNS).write.mode("overwrite").parquet(_batch_dir(f"{state}/invoices", batch_id))
        rows.select("file", F.col("invoice_no").alias("invoice"), F.inline("items")).write.mode("overwrite").parquet(
            _batch_dir(f"{state}/line_items", batch_id)
        )
        rows.unpersist()

    _run(fresh, sink, f"{state}/checkpoint", "append", once)


def read_invoice_register(spark: SparkSession, state: str) -> DataFrame:
    return spark.read.parquet(f"{state}/invoices").select(*INVOICE_COLUMNS)


def run_invoice_register_stream(spark: SparkSession, root: str) -> DataFrame:
    source = f"{root.rstrip('/')}/invoice_docs.parquet"
    state = job_state_dir(spark, "invoice_register", source)
    invoice_register_stream(spark, source, state)
    return read_invoice_register(spark, state)


# ---- order register upsert -------------------------------------------------------------------


def merge_order_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state: str) -> None:
    """Clean one delivery of raw exports and merge it into the standing register by key.

    Merging keeps the first row of each key, so rows that arrive again change nothing, and a file
    may arrive in parts. Register version ``N`` is the merge of version ``N-1`` and the batch,
    written to its own folder; a replayed batch rewrites the same version. File names and change
    counts of each batch are logged beside it. Only a register that does not exist yet counts as
    empty; if it cannot be read, the run stops.
    """
    batch = batch.persist()
    flagged = flag_junk(trim_cells(batch))
    cleaned = dedupe_keep_first(standardize(flagged.filter(~F.col("is_junk"))).select(*REGISTER_COLUMNS))
    previous = cleaned.limit(0)
    if _is_folder(spark, f"{state}/register"):
        stored = StructType([*previous.schema.fields, StructField("version", LongType())])
        prior = spark.read.schema(stored).parquet(f"{state}/register").filter(F.col("version") < batch_id)
        newest = prior.agg(F.max("version").alias("version"))
        previous = prior.join(newest, "version").select(*REGISTER_COLUMNS)
    merged = dedupe_keep_first(previous.unionByName(cleaned))
    merged.write.mode("overwrite").parquet(f"{state}/register/version={batch_id}")
    batch.select("file_name").distinct().write.mode("overwrite").parquet(_batch_dir(f"{state}/files", batch_id))
    flagged.agg(
        F.count(F.lit(1)).alias("rows_in"), F.count_if(F.col("is_junk")).alias("junk")
    ).crossJoin(cleaned.agg(F.count(F.lit(1)).alias("kept_in_batch"))).write.mode("overwrite").parquet(
        _batch_dir(f"{state}/changes", batch_id)
    )
    batch.unpersist()


def order_register_upsert(spark: SparkSession, source: str, state: str, once: bool = True, max_files: int | None = None) -> None:
    """Merge every delivery of export files arriving at ``source`` into the register."""
    stream = stream_table(spark, source, max_files)

    def sink(batch: DataFrame, batch_id: int) -> None:
        merge_order_batch(spark, batch, batch_id, state)

    _run(stream, sink, f"{state}/checkpoint", "append", once)


def read_order_register(spark: SparkSession, state: str) -> DataFrame:
    reg = spark.read.parquet(f"{state}/register")
    newest = reg.agg(F.max("version").alias("version"))
    return reg.join(newest, "version").select(*REGISTER_COLUMNS)


def run_order_register_upsert(spark: SparkSession, root: str) -> DataFrame:
    source = f"{root.rstrip('/')}/order_exports.parquet"
    state = job_state_dir(spark, "order_register", source)
    order_register_upsert(spark, source, state)
    return read_order_register(spark, state)
