"""Customer-order cleaning: raw text exports to a validated, standardised, de-duplicated register.

Stages (one narrow stage for trimming, flags and parsing; one aggregation shuffle for the
keep-first de-duplication; one range shuffle for the register position):

1. ``trim_cells``       -- strip Unicode whitespace from every text cell, blank becomes NULL.
2. ``flag_junk``        -- a row without a name or with an invalid e-mail is junk.
3. ``standardize``      -- e-mail, date, amount, phone, tax ID and city to clean values.
4. ``dedupe_keep_first``-- one row per (email, order_date, amount), lowest ``row_id`` wins.
5. ``clean_register``   -- the kept rows with their sorted position.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tessera.context import store_table
from tessera.functions.parsing import standardize_amount, standardize_date
from tessera.functions.text import (
    email_is_valid,
    format_money,
    normalize_email,
    normalize_phone,
    normalize_tax_id,
    title_case,
    trim_unicode,
)
from tessera.operators.ranking import global_position, keep_first
from tessera.sources import load, scan_numbered_csv, sink_report

ORDER_COLUMNS = ["full_name", "email", "phone", "city", "tax_id", "order_date", "amount"]
DEDUP_KEYS = ["email", "order_date", "amount"]
REGISTER_COLUMNS = ["row_id", "full_name", "email", "phone", "city", "tax_id", "order_date", "amount"]


def trim_cells(df: DataFrame) -> DataFrame:
    """Every string column loses leading and trailing Unicode whitespace; blank becomes NULL."""
    return df.select(
        *[trim_unicode(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
          for f in df.schema.fields]
    )


def flag_junk(trimmed: DataFrame) -> DataFrame:
    """Add ``is_junk`` and ``reason`` (``missing_name`` first, then ``bad_email``)."""
    name_missing = F.col("full_name").isNull()
    bad_email = ~email_is_valid(F.lower(F.col("email")))
    return trimmed.withColumns(
        {
            "is_junk": name_missing | bad_email,
            "reason": F.when(name_missing, "missing_name").when(bad_email, "bad_email"),
        }
    )


def standardize(trimmed: DataFrame) -> DataFrame:
    """Parse and normalise the order fields of trimmed rows (``full_name`` is kept as trimmed)."""
    return trimmed.withColumns(
        {
            "email": normalize_email(F.col("email")),
            "order_date": standardize_date(F.col("order_date")),
            "amount": standardize_amount(F.col("amount")),
            "phone": normalize_phone(F.col("phone")),
            "tax_id": normalize_tax_id(F.col("tax_id")),
            "city": title_case(F.col("city")),
        }
    )


def valid_orders(raw: DataFrame) -> DataFrame:
    """Non-junk rows, standardised; one narrow stage from the scan."""
    flagged = flag_junk(trim_cells(raw))
    return standardize(flagged.filter(~F.col("is_junk"))).select(*REGISTER_COLUMNS)


def dedupe_keep_first(orders: DataFrame, count_as: str | None = None) -> DataFrame:
    """One row per (email, order_date, amount), NULL equal to NULL, lowest ``row_id`` kept."""
    return keep_first(orders, DEDUP_KEYS, "row_id", count_as=count_as)


def register_position(register: DataFrame) -> DataFrame:
    """Position by order_date ascending (missing last), then full_name by code point, then row_id."""
    order = [F.col("order_date").asc_nulls_last(), F.col("full_name").asc_nulls_first(), F.col("row_id").asc()]
    positioned = global_position(register, order, "position")
    return positioned.select("position", *REGISTER_COLUMNS)


def clean_register(raw: DataFrame) -> DataFrame:
    """The whole cleaning job's register, with its sorted position."""
    return register_position(dedupe_keep_first(valid_orders(raw)))


def cleaning_report(raw: DataFrame) -> DataFrame:
    """One-row change report: rows in, junk, duplicates, rows out, missing fields, amount stats."""
    flagged = flag_junk(trim_cells(raw))
    counts = flagged.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(F.col("is_junk")).alias("junk_removed"),
    )
    kept = dedupe_keep_first(standardize(flagged.filter(~F.col("is_junk"))).select(*REGISTER_COLUMNS))
    kept_stats = kept.agg(
        F.count(F.lit(1)).alias("rows_out"),
        F.count_if(F.col("order_date").isNull()).alias("missing_date"),
        F.count_if(F.col("amount").isNull()).alias("missing_amount"),
        F.count_if(F.col("phone").isNull()).alias("missing_phone"),
        F.count_if(F.col("tax_id").isNull()).alias("missing_tax_id"),
        F.sum("amount").alias("total"),
        F.count("amount").alias("amount_count"),
    )
    return counts.crossJoin(kept_stats).select(
        "rows_in",
        "junk_removed",
        (F.col("rows_in") - F.col("junk_removed") - F.col("rows_out")).alias("duplicates_removed"),
        "rows_out",
        "missing_date",
        "missing_amount",
        "missing_phone",
        "missing_tax_id",
        F.coalesce(F.col("total"), F.lit(0)).cast("decimal(18,2)").alias("amount_total"),
        "amount_count",
        F.coalesce(F.round(F.try_divide(F.col("total"), F.col("amount_count")), 2), F.lit(0))
        .cast("decimal(18,2)")
        .alias("amount_mean"),
    )


@dataclass(frozen=True)
class CleaningOutputs:
    register: DataFrame
    report: DataFrame


def clean_orders(raw: DataFrame, output: str | None = None) -> CleaningOutputs:
    """Run the cleaning job; with ``output`` also write the register and report (replacing)."""
    result = CleaningOutputs(clean_register(raw), cleaning_report(raw))
    if output:
        sink_report({"register": result.register, "change_report": result.report}, output)
    return result


#: Header of the delimited order exports and the register columns that its cells go to.
EXPORT_HEADER = {
    "imie i nazwisko": "full_name",
    "email": "email",
    "telefon": "phone",
    "miasto": "city",
    "NIP": "tax_id",
    "data zamowienia": "order_date",
    "kwota": "amount",
}


def clean_export_files(spark: SparkSession, path: str, output: str, header: Mapping[str, str] = EXPORT_HEADER, name: Column | None = None) -> DataFrame:
    """The cleaning job from delimited export files to the written register, which is returned.

    Rows go by (``file_name``, ``line_no``), their place in storage, where ``clean_orders`` has
    ``row_id``. ``header`` maps the files' own column names; see ``scan_numbered_csv`` for ``name``.
    Register and change report replace earlier output.
    """
    place = F.struct("file_name", "line_no").alias("row_id")
    rows = store_table(scan_numbered_csv(spark, path, header, name=name).select(place, *ORDER_COLUMNS))
    clean_orders(rows, output)
    register = spark.read.parquet(f"{output}/register")
    return register.select("position", "row_id.file_name", "row_id.line_no", *ORDER_COLUMNS)


# ---- jobs over a data folder: (spark, root) -> DataFrame -------------------------------------


def _exports(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "order_exports")


def run_clean_order_register(spark: SparkSession, root: str) -> DataFrame:
    """Clean register of all order exports under ``root``."""
    return clean_register(_exports(spark, root))


def run_order_cleaning_report(spark: SparkSession, root: str) -> DataFrame:
    """One-row change report of the cleaning job."""
    return cleaning_report(_exports(spark, root))


def run_trim_export_cells(spark: SparkSession, root: str) -> DataFrame:
    """Order exports with every text cell trimmed."""
    return trim_cells(_exports(spark, root))


def run_flag_junk_orders(spark: SparkSession, root: str) -> DataFrame:
    """Junk flag and reason of every raw order row."""
    return flag_junk(trim_cells(_exports(spark, root))).select("row_id", "is_junk", "reason")


def run_standardize_order_dates(spark: SparkSession, root: str) -> DataFrame:
    """Order date of every row read from its written notation."""
    return _exports(spark, root).select("row_id", standardize_date(F.col("order_date")).alias("order_date"))


def run_standardize_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Order amount of every row as exact money."""
    return _exports(spark, root).select("row_id", standardize_amount(F.col("amount")).alias("amount"))


def run_normalize_phones(spark: SparkSession, root: str) -> DataFrame:
    """Phone of every row in +48 form."""
    return _exports(spark, root).select("row_id", normalize_phone(F.col("phone")).alias("phone"))


def run_normalize_tax_ids(spark: SparkSession, root: str) -> DataFrame:
    """Tax ID of every row as ten bare digits."""
    return _exports(spark, root).select("row_id", normalize_tax_id(F.col("tax_id")).alias("tax_id"))


def run_title_case_cities(spark: SparkSession, root: str) -> DataFrame:
    """City of every row in title case."""
    return _exports(spark, root).select("row_id", title_case(F.col("city")).alias("city"))


def run_dedupe_orders_keep_first(spark: SparkSession, root: str) -> DataFrame:
    """First row of each (email, date, amount) group among valid orders, with the group size."""
    kept = dedupe_keep_first(valid_orders(_exports(spark, root)), count_as="copies")
    return kept.select("row_id", "email", "order_date", "amount", "copies")


def run_format_money_labels(spark: SparkSession, root: str) -> DataFrame:
    """Polish money label of every parseable order amount."""
    amounts = _exports(spark, root).select("row_id", standardize_amount(F.col("amount")).alias("amount"))
    return amounts.filter(F.col("amount").isNotNull()).select("row_id", format_money(F.col("amount")).alias("label"))


# Reference SQL (DuckDB dialect) stating what the queries return. ``_WS`` is Unicode whitespace.

_WS = r"[\s\x{0B}\x{85}\p{Z}]"


def _trim_sql(col: str) -> str:
    return f"nullif(regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g'), '')"


TRIM_EXPORT_CELLS_SQL = f"""
SELECT row_id, {_trim_sql('file_name')} AS file_name, {_trim_sql('full_name')} AS full_name, {_trim_sql('email')} AS email,
       {_trim_sql('phone')} AS phone, {_trim_sql('city')} AS city, {_trim_sql('tax_id')} AS tax_id,
       {_trim_sql('order_date')} AS order_date, {_trim_sql('amount')} AS amount
FROM order_exports
"""

FLAG_JUNK_ORDERS_SQL = f"""
WITH t AS (SELECT row_id, {_trim_sql('full_name')} AS n, lower({_trim_sql('email')}) AS e FROM order_exports),
f AS (SELECT row_id, n IS NULL AS missing,
             NOT coalesce(regexp_full_match(e, '[^@\\s\\x{{0B}}\\x{{85}}\\p{{Z}}]+@[^@\\s\\x{{0B}}\\x{{85}}\\p{{Z}}]+\\.[A-Za-z]{{2,}}'), false) AS bad
      FROM t)
SELECT row_id, missing OR bad AS is_junk,
       CASE WHEN missing THEN 'missing_name' WHEN bad THEN 'bad_email' END AS reason
FROM f
"""

NORMALIZE_PHONES_SQL = """
WITH d AS (SELECT row_id, regexp_replace(coalesce(phone, ''), '[^0-9]', '', 'g') AS digits FROM order_exports),
n AS (SELECT row_id, CASE WHEN starts_with(digits, '48') THEN substr(digits, 3) ELSE digits END AS national FROM d)
SELECT row_id, CASE WHEN length(national) = 9 THEN '+48' || national END AS phone FROM n
"""

NORMALIZE_TAX_IDS_SQL = """
WITH d AS (SELECT row_id, regexp_replace(coalesce(tax_id, ''), '[^0-9]', '', 'g') AS digits FROM order_exports)
SELECT row_id, CASE WHEN length(digits) = 10 THEN digits END AS tax_id FROM d
"""

STANDARDIZE_AMOUNTS_SQL = f"""
WITH a AS (SELECT row_id, replace(replace(regexp_replace(lower({_trim_sql('amount')}), 'zł|pln', '', 'g'), chr(160), ' '), ' ', '') AS s
           FROM order_exports),
b AS (SELECT row_id, replace(CASE WHEN contains(s, ',') AND contains(s, '.') THEN replace(s, '.', '') ELSE s END, ',', '.') AS s FROM a)
SELECT row_id,
       CASE WHEN regexp_full_match(s, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
            THEN round(TRY_CAST(s AS DECIMAL(38,10)), 2)::DECIMAL(18,2) END AS amount
FROM b
"""
