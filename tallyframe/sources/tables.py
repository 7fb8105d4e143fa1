"""Source tables: declared schemas and Parquet scans.

Every scan names its schema, so Spark never infers types and a projection only
reads the columns a job needs (column pruning reaches the Parquet reader).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyframe.functions.expressions import DateLike, date_lit, to_datetime, ts_lit

_L, _S, _I = T.LongType(), T.StringType(), T.IntegerType()
_TS, _D, _B = T.TimestampNTZType(), T.DateType(), T.BooleanType()
_M = T.DecimalType(18, 2)


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "accounts": _schema(("account_id", _L), ("name", _S), ("company_id", _L), ("company_name", _S)),
    "sites": _schema(("site_id", _L), ("name", _S), ("account_id", _L), ("created_at", _TS)),
    "site_account_map": _schema(("site_id", _L), ("crm_account_id", _S), ("updated_at", _TS)),
    "inbound_transfers": _schema(
        ("inbound_stock_transfer_id", _L), ("site_id", _L), ("created_at", _TS),
        ("transfer_status", _S), ("synced_at", _TS)),
    "outbound_transfers": _schema(
        ("outbound_stock_transfer_id", _L), ("site_id", _L), ("created_at", _TS),
        ("status", _I), ("synced_at", _TS)),
    "work_orders": _schema(("work_order_id", _L), ("site_id", _L), ("created_at", _TS), ("synced_at", _TS)),
    "pallets": _schema(("pallet_id", _L), ("site_id", _L), ("created_at", _TS), ("synced_at", _TS)),
    "productions": _schema(
        ("production_id", _L), ("pallet_id", _L), ("created_at", _TS), ("quantity", _I), ("synced_at", _TS)),
    "shipments": _schema(
        ("shipment_id", _L), ("site_id", _L), ("created_at", _TS), ("shipped", _B), ("synced_at", _TS)),
    "receipts": _schema(
        ("receipt_id", _L), ("site_id", _L), ("created_at", _TS), ("status", _S), ("synced_at", _TS)),
    "opportunity": _schema(
        ("opportunity_id", _S), ("opportunity_name", _S), ("created_date", _D), ("close_date", _D),
        ("stage", _S), ("amount", _M), ("forecast_acv", _M), ("forecast_total_acv_backup", _M),
        ("existing_acv", _M), ("opportunity_owner", _S), ("owner_name", _S), ("owner_role", _S),
        ("owner_active", _B), ("account_id", _S), ("account_function_type", _S),
        ("opportunity_currency", _S), ("opportunity_record_type", _S), ("deal_type", _S),
        ("revenue_type", _S)),
    "field_history": _schema(
        ("id", _S), ("opportunity_id", _S), ("field", _S), ("createddate", _TS),
        ("old_value", _S), ("new_value", _S)),
}

# Activity tables replicated into the warehouse; each row carries synced_at.
FACT_TABLES = (
    "inbound_transfers", "outbound_transfers", "work_orders", "pallets",
    "productions", "shipments", "receipts",
)


def table_path(base: str, name: str) -> str:
    """Location of a table under a base folder: ``<base>/<name>.parquet``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def scan_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def synced_by(df: DataFrame, run_ts: DateLike | None) -> DataFrame:
    """Rows a run at ``run_ts`` sees: replicated on or before it (pushed to the scan)."""
    if run_ts is None:
        return df
    return df.where(F.col("synced_at") <= ts_lit(run_ts))


class Sources:
    """The source tables of one data folder, optionally as a run at ``run_ts`` sees them.

    Dimension tables (sites, accounts, site_account_map, opportunity) are read
    whole; fact tables are cut at ``synced_at <= run_ts`` when a run time is given.
    """

    def __init__(self, spark: SparkSession, base: str, synced_as_of: DateLike | None = None):
        self.spark = spark
        self.base = base
        self.synced_as_of = synced_as_of

    def table(self, name: str) -> DataFrame:
        df = scan_table(self.spark, self.base, name)
        if name in FACT_TABLES:
            df = synced_by(df, self.synced_as_of)
        return df

    def rows_between(self, name: str, column: str, lower: DateLike | None, upper: DateLike | None) -> DataFrame:
        """Facts whose time in ``column`` is at ``lower`` or later and before ``upper``."""
        df = self.table(name)
        if lower is not None:
            df = df.where(F.col(column) >= ts_lit(lower))
        if upper is not None:
            df = df.where(F.col(column) < ts_lit(upper))
        return df

    def created(self, name: str, lower: DateLike | None, upper: DateLike | None) -> DataFrame:
        """Facts with ``lower <= created_at < upper``."""
        return self.rows_between(name, "created_at", lower, upper)

    def as_of(self, run_ts: DateLike | None) -> "Sources":
        """The same folder as seen by a run at ``run_ts``."""
        return Sources(self.spark, self.base, run_ts)

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return self.table(name)
        raise AttributeError(name)


class SortedFacts(Sources):
    """The source tables with a copy of their newer facts in order of time, for jobs that read them piece by piece.

    ``since`` names the time columns to copy by, each with the time from which rows are copied. The files of a copy are
    sorted by day, so a read of some days skips the pages of all others, even where single rows carry odd dates.
    Reads that begin earlier use the tables themselves.
    """

    def __init__(self, src: Sources, since: dict[str, DateLike], copy: str):
        super().__init__(src.spark, src.base, src.synced_as_of)
        self.since, self.copy = since, copy

    @classmethod
    def store(cls, src: Sources, since: dict[str, DateLike], copy: str) -> "SortedFacts":
        """Write the copies into the new folder ``copy``."""
        for column, start in since.items():
            for name in FACT_TABLES:
                rows = src.rows_between(name, column, start, None).withColumn("day", F.col(column).cast("date"))
                rows.sortWithinPartitions("day").write.mode("errorifexists").parquet(table_path(f"{copy}/{column}", name))
        return cls(src, since, copy)

    def rows_between(self, name: str, column: str, lower: DateLike | None, upper: DateLike | None) -> DataFrame:
        if lower is None or column not in self.since or to_datetime(lower) < to_datetime(self.since[column]):
            return super().rows_between(name, column, lower, upper)
        schema = T.StructType([*SCHEMAS[name].fields, T.StructField("day", _D)])
        df = self.spark.read.schema(schema).parquet(table_path(f"{self.copy}/{column}", name))
        df = df.where((F.col("day") >= date_lit(lower)) & (F.col(column) >= ts_lit(lower)))
        if upper is not None:
            df = df.where((F.col("day") <= date_lit(upper)) & (F.col(column) < ts_lit(upper)))
        if column == "synced_at" and self.synced_as_of is not None:
            df = df.where(F.col("day") <= date_lit(self.synced_as_of))
        return synced_by(df.drop("day"), self.synced_as_of)

    def as_of(self, run_ts: DateLike | None) -> "SortedFacts":
        return SortedFacts(super().as_of(run_ts), self.since, self.copy)
