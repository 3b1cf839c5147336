"""Named input tables of the pre-approval work.

Tables are read lazily from a folder holding one Parquet dataset per table
(``<folder>/<name>.parquet``).  Nothing is read until an action runs, so
Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

AGENTS = "field_agents"
TXNS = "agent_txns"
ACCOUNTS = "loan_accounts"
SNAPSHOTS = "loan_snapshots"
WRITEOFFS = "writeoff_records"
OTR = "otr_loans"
DLS = "dls_entries"
BUREAU = "bureau_records"
SCREENING = "screening_list"
LIMITS = "approved_limits"
OFFERS = "published_offers"

ALL_TABLES = (AGENTS, TXNS, ACCOUNTS, SNAPSHOTS, WRITEOFFS, OTR, DLS, BUREAU, SCREENING, LIMITS, OFFERS)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Lazy scan of one named table."""
    return spark.read.parquet(table_path(folder, name))


def stack_period_tables(tables: Mapping[date, DataFrame], date_column: str = "snapshot_date") -> DataFrame:
    """One snapshot table from per-period tables: each table's rows tagged with its period date.

    For loan books delivered as one table per month end; columns are matched by
    name, and a column missing from some periods is NULL there.
    """
    frames = [df.withColumn(date_column, F.lit(d)) for d, df in sorted(tables.items())]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f, allowMissingColumns=True)
    return out.select(date_column, *[c for c in out.columns if c != date_column])


@dataclass(frozen=True)
class LoanBook:
    """The seven stage-one sources: roster, sales feed, loan book and exclusion lists."""

    agents: DataFrame
    txns: DataFrame
    snapshots: DataFrame
    accounts: DataFrame
    writeoffs: DataFrame
    otr: DataFrame
    dls: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "LoanBook":
        return cls(
            agents=read_table(spark, folder, AGENTS),
            txns=read_table(spark, folder, TXNS),
            snapshots=read_table(spark, folder, SNAPSHOTS),
            accounts=read_table(spark, folder, ACCOUNTS),
            writeoffs=read_table(spark, folder, WRITEOFFS),
            otr=read_table(spark, folder, OTR),
            dls=read_table(spark, folder, DLS),
        )


def source_of(spark: SparkSession, folder: str, name: str) -> str:
    """Names a job's input: for a table kept as one file, that very file, so results of a replaced file never mix."""
    batch = spark.read.parquet(table_path(folder, name))
    files = batch.inputFiles()
    if len(files) != 1 or not files[0].rstrip("/").endswith(f"/{name}.parquet"):
        return folder
    file = batch.select("_metadata.file_modification_time", "_metadata.file_size").first()
    return folder if file is None else f"{folder}#{file[0]}#{file[1]}"
