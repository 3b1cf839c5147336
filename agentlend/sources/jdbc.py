"""Relational database source and sink over Spark's JDBC data source.

Connection details come from the caller; nothing here names a host or account.
Reads are split into parallel slices on a numeric column, each slice a range
query run by one task, so a large table is never pulled through one
connection.  Writes go out from every partition in parallel, bounded by the
number of partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession


def slice_bounds(low, high) -> tuple:
    """Bounds of a sliced read: whole numbers, with the upper one past the end, or dates and timestamps as text."""
    if isinstance(low, date):
        return str(low), str(high)
    return int(low), int(high) + 1


def jdbc_scan(
    spark: SparkSession,
    url: str,
    query: str,
    options: Mapping[str, str] | None = None,
    slice_column: str | None = None,
    num_slices: int = 8,
    bounds: tuple[int, int] | None = None,
    fetch_size: int = 10000,
    predicates: Sequence[str] | None = None,
) -> DataFrame:
    """Load the result of ``query`` from a database.

    With ``slice_column`` (numeric, date or timestamp) the result is read in
    ``num_slices`` range slices.  ``bounds`` are the column's low and high
    values; when absent they are fetched with one ``min``/``max`` query first.
    Rows outside the bounds are still read (by the first and last slice); the
    bounds only set the stride.  For text keys pass ``predicates`` instead: one
    WHERE condition per slice, for example a hash of the key modulo the slice
    count written in the database's own dialect.
    """
    opts = dict(options or {})
    opts.setdefault("fetchsize", str(fetch_size))
    subquery = f"({query}) sliced_source"
    if predicates:
        return spark.read.jdbc(url, subquery, predicates=list(predicates), properties=opts)
    reader = spark.read.format("jdbc").option("url", url).options(**opts)
    if slice_column is None:
        return reader.option("query", query).load()
    if bounds is None:
        row = (
            spark.read.format("jdbc")
            .option("url", url)
            .options(**opts)
            .option("query", f"SELECT MIN({slice_column}) AS lo, MAX({slice_column}) AS hi FROM ({query}) b")
            .load()
            .first()
        )
        lo, hi = (row[0], row[1]) if row is not None else (None, None)
        if lo is None:
            return reader.option("dbtable", subquery).load()
        bounds = slice_bounds(lo, hi)
    return (
        reader.option("dbtable", subquery)
        .option("partitionColumn", slice_column)
        .option("lowerBound", str(bounds[0]))
        .option("upperBound", str(bounds[1]))
        .option("numPartitions", str(num_slices))
        .load()
    )


def table_append(df: DataFrame, url: str, table: str, options: Mapping[str, str] | None = None) -> None:
    """Append rows to a database table, creating it when absent.

    No index column is written and nothing is de-duplicated: appending the same
    batch twice stores it twice unless the table enforces a key.  Each partition
    commits on its own, so a failed write can leave part of the batch behind;
    use the versioned offers table for rerun-safe publishing.
    """
    df.write.format("jdbc").option("url", url).option("dbtable", table).options(**dict(options or {})).mode(
        "append"
    ).save()
