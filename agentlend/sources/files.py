"""File sources and sinks: delimited extracts, hand-off lists, review copies, checkpoints."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agentlend.sources import versioned


class MissingColumnsError(ValueError):
    """A source lacks columns the job selects by name."""


def _resolve(df: DataFrame, wanted: Sequence[str]) -> dict[str, str]:
    """Map each wanted name to the source's column, matching names without regard to case."""
    by_lower = {c.lower(): c for c in df.columns}
    missing = [w for w in wanted if w.lower() not in by_lower]
    if missing:
        raise MissingColumnsError(f"missing required columns {missing}; found {df.columns}")
    return {w: by_lower[w.lower()] for w in wanted}


def select_by_name(df: DataFrame, columns: Mapping[str, str]) -> DataFrame:
    """Select source columns by header name (never by position) and rename them.

    ``columns`` maps source header to output name, in output order.
    """
    found = _resolve(df, list(columns))
    return df.select(*[F.col(f"`{found[src]}`").alias(out) for src, out in columns.items()])


def delimited_scan(spark: SparkSession, path: str, columns: Mapping[str, str], sep: str = "|", line_breaks: bool = False) -> DataFrame:
    """Read a delimited file with a header row, every field as text.

    With ``line_breaks`` quoted fields may hold line ends; each file is then read
    by one task, so large deliveries should come in several files.

    The file is read without a schema so fields bind by header name; binding a
    partial schema would bind by position and silently read the wrong fields.
    All files of a folder must order their fields alike; one that does not stops
    the read.  Scan such files one by one and join the results by name.
    """
    options = {"header": True, "sep": sep, "inferSchema": False, "enforceSchema": False, "escape": '"', "multiLine": line_breaks}
    raw = spark.read.options(**options).csv(path)
    return select_by_name(raw, columns)


def _as_text(df: DataFrame, name: str) -> F.Column:
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        # A spreadsheet-typed identifier: drop the fractional part, never print '.0'.
        return F.when(~F.isnan(c), c.cast("decimal(38,0)").cast("string"))
    if isinstance(dtype, T.DecimalType):
        return c.cast("decimal(38,0)").cast("string")
    return c.cast("string")


def normalize_keys(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Hold identifier columns as text so sources typed differently still match.

    Floating and decimal identifiers lose their fractional part rather than
    printing ``12.0``; NaN becomes NULL.
    """
    return df.withColumns({c: _as_text(df, c) for c in cols})


def handoff_scan(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    text_cols: Sequence[str] = ("urn", "mobile_number"),
    schema: str | None = None,
) -> DataFrame:
    """Read a hand-off list from an earlier stage with identifiers held as text.

    Delimited files are read as text and then cast to ``schema`` (a DDL string),
    so leading zeros in identifiers survive.  Typed formats keep their types,
    except that the ``text_cols`` become strings.  Floating NaN becomes NULL.
    Fails when a text column is missing from the header.
    """
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("inferSchema", False)
    df = reader.load(path)
    # Header name as found in the file -> the identifier's standard name.
    text_names = {found: wanted for wanted, found in _resolve(df, list(text_cols)).items()}
    df = df.select(
        *[
            _as_text(df, c).alias(text_names[c]) if c in text_names else F.col(f"`{c}`")
            for c in df.columns
        ]
    )
    if schema is not None:
        target = T.StructType.fromDDL(schema)
        present = _resolve(df, [f.name for f in target.fields])
        df = df.select(*[F.col(f"`{present[f.name]}`").cast(f.dataType).alias(f.name) for f in target.fields])
    return df.select(
        *[
            F.when(~F.isnan(F.col(f.name)), F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, (T.FloatType, T.DoubleType))
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def stage_export(df: DataFrame, path: str, fmt: str = "parquet") -> str:
    """Write a reviewable copy of a result to a new location and return it."""
    writer = df.write.format(fmt)
    if fmt == "csv":
        writer = writer.option("header", True)
    writer.save(path)
    return path


def save_feature_checkpoint(features: DataFrame, root: str, as_of: date) -> str:
    """Save the unfiltered feature table of ``as_of`` with its types.

    Saving again for the same as-of date supersedes the earlier checkpoint.
    """
    return versioned.commit_version(features, root, as_of.isoformat(), versioned.new_version_number())


def load_feature_checkpoint(spark: SparkSession, root: str, as_of: date) -> DataFrame:
    """The newest saved feature table of ``as_of``."""
    df = versioned.read_latest(spark, root, as_of.isoformat())
    if df is None:
        raise FileNotFoundError(f"no feature checkpoint for {as_of} under {root}")
    return df
