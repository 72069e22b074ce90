"""Readers for the raw accident tables, the label table and the exports.

Raw tables are read as text with their fixed schemas and columns bound by
position, exactly as the national `;`-separated files are laid out. Parquet
copies of the same files are supported too; their columns are likewise taken
by position, so a file whose header was renamed still binds correctly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.sources.schemas import (
    LABEL_COLUMNS,
    LABEL_TABLE,
    RAW_COLUMNS,
    RAW_TABLES,
    text_schema,
)


def read_csv_text(spark: SparkSession, path: str, columns: tuple[str, ...] | list[str],
                  sep: str = ";", encoding: str = "UTF-8") -> DataFrame:
    """Read a delimited file with a header as all-text columns bound by position.

    Short rows are padded with NULL, extra fields are dropped and empty fields
    become NULL. A missing path raises at once.
    """
    return spark.read.csv(
        path,
        schema=text_schema(columns),
        sep=sep,
        header=True,
        encoding=encoding,
        enforceSchema=True,
        mode="PERMISSIVE",
    )


def read_parquet_text(spark: SparkSession, path: str,
                      columns: tuple[str, ...] | list[str]) -> DataFrame:
    """Read a Parquet table and bind its columns to `columns` by position, as text.

    Columns beyond the fixed width are ignored and missing trailing columns are
    NULL, mirroring the CSV reader. A file already laid out as expected is
    returned as read, without any extra projection.
    """
    raw = spark.read.parquet(path)
    fields = raw.schema.fields
    names = list(columns)
    if [f.name for f in fields] == names and all(
            isinstance(f.dataType, T.StringType) for f in fields):
        return raw
    width = min(len(fields), len(names))
    bound = raw.select(*[F.col(f"`{f.name}`") for f in fields[:width]]).toDF(*names[:width])
    if all(isinstance(f.dataType, T.StringType) for f in fields[:width]) and width == len(names):
        return bound
    projected = [F.col(f"`{n}`").cast(T.StringType()).alias(n) for n in names[:width]]
    projected += [F.lit(None).cast(T.StringType()).alias(n) for n in names[width:]]
    return bound.select(*projected)


def read_text_table(spark: SparkSession, path: str, columns: tuple[str, ...] | list[str],
                    fmt: str = "parquet") -> DataFrame:
    """Read one all-text table in `csv` or `parquet` format."""
    if fmt == "csv":
        return read_csv_text(spark, path, columns)
    if fmt == "parquet":
        return read_parquet_text(spark, path, columns)
    raise ValueError(f"unsupported format: {fmt!r}")


def table_path(data_dir: str, table: str, fmt: str = "parquet", suffix: str = "") -> str:
    """Default location of a table inside a data folder: `<dir>/<table><suffix>.<ext>`."""
    ext = "csv" if fmt == "csv" else "parquet"
    return f"{data_dir.rstrip('/')}/{table}{suffix}.{ext}"


def scan_accidents(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """The accident table: one row per accident, 15 text columns."""
    return read_text_table(spark, path, RAW_COLUMNS["caracteristiques"], fmt)


def scan_locations(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """The location table: zero or more road locations per accident, 18 text columns."""
    return read_text_table(spark, path, RAW_COLUMNS["lieux"], fmt)


def scan_vehicles(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """The vehicle table: one row per vehicle, 11 text columns."""
    return read_text_table(spark, path, RAW_COLUMNS["vehicules"], fmt)


def scan_persons(spark: SparkSession, path: str, fmt: str = "csv") -> DataFrame:
    """The person table: one row per person involved, 16 text columns."""
    return read_text_table(spark, path, RAW_COLUMNS["usagers"], fmt)


def load_raw_tables(spark: SparkSession, data_dir: str, fmt: str = "parquet",
                    suffix: str = "") -> dict[str, DataFrame]:
    """Load the four raw tables of a data folder.

    Every table must exist; a missing one stops the load with Spark's
    path-not-found error before any work starts.
    """
    return {
        t: read_text_table(spark, table_path(data_dir, t, fmt, suffix), RAW_COLUMNS[t], fmt)
        for t in RAW_TABLES
    }


def load_code_labels(spark: SparkSession, data_dir: str, fmt: str = "parquet") -> DataFrame:
    """The display-label table: factor, code (as text) and label."""
    path = table_path(data_dir, LABEL_TABLE, fmt)
    if fmt == "csv":
        return read_csv_text(spark, path, LABEL_COLUMNS)
    return read_parquet_text(spark, path, LABEL_COLUMNS)


def scan_results(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read an export folder back: every part file, `;`-separated, with a header.

    With a schema the columns keep their exported types (so a department code
    such as `01` keeps its leading zero); without one the types are inferred. Quoted
    empty text comes back as empty text and an empty field as NULL, because the
    character that would stand for NULL is never written.
    """
    reader = spark.read.option("sep", ";").option("header", True).option("nullValue", "\u0001")
    if schema is not None:
        return reader.schema(schema).csv(path)
    return reader.option("inferSchema", True).csv(path)
