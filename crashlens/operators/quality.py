"""Data-quality reports on the raw tables: what the cleaning and the merge lose or keep twice.

Every report that relates a child table to the accidents first counts the
child rows per accident number. Spark combines those counts inside each map
task, so an accident with a very large number of rows (a pile-up) reaches the
join as one partial count per task rather than as a hot partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.codes import ACCIDENT_INT_COLUMNS, LOCATION_INT_COLUMNS
from crashlens.functions.parsing import is_blank, lenient_int
from crashlens.operators.merge import join_tables, task_count
from crashlens.sources.schemas import CHILD_TABLES, RAW_TABLES

# Integer-typed code columns of each raw table, in report order.
INT_CODE_COLUMNS: dict[str, tuple[str, ...]] = {
    "caracteristiques": ACCIDENT_INT_COLUMNS,
    "lieux": LOCATION_INT_COLUMNS,
    "vehicules": ("catv",),
    "usagers": ("grav",),
}


def _union_all(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raw_code_validation(tables: dict[str, DataFrame],
                        columns: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Per integer code column: rows, NULLs, blanks (empty or `.`) and unreadable values.

    Unreadable values are the other non-NULL values that the lenient integer
    reading turns into NULL (`n/a`, `1,5`, `7a`, out of the 32-bit range).
    Each table is scanned once for all its columns.
    """
    columns = INT_CODE_COLUMNS if columns is None else columns
    parts = []
    for table, cols in columns.items():
        df = tables[table]
        aggs = [F.count(F.lit(1)).alias("rows")]
        for i, c in enumerate(cols):
            x = F.col(f"`{c}`")
            blank = is_blank(c)
            aggs += [
                F.count_if(x.isNull()).alias(f"nulls{i}"),
                F.count_if(blank).alias(f"blanks{i}"),
                F.count_if(x.isNotNull() & ~blank & lenient_int(c).isNull()).alias(f"bad{i}"),
            ]
        wide = df.agg(*aggs)
        rows = F.array(*[
            F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"),
                     F.col(f"nulls{i}").alias("nulls"), F.col(f"blanks{i}").alias("blanks"),
                     F.col(f"bad{i}").alias("unreadable"))
            for i, c in enumerate(cols)
        ])
        parts.append(wide.select(F.lit(table).alias("table_name"), "rows", F.inline(rows)))
    return _union_all(parts).select("table_name", "column_name", "rows", "nulls", "blanks",
                                    "unreadable")


def rows_per_accident(df: DataFrame, name: str = "n") -> DataFrame:
    """Row count per accident number (repeated rows included)."""
    return df.groupBy("Num_Acc").agg(F.count(F.lit(1)).alias(name))


def orphan_child_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Per child table: rows, rows whose accident number has no accident row, and those numbers.

    Accident numbers are compared as exact text.
    """
    known = tables["caracteristiques"].select("Num_Acc").distinct().withColumn("_known", F.lit(1))
    parts = []
    for table in CHILD_TABLES:
        per_key = rows_per_accident(tables[table])
        joined = join_tables(per_key, known, how="left")
        orphan = F.col("_known").isNull()
        parts.append(joined.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(F.sum(F.when(orphan, F.col("n"))), F.lit(0)).cast("long").alias("orphan_rows"),
            F.count_if(orphan & F.col("Num_Acc").isNotNull()).alias("orphan_accidents"),
        ).select(F.lit(table).alias("table_name"), "rows", "orphan_rows", "orphan_accidents"))
    return _union_all(parts)


def duplicate_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows (all columns equal, NULL equal to NULL) and repeated copies.

    Rows are dealt out before they are counted: nearly all are different, so counting
    them where they are read would hold most of what a task reads in memory.
    """
    columns = [F.col(f"`{c}`") for c in df.columns]
    per_row = df.repartition(task_count(df), *columns).groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    return per_row.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select(F.lit(table_name).alias("table_name"), "rows", "distinct_rows",
             (F.col("rows") - F.col("distinct_rows")).alias("repeated_copies"))


def duplicate_child_rows(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact repeated rows of each raw table, which every later count includes."""
    return _union_all([duplicate_rows(tables[t], t) for t in RAW_TABLES])


def location_multiplicity(accidents: DataFrame, locations: DataFrame) -> DataFrame:
    """Accidents by their number of location rows, and the merged rows each group gives."""
    per_key = rows_per_accident(locations, "n_loc")
    joined = join_tables(accidents.select("Num_Acc"), per_key, how="left")
    n = F.coalesce(F.col("n_loc"), F.lit(0)).cast("long")
    return (joined.groupBy(n.alias("n_locations"))
            .agg(F.count(F.lit(1)).alias("accidents"))
            .withColumn("merged_rows", F.col("accidents") * F.greatest(F.col("n_locations"),
                                                                      F.lit(1)).cast("long"))
            .orderBy("n_locations"))


def merge_coverage(tables: dict[str, DataFrame]) -> DataFrame:
    """What the merge keeps and loses, in one row.

    Counts accidents, accidents without any person (which the merge drops),
    merged rows, distinct accidents among them, and merged rows without a
    location or without a vehicle. Computed from per-accident row counts,
    without building the merged rows.
    """
    acc = tables["caracteristiques"].select("Num_Acc")
    joined = acc
    for table, name in (("usagers", "n_per"), ("lieux", "n_loc"), ("vehicules", "n_veh")):
        joined = join_tables(joined, rows_per_accident(tables[table], name), how="left")
    kept = F.col("n_per").isNotNull()
    rows = F.when(kept, F.greatest(F.coalesce(F.col("n_loc"), F.lit(0)), F.lit(1))).otherwise(0)
    return joined.agg(
        F.count(F.lit(1)).alias("accidents"),
        F.count_if(~kept).alias("accidents_without_persons"),
        F.coalesce(F.sum(rows), F.lit(0)).cast("long").alias("merged_rows"),
        F.count_distinct(F.when(kept, F.col("Num_Acc"))).alias("merged_accidents"),
        F.count_if(kept & F.col("n_loc").isNull()).alias("rows_without_location"),
        F.coalesce(F.sum(F.when(F.col("n_veh").isNull(), rows)), F.lit(0)).cast("long")
        .alias("rows_without_vehicle"),
    )


def filing_year_check(accidents: DataFrame) -> DataFrame:
    """Per filing year (first four digits of the accident number): where accident years fall.

    Counts accidents whose typed year equals the filing year, is the year
    before (accidents of late December filed with the next year), is
    something else (such as a two-digit year), or is unreadable.
    """
    filing = F.substring(F.col("Num_Acc"), 1, 4)
    year = lenient_int("an")
    filed = filing.try_cast("int")
    return (accidents.select(filing.alias("filing_year"), filed.alias("_f"), year.alias("_y"))
            .groupBy("filing_year")
            .agg(F.count(F.lit(1)).alias("accidents"),
                 F.count_if(F.col("_y") == F.col("_f")).alias("same_year"),
                 F.count_if(F.col("_y") == F.col("_f") - 1).alias("previous_year"),
                 F.count_if(F.col("_y").isNotNull() & (F.col("_f").isNull()
                            | ((F.col("_y") != F.col("_f")) & (F.col("_y") != F.col("_f") - 1))))
                 .alias("other_year"),
                 F.count_if(F.col("_y").isNull()).alias("unknown_year"))
            .orderBy("filing_year"))


def null_profile(df: DataFrame) -> DataFrame:
    """Rows and NULL values of every column, in one pass; one row per column in table order."""
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("rows"),
                  *[F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}") for i, c in enumerate(cols)])
    rows = F.array(*[F.struct(F.lit(i).alias("pos"), F.lit(c).alias("column_name"),
                              F.col(f"n{i}").alias("nulls")) for i, c in enumerate(cols)])
    return (wide.select("rows", F.inline(rows))
            .select("column_name", "rows", "nulls",
                    F.try_divide(F.col("nulls"), F.col("rows")).alias("null_share"), "pos")
            .orderBy("pos").drop("pos"))
