"""Rankings, top-k reports and dashboard selections.

The department rankings run over the merged table: a group-by on the
department, then a top-k, which Spark plans as a per-partition top-k merged
on one task (`TakeOrderedAndProject`), so only k rows per partition move.

The dashboard selections run over the long rate table of
`severity_rates_long`, which holds one row per (factor, value): its size is
bounded by the code domains, not by the data. Ties in a ranking are always
broken by the value, ascending, so every selection is repeatable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crashlens.functions.codes import RATE_FACTORS, SLOT_ORDER, severity_rate

LABEL = "accident_grave"

# Risk band thresholds of the dashboard charts, on the rate in percent.
# chart -> ((lower bound exclusive, band), ...) checked in order, then the fallback band.
RISK_BANDS: dict[str, tuple[tuple[tuple[float, str], ...], str]] = {
    "light": (((30.0, "high"),), "low"),
    "weather": (((35.0, "high"),), "medium"),
    "road": (((35.0, "high"),), "low"),
    "time_slot": (((30.0, "high"), (27.0, "medium")), "low"),
}
# The factor ranking uses upper bounds instead: below 30 low, below 38 medium, else high.
RANKING_BANDS: tuple[tuple[float, str], ...] = ((30.0, "low"), (38.0, "medium"))
RANKING_TOP_BAND = "high"


def top_departments_by_severe_count(merged: DataFrame, k: int = 20,
                                    label: str = LABEL) -> DataFrame:
    """Departments with the most severe rows, with mean killed and hospitalised per severe row.

    Departments are grouped exactly as written (`1` and `01` differ, NULL is
    a group); ties go to the department code, ascending with NULL last.
    """
    return (
        merged.filter(F.col(label) == 1)
        .groupBy("dep")
        .agg(F.count(F.lit(1)).alias("nb_accidents_graves"),
             F.avg("nb_tues").alias("moy_tues"),
             F.avg("nb_hospitalises").alias("moy_hospitalises"))
        .orderBy(F.desc("nb_accidents_graves"), F.col("dep").asc_nulls_last())
        .limit(k)
    )


def top_departments_by_rate(merged: DataFrame, min_rows: int = 50, k: int = 20,
                            label: str = LABEL) -> DataFrame:
    """Departments with at least `min_rows` rows and the highest severe share."""
    return (
        merged.groupBy("dep")
        .agg(F.count(F.lit(1)).alias("total_accidents"),
             F.count_if(F.col(label) == 1).alias("accidents_graves"))
        .filter(F.col("total_accidents") >= min_rows)
        .withColumn("taux_gravite", severity_rate(F.col("accidents_graves"),
                                                  F.col("total_accidents")))
        .orderBy(F.desc("taux_gravite"), F.col("dep").asc_nulls_last())
        .limit(k)
    )


def preview_rows(df: DataFrame, table_name: str, n: int = 5, key: str = "Num_Acc") -> DataFrame:
    """The first `n` rows of a table in a repeatable order, each written as `;`-joined text.

    Rows are ordered by the key, then by their text, both by code point;
    NULL values are written as empty text.
    """
    text = F.concat_ws(";", *[F.coalesce(F.col(f"`{c}`"), F.lit("")) for c in df.columns])
    order = (F.col("Num_Acc").asc_nulls_last(), F.col("row_text").asc())
    top = (df.select(F.lit(table_name).alias("table_name"), F.col(key).alias("Num_Acc"),
                     text.alias("row_text"))
           .orderBy(*order).limit(n))
    w = Window.partitionBy("table_name").orderBy(*order)
    return top.select("table_name", F.row_number().over(w).cast("int").alias("position"),
                      "Num_Acc", "row_text")


def rank_values(rates: DataFrame) -> DataFrame:
    """Rank each factor's values in a long rate table (`rank` 1 = highest rate).

    Ties in the rate go to the value, compared as a number when it reads as
    one and as text otherwise.
    """
    w = Window.partitionBy("factor").orderBy(
        F.desc("taux_gravite"), F.col("value").try_cast("double").asc_nulls_last(),
        F.col("value").asc_nulls_last())
    return rates.withColumn("rank", F.row_number().over(w).cast("int"))


def rank_long_rates(rates: DataFrame,
                    factor_order: tuple[str, ...] | list[str] = RATE_FACTORS) -> DataFrame:
    """A long rate table with the `rank` of each value, factors in the given order."""
    pos = F.array_position(F.array(*[F.lit(f) for f in factor_order]), F.col("factor"))
    return rank_values(rates).orderBy(pos, "rank").select(
        "factor", "rank", *[c for c in rates.columns if c != "factor"])


def top_factor_values(rates: DataFrame, factor: str, k: int = 5,
                      value_type: str = "int") -> DataFrame:
    """The `k` values of a factor with the highest rate, with their label and counts."""
    ranked = rank_values(rates).filter((F.col("factor") == factor) & (F.col("rank") <= k))
    return ranked.select(
        F.col("value").try_cast(value_type).alias(factor), "label", "total", "graves",
        "taux_gravite", "rank",
    ).orderBy("rank").drop("rank")


def time_slot_profile(rates: DataFrame) -> DataFrame:
    """The eight time slots in the day's order; a slot without rows has NULL measures."""
    spark = rates.sparkSession
    slots = spark.createDataFrame(
        [(i + 1, s) for i, s in enumerate(SLOT_ORDER)],
        T.StructType([T.StructField("position", T.IntegerType()),
                      T.StructField("tranche_horaire", T.StringType())]))
    measured = rates.filter(F.col("factor") == "tranche_horaire").select(
        F.col("value").alias("tranche_horaire"), "total", "graves", "taux_gravite")
    return slots.join(measured, "tranche_horaire", "left").select(
        "position", "tranche_horaire", "total", "graves", "taux_gravite").orderBy("position")


def vehicle_count_profile(rates: DataFrame, max_count: int = 5) -> DataFrame:
    """Rates by number of vehicles from 0 to `max_count`, highest rate first."""
    n = F.col("value").try_cast("long")
    return (
        rates.filter((F.col("factor") == "nb_vehicules") & n.between(0, max_count))
        .select(n.alias("nb_vehicules"), "total", "graves", "taux_gravite")
        .orderBy(F.desc("taux_gravite"), F.asc("nb_vehicules"))
    )


def select_picks(rates: DataFrame, picks: list[tuple[str, int | None, str | None]]) -> DataFrame:
    """The rows named by `picks`, each (factor, rank, value), with `_i` its position in the list.

    A pick names a factor and either a rank or a value; one ranking of all
    factors and one filter serve every pick, and a pick that matches no row
    is simply absent.
    """
    ranked = rank_values(rates)
    conds = []
    for factor, rank, value in picks:
        c = F.col("factor") == factor
        c = c & ((F.col("rank") == rank) if rank is not None else (F.col("value") == value))
        conds.append(c)
    index = None
    for i, c in enumerate(conds):
        index = F.when(c, F.lit(i)) if index is None else index.when(c, F.lit(i))
    any_pick = conds[0]
    for c in conds[1:]:
        any_pick = any_pick | c
    return ranked.filter(any_pick).withColumn("_i", index)


def headline_factors(rates: DataFrame) -> DataFrame:
    """The dashboard's three headline factors: first and second weather, first light.

    A missing one (a factor with fewer values) is omitted.
    """
    picked = select_picks(rates, [("atm", 1, None), ("atm", 2, None), ("lum", 1, None)])
    return picked.select((F.col("_i") + 1).cast("int").alias("position"), "factor",
                         F.col("value").try_cast("int").alias("code"), "label",
                         "taux_gravite").orderBy("position")


# The closing insights: riskiest weather, the two area types, riskiest slot and vehicle count.
INSIGHTS: list[tuple[str, int | None, str | None]] = [
    ("atm", 1, None), ("agg", 1, None), ("agg", 2, None), ("tranche_horaire", 1, None), ("nb_vehicules", 1, None)]


def key_insights(rates: DataFrame) -> DataFrame:
    """The rows of `INSIGHTS`, in that order."""
    return select_picks(rates, INSIGHTS).orderBy("_i").select(
        "factor", "rank", "value", "label", "taux_gravite")


# The dashboard's risk factors: (factor, rank, value, category), in chart order.
RISK_FACTORS: tuple[tuple[str, int | None, str | None, str], ...] = (
    ("tranche_horaire", None, "nuit", "time"),
    ("lum", 1, None, "light"),
    ("agg", 1, None, "place"),
    ("has_pl", None, "1", "vehicle"),
    ("weekend", None, "1", "time"),
    ("nb_vehicules", None, "1", "vehicle"),
    ("atm", 1, None, "weather"),
    ("atm", 2, None, "weather"),
)


def risk_factor_ranking(rates: DataFrame) -> DataFrame:
    """Up to eight risk factors ranked by rate, lowest first, as the dashboard's risk chart.

    Night slot, riskiest light, riskiest area type, a heavy goods vehicle
    present, weekend, single-vehicle accidents and the two riskiest weather
    values; a factor absent from the data is omitted. `category` groups the
    factors (time, light, place, vehicle, weather).
    """
    picked = select_picks(rates, [(f, r, v) for f, r, v, _ in RISK_FACTORS])
    category = None
    for i, (_, _, _, cat) in enumerate(RISK_FACTORS):
        cond = F.col("_i") == i
        category = F.when(cond, F.lit(cat)) if category is None else category.when(cond, F.lit(cat))
    # At most eight rows, so one ordering over all of them is cheap.
    w = Window.orderBy(F.asc("taux_gravite"), F.asc("_i"))
    return (picked.withColumn("category", category)
            .withColumn("position", F.row_number().over(w).cast("int"))
            .select("position", "factor", "value", "label", "category", "taux_gravite")
            .orderBy("position"))


def band(rate: F.Column, chart: str) -> F.Column:
    """Risk band of a rate for one dashboard chart."""
    if chart == "ranking":
        expr = None
        for bound, name in RANKING_BANDS:
            cond = rate < bound
            expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
        return expr.otherwise(F.lit(RANKING_TOP_BAND))
    rules, fallback = RISK_BANDS[chart]
    expr = None
    for bound, name in rules:
        cond = rate > bound
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(fallback))


def risk_bands(rates: DataFrame, top_k: int = 5) -> DataFrame:
    """Band every rate row the dashboard colours: light, top weather, top roads, slots, ranking.

    Columns: `chart, factor, value, label, taux_gravite, band, position`, the last
    in each chart's own order: by falling rate, slots by the day, the ranking by
    rising rate. A slot without rows has no rate and a NULL band.
    """
    top = F.col("rank") <= top_k
    chart = (F.when(F.col("factor") == "lum", "light").when((F.col("factor") == "atm") & top, "weather")
             .when((F.col("factor") == "catr") & top, "road"))
    columns = ["chart", "factor", "value", "label", "taux_gravite", "position"]
    ranked = rank_values(rates).withColumn("chart", chart).where("chart IS NOT NULL").withColumnRenamed(
        "rank", "position").select(columns)
    slots = time_slot_profile(rates).select(
        F.lit("time_slot").alias("chart"), F.lit("tranche_horaire").alias("factor"),
        F.col("tranche_horaire").alias("value"), F.lit(None).cast("string").alias("label"),
        "taux_gravite", "position")
    ranking = risk_factor_ranking(rates).withColumn("chart", F.lit("ranking")).select(columns)
    rate = F.col("taux_gravite")
    bands = F.coalesce(*[F.when((F.col("chart") == name) & rate.isNotNull(), band(rate, name))
                         for name in (*RISK_BANDS, "ranking")])
    return ranked.union(slots).union(ranking).select(*columns[:-1], bands.alias("band"), "position")


def best_model(metrics: DataFrame, order: tuple[str, ...] = ("RandomForest", "LogisticRegression",
                                                               "DecisionTree")) -> DataFrame:
    """The model with the highest accuracy; a tie goes to the earliest in `order`.

    Returns `model` and `accuracy_pct`, the accuracy times 100, unrounded.
    """
    pos = F.array_position(F.array(*[F.lit(m) for m in order]), F.col("model"))
    return (metrics.withColumn("_pos", F.when(pos > 0, pos).otherwise(F.lit(len(order) + 1)))
            .orderBy(F.desc("accuracy"), F.asc("_pos"), F.asc("model"))
            .limit(1)
            .select("model", (F.col("accuracy") * 100).alias("accuracy_pct")))


def summary_kpis(extract: DataFrame, metrics: DataFrame, rates: DataFrame,
                 label: str = LABEL) -> DataFrame:
    """One summary row: extract size, overall severe rate, best model, riskiest area and weather.

    The parts are one-row aggregates stacked by a union and folded into one
    row by a global aggregate, so no join is needed.
    """
    totals = extract.agg(
        F.count(F.lit(1)).alias("extract_rows"),
        F.count_if(F.col(label) == 1).alias("severe_rows"),
    ).withColumn("severe_pct", F.try_divide(F.col("severe_rows"), F.col("extract_rows")) * 100)
    best = best_model(metrics).select(F.col("model").alias("best_model"),
                                      F.col("accuracy_pct").alias("best_accuracy_pct"))
    area = select_picks(rates, [("agg", 1, None)]).select(
        F.col("label").alias("top_area_label"), F.col("taux_gravite").alias("top_area_rate"))
    weather = select_picks(rates, [("atm", 1, None)]).select(
        F.col("label").alias("top_weather_label"),
        F.col("taux_gravite").alias("top_weather_rate"))
    stacked = totals.unionByName(best, allowMissingColumns=True) \
        .unionByName(area, allowMissingColumns=True) \
        .unionByName(weather, allowMissingColumns=True)
    cols = ["extract_rows", "severe_rows", "severe_pct", "best_model", "best_accuracy_pct",
            "top_area_label", "top_area_rate", "top_weather_label", "top_weather_rate"]
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in cols])
