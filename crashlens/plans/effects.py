"""Jobs that tell real differences in severity from chance: conditions, vehicles, departments, coding."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.codes import GRAV_HOSPITALISED, GRAV_KILLED, VEHICLE_CLASSES, in_class
from crashlens.functions.parsing import lenient_int
from crashlens.operators import inference
from crashlens.operators.cleaning import clean_accidents, clean_code_columns, derive_calendar
from crashlens.operators.merge import join_tables
from crashlens.operators.quality import INT_CODE_COLUMNS
from crashlens.plans import inputs
from crashlens.plans.alerts import severe_accidents
from crashlens.plans.casualties import count_persons, dated_accidents
from crashlens.plans.sqlparts import MERGED_CTES, sql_int


def condition_pair_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which two conditions together go with severe accidents, allowing for open road or built-up area."""
    tables = inputs.raw(spark, data_dir)
    rows = join_tables(clean_accidents(tables["caracteristiques"]), severe_accidents(tables["usagers"]))
    return inference.pair_odds(rows.withColumnRenamed("label", "severe"), ["lum", "atm", "tranche_horaire", "weekend"], "agg")


def vehicle_type_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds ratio of each vehicle class for a severe accident, allowing for place, light and weekend."""
    tables = inputs.raw(spark, data_dir)
    present = tables["vehicules"].select("Num_Acc", lenient_int("catv").alias("catv")).groupBy("Num_Acc").agg(*[
        F.max(F.coalesce(in_class(F.col("catv"), name), F.lit(False)).cast("int")).alias(name) for name in VEHICLE_CLASSES])
    typed = derive_calendar(clean_code_columns(tables["caracteristiques"], ("an", "mois", "jour", "lum", "agg")))
    labelled = join_tables(typed.selectExpr(
        "Num_Acc", "int(coalesce(agg = 1, false)) AS open_road",
        "int(coalesce(lum BETWEEN 3 AND 5, false)) AS night", "weekend"), severe_accidents(tables["usagers"]))
    rows = join_tables(labelled, present, how="left").fillna(0, list(VEHICLE_CLASSES))
    terms = [*VEHICLE_CLASSES, "open_road", "night", "weekend"]
    return spark.createDataFrame(inference.odds_of_inputs(rows, terms, "label"),
                                 "term string, accidents long, odds_ratio double, low double, high double")


def department_casualty_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each department's share of killed or hospitalised persons, with a 95% interval over its accidents."""
    tables = inputs.raw(spark, data_dir)
    clusters = join_tables(dated_accidents(tables["caracteristiques"]), count_persons(tables["usagers"], "Num_Acc")).select(
        F.col("dep").alias("group"), F.col("persons").alias("members"), F.expr("killed + hospitalised AS cases"))
    return inference.share_intervals(clusters).select(
        F.col("group").alias("dep"), F.col("clusters").alias("accidents"), F.col("members").alias("persons"),
        F.col("cases").alias("severe_persons"), "share", "low", "high")


def fair_department_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """All departments by severity rate, small ones drawn towards the average instead of dropped."""
    counts = inputs.merged(spark, data_dir).where("dep IS NOT NULL").groupBy("dep").agg(
        F.count("*").alias("total"), F.count_if(F.col("accident_grave") == 1).alias("severe"))
    ranked = inference.shrunken_shares(counts)
    return ranked.select("dep", "total", "severe", (F.col("severe") / F.col("total")).alias("raw_share"), "fair_share",
                         F.row_number().over(Window.orderBy(F.desc("fair_share"), "dep")).alias("position"))


def yearly_code_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the values of every code column shift from one filing year to the next."""
    tables = inputs.raw(spark, data_dir)
    values = []
    for table, columns in INT_CODE_COLUMNS.items():
        codes = F.explode(F.array(*[F.struct(F.lit(name).alias("column_name"), lenient_int(name).alias("value"))
                                    for name in columns if name != "an"]))
        values.append(tables[table].select(F.lit(table).alias("table_name"), F.substring("Num_Acc", 1, 4).alias("period"),
                                           codes.alias("c")))
    counts = reduce(DataFrame.union, values).groupBy(
        F.struct("table_name", "c.column_name").alias("series"), "period", F.struct("c.value").alias("value")).agg(
        F.count("*").alias("n"))
    return inference.shifted_codes(counts).select("series.*", F.col("period").alias("filing_year"), "rows", "new_values",
                                                  "lost_values", "divergence")


_SEVERE = (f"(SELECT Num_Acc, max(CASE WHEN {sql_int('grav')} IN ({GRAV_KILLED}, {GRAV_HOSPITALISED}) THEN 1 ELSE 0 END) AS s "
           "FROM usagers GROUP BY Num_Acc)")

CONDITION_PAIR_ODDS_SQL = f"""
WITH {MERGED_CTES}, r AS (SELECT agg, s, unnest([('lum', lum::VARCHAR, 1), ('atm', atm::VARCHAR, 2),
    ('tranche_horaire', tranche_horaire, 3), ('weekend', weekend::VARCHAR, 4)]) AS f, Num_Acc FROM acc3 JOIN {_SEVERE} USING (Num_Acc)),
w AS (SELECT agg, count(*) AS n, sum(s) AS s FROM (SELECT DISTINCT Num_Acc, agg, s FROM r) GROUP BY agg),
p AS (SELECT x.f[1] AS factor_a, x.f[2] AS value_a, y.f[1] AS factor_b, y.f[2] AS value_b, x.agg, count(*) AS n, sum(x.s) AS a
    FROM r x JOIN r y ON x.Num_Acc = y.Num_Acc AND x.f[3] < y.f[3] GROUP BY ALL)
SELECT factor_a, value_a, factor_b, value_b, CAST(sum(p.n) AS BIGINT) AS accidents, CAST(sum(a) AS BIGINT) AS severe_accidents,
    sum(a) / sum(p.n) AS severe_share,
    sum(a * ((w.n - w.s) - (p.n - a)) / w.n) / nullif(sum((p.n - a) * (w.s - a) / w.n), 0) AS odds_ratio
FROM p JOIN w USING (agg) GROUP BY ALL"""

YEARLY_CODE_CHANGES_SQL = "WITH v AS (" + " UNION ALL ".join(
    f"SELECT '{table}' AS t, '{name}' AS c, Num_Acc[:4] AS y, coalesce({sql_int(chr(34) + name + chr(34))}::VARCHAR, '-') AS v FROM {table}"
    for table, columns in INT_CODE_COLUMNS.items() for name in columns if name != "an") + """),
n AS (SELECT t, c, y, count(*) AS n, lag(y) OVER (PARTITION BY t, c ORDER BY y) AS b FROM v GROUP BY t, c, y),
s AS (SELECT t, c, y, v, count(*) / any_value(n.n) AS p FROM v JOIN n USING (t, c, y) GROUP BY t, c, y, v),
j AS (SELECT n.t, n.c, n.y, s.v, p, 0 AS q FROM n JOIN s USING (t, c, y) WHERE b IS NOT NULL
    UNION ALL SELECT n.t, n.c, n.y, s.v, 0, p FROM n JOIN s ON s.t = n.t AND s.c = n.c AND s.y = n.b),
k AS (SELECT t, c, y, v, sum(p) AS p, sum(q) AS q FROM j GROUP BY t, c, y, v)
SELECT t AS table_name, c AS column_name, y AS filing_year, any_value(n.n) AS "rows",
    count(*) FILTER (WHERE q = 0) AS new_values, count(*) FILTER (WHERE p = 0) AS lost_values,
    sum(CASE WHEN p > 0 THEN p * log2(2 * p / (p + q)) / 2 ELSE 0 END + CASE WHEN q > 0 THEN q * log2(2 * q / (p + q)) / 2 ELSE 0 END)
    AS divergence FROM k JOIN n USING (t, c, y) GROUP BY t, c, y"""
