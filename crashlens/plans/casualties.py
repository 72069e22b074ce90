"""Jobs that count every accident, vehicle and person once: trend, hotspots, vehicle pairs, accident table.

Child rows that repeat an id are copies, so each id counts once. Persons and
vehicles are counted per accident before any join, which keeps an accident with
very many of them from gathering in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.codes import GRAV_HOSPITALISED, GRAV_KILLED, GRAV_LIGHT
from crashlens.functions.parsing import calendar_date_sql, lenient_int
from crashlens.operators.cleaning import clean_code_columns, clean_coordinates
from crashlens.operators.merge import join_tables, task_count
from crashlens.plans import inputs
from crashlens.plans.sqlparts import sql_double, sql_int
from crashlens.session import scratch_path

INJURIES = {"killed": GRAV_KILLED, "hospitalised": GRAV_HOSPITALISED, "lightly_injured": GRAV_LIGHT, "unhurt": 1}


def count_persons(persons: DataFrame, *by: str) -> DataFrame:
    """Different persons, and those of each injury, by the given columns."""
    once = persons.withColumn("grav", lenient_int("grav")).dropDuplicates(["id_usager"])
    return once.groupBy(*by).agg(F.count("*").alias("persons"), *[
        F.count_if(F.col("grav") == code).alias(name) for name, code in INJURIES.items()])


def monthly_casualty_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accidents and casualties of every month, deaths over twelve months and against the year before."""
    tables = inputs.raw(spark, data_dir)
    dated = clean_code_columns(tables["caracteristiques"], ("an", "mois")).where(
        "an BETWEEN 1000 AND 9999 AND mois BETWEEN 1 AND 12").selectExpr(
        "Num_Acc", "make_date(an, mois, 1) AS month")
    counts = ["killed", "hospitalised", "lightly_injured"]
    months = join_tables(dated, count_persons(tables["usagers"], "Num_Acc"), how="left").groupBy("month").agg(
        F.count("*").alias("accidents"), *[F.sum(name).alias(name) for name in counts])
    calendar = dated.agg(F.min("month").alias("a"), F.max("month").alias("b")).where("a IS NOT NULL").select(
        F.explode(F.expr("sequence(a, b, INTERVAL 1 MONTH)")).alias("month"))
    in_order = Window.orderBy("month")  # one row per month
    trend = calendar.join(months, "month", "left").fillna(0)
    return trend.withColumn("killed_12_months", F.when(
        F.row_number().over(in_order) >= 12, F.sum("killed").over(in_order.rowsBetween(-11, 0)))
    ).withColumn("killed_change", F.col("killed") - F.lag("killed", 12).over(in_order)).orderBy("month")


def casualty_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tenth-of-a-degree cells with their accidents, severe ones and Getis-Ord Gi* score."""
    tables = inputs.raw(spark, data_dir)
    severe = tables["usagers"].where(lenient_int("grav").isin(GRAV_KILLED, GRAV_HOSPITALISED)).select(
        "Num_Acc", F.lit(1).alias("severe")).distinct()
    placed = clean_coordinates(tables["caracteristiques"]).where(
        "lat != 0 AND long != 0 AND abs(lat) <= 90 AND abs(long) <= 180")
    cells = join_tables(placed, severe, how="left").groupBy(
        F.expr("int(floor(lat * 10))").alias("cell_lat"), F.expr("int(floor(long * 10))").alias("cell_long")).agg(
        F.count("*").alias("accidents"), F.count("severe").alias("severe_accidents"))
    around = [F.struct((F.col("cell_lat") + i).alias("cell_lat"), (F.col("cell_long") + j).alias("cell_long"))
              for i in (-1, 0, 1) for j in (-1, 0, 1)]
    nearby = cells.select(F.explode(F.array(*around)).alias("at"), "severe_accidents").groupBy(
        "at.cell_lat", "at.cell_long").agg(F.count("*").alias("w"), F.sum("severe_accidents").alias("s"))
    n, mean, deviation = cells.agg(F.count("*"), F.avg("severe_accidents"), F.stddev_pop("severe_accidents")).first()
    spread = F.lit(deviation) * F.sqrt(F.try_divide(n * F.col("w") - F.col("w") ** 2, F.lit(n - 1)))
    return cells.join(nearby, ["cell_lat", "cell_long"]).select(
        "cell_lat", "cell_long", "accidents", "severe_accidents",
        F.round(F.try_divide(F.col("s") - F.lit(mean) * F.col("w"), spread), 4).alias("z_score"))


def casualties_by_vehicle_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Casualties among the occupants of each vehicle class against each other, in two-vehicle accidents."""
    tables = inputs.raw(spark, data_dir)
    vehicles = tables["vehicules"].withColumn("catv", lenient_int("catv")).dropDuplicates(["id_vehicule"]).select(
        "Num_Acc", F.struct("id_vehicule", F.expr(
            "CASE WHEN catv = 7 THEN 'vl' WHEN catv BETWEEN 13 AND 17 THEN 'pl' WHEN catv BETWEEN 30 AND 34 "
            "THEN '2rm' WHEN catv = 1 THEN 'velo' ELSE 'autre' END").alias("class")).alias("v"))
    pairs = join_tables(vehicles.groupBy("Num_Acc").agg(
        F.count("*").alias("n"), F.min("v").alias("a"), F.max("v").alias("b")).where("n = 2"),
        tables["caracteristiques"].select("Num_Acc"), how="left_semi")
    own = pairs.select("Num_Acc", F.explode(F.expr(
        "array(struct(a AS own, b.class AS other), struct(b AS own, a.class AS other))")).alias("p")).select(
        "Num_Acc", F.col("p.own.id_vehicule").alias("id_vehicule"), F.col("p.own.class").alias("own_class"),
        F.col("p.other").alias("other_class"))
    occupants = count_persons(tables["usagers"].where(~lenient_int("catu").eqNullSafe(3)), "Num_Acc", "id_vehicule")
    return join_tables(own, occupants, ["Num_Acc", "id_vehicule"], "left").fillna(0).groupBy("own_class", "other_class").agg(
        F.count("*").alias("vehicles"), F.sum("persons").alias("occupants"), F.sum("killed").alias("killed"),
        F.sum("hospitalised").alias("hospitalised")).withColumn(
        "severe_share", F.try_divide(F.col("killed") + F.col("hospitalised"), F.col("occupants")))


def dated_accidents(accidents: DataFrame, *more: str) -> DataFrame:
    """Num_Acc, `accident_date` (NULL unless it is real) and department code, with `more` columns as given."""
    dep = F.upper(F.trim("dep"))
    return clean_code_columns(accidents, ("an", "mois", "jour")).select(
        "Num_Acc", F.expr(calendar_date_sql("an", "mois", "jour")).alias("accident_date"),
        F.when(dep.rlike("^[0-9]$"), F.concat(F.lit("0"), dep)).when(dep != "", dep).alias("dep"), *more)


def of_unknown_accidents(rows: DataFrame, accidents: DataFrame) -> DataFrame:
    """Whole rows without an accident, found in tasks whose size does not follow the table's."""
    tasks = task_count(rows)
    return join_tables(rows.repartition(tasks, "Num_Acc"), accidents.select("Num_Acc").repartition(tasks, "Num_Acc"),
                       how="left_anti")


def write_accident_table(tables: dict[str, DataFrame], out_dir: str) -> str:
    """Write one corrected row per accident to `<out_dir>/accidents`, replacing the earlier table.

    Child rows of unknown accidents go to `<out_dir>/quarantine`, as their table's
    name, the accident number and the whole row as JSON. Returns the table's path.
    """
    raw = tables["caracteristiques"]
    children = [tables["lieux"].distinct().groupBy("Num_Acc").agg(F.count("*").alias("locations")),
                tables["vehicules"].dropDuplicates(["id_vehicule"]).groupBy("Num_Acc").agg(F.count("*").alias("vehicles")),
                count_persons(tables["usagers"], "Num_Acc")]
    counts = ["locations", "vehicles", "persons", *INJURIES]
    table = reduce(lambda left, right: join_tables(left, right, how="left"), children, dated_accidents(raw)).fillna(0, counts)
    table.select("Num_Acc", "accident_date", "dep", *counts).write.mode("overwrite").parquet(f"{out_dir}/accidents")
    unknown = [of_unknown_accidents(tables[name], raw).select(
        F.lit(name).alias("source_table"), "Num_Acc", F.to_json(F.struct("*")).alias("row"))
        for name in ("lieux", "vehicules", "usagers")]
    reduce(DataFrame.union, unknown).write.mode("overwrite").parquet(f"{out_dir}/quarantine")
    return f"{out_dir}/accidents"


def build_accident_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One corrected row per accident, written to a fresh folder and read back."""
    return spark.read.parquet(write_accident_table(inputs.raw(spark, data_dir), scratch_path(spark, "accidents")))


_PERSONS = (f"(SELECT DISTINCT id_usager, id_vehicule, Num_Acc, {sql_int('grav')} AS g, {sql_int('catu')} AS role "
            "FROM usagers)")

MONTHLY_CASUALTY_TREND_SQL = f"""
WITH a AS (SELECT Num_Acc, make_date(y, m, 1) AS month FROM (SELECT Num_Acc, {sql_int('an')} AS y,
    {sql_int('mois')} AS m FROM caracteristiques) WHERE y BETWEEN 1000 AND 9999 AND m BETWEEN 1 AND 12),
days AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM a),
counts AS (SELECT d.month, count(DISTINCT a.Num_Acc) AS accidents, count(*) FILTER (WHERE g = 2) AS killed,
    count(*) FILTER (WHERE g = 3) AS hospitalised, count(*) FILTER (WHERE g = 4) AS lightly_injured
    FROM days d LEFT JOIN a ON a.month = d.month LEFT JOIN {_PERSONS} p ON p.Num_Acc = a.Num_Acc GROUP BY d.month)
SELECT month, accidents, killed, hospitalised, lightly_injured,
    CASE WHEN row_number() OVER w >= 12 THEN CAST(sum(killed) OVER (ORDER BY month ROWS 11 PRECEDING) AS BIGINT) END
    AS killed_12_months, killed - lag(killed, 12) OVER w AS killed_change
FROM counts WINDOW w AS (ORDER BY month) ORDER BY month"""

CASUALTY_HOTSPOTS_SQL = f"""
WITH c AS (SELECT CAST(floor(lat * 10) AS INTEGER) AS i, CAST(floor(long * 10) AS INTEGER) AS j, count(*) AS n,
    count(*) FILTER (WHERE Num_Acc IN (SELECT Num_Acc FROM {_PERSONS} WHERE g IN (2, 3))) AS x
    FROM (SELECT Num_Acc, {sql_double('lat')} AS lat, {sql_double('long')} AS long FROM caracteristiques)
    WHERE lat <> 0 AND long <> 0 AND abs(lat) <= 90 AND abs(long) <= 180 GROUP BY 1, 2),
t AS (SELECT count(*) AS n, avg(x) AS m, stddev_pop(x) AS d FROM c),
near AS (SELECT a.i, a.j, count(*) AS w, sum(b.x) AS s FROM c a JOIN c b
    ON b.i BETWEEN a.i - 1 AND a.i + 1 AND b.j BETWEEN a.j - 1 AND a.j + 1 GROUP BY a.i, a.j)
SELECT c.i AS cell_lat, c.j AS cell_long, c.n AS accidents, x AS severe_accidents,
    round((s - m * w) / nullif(d * sqrt((t.n * w - w * w) / nullif(t.n - 1, 0)), 0), 4) AS z_score
FROM c JOIN near ON near.i = c.i AND near.j = c.j CROSS JOIN t"""

CASUALTIES_BY_VEHICLE_PAIR_SQL = f"""
WITH v AS (SELECT DISTINCT Num_Acc, id_vehicule, CASE WHEN c = 7 THEN 'vl' WHEN c BETWEEN 13 AND 17 THEN 'pl'
    WHEN c BETWEEN 30 AND 34 THEN '2rm' WHEN c = 1 THEN 'velo' ELSE 'autre' END AS class
    FROM (SELECT *, {sql_int('catv')} AS c FROM vehicules) WHERE Num_Acc IN (SELECT Num_Acc FROM caracteristiques)),
two AS (SELECT * FROM v WHERE Num_Acc IN (SELECT Num_Acc FROM v GROUP BY Num_Acc HAVING count(*) = 2)),
own AS (SELECT a.*, b.class AS other FROM two a JOIN two b ON a.Num_Acc = b.Num_Acc AND a.id_vehicule <> b.id_vehicule)
SELECT class AS own_class, other AS other_class, count(DISTINCT own.id_vehicule) AS vehicles,
    count(p.id_usager) AS occupants, count(*) FILTER (WHERE g = 2) AS killed,
    count(*) FILTER (WHERE g = 3) AS hospitalised,
    count(*) FILTER (WHERE g IN (2, 3)) / nullif(count(p.id_usager), 0) AS severe_share
FROM own LEFT JOIN {_PERSONS} p ON p.Num_Acc = own.Num_Acc AND p.id_vehicule = own.id_vehicule
    AND role IS DISTINCT FROM 3 GROUP BY class, other"""

DATED_ACCIDENTS_SQL = f"""
SELECT Num_Acc, hrmn, CASE WHEN y BETWEEN 1000 AND 9999 AND m BETWEEN 1 AND 12 AND d BETWEEN 1 AND 31
    THEN TRY_CAST(printf('%04d-%02d-%02d', y, m, d) AS DATE) END AS accident_date,
    CASE WHEN regexp_full_match(dep, '[0-9]') THEN '0' || dep ELSE dep END AS dep
FROM (SELECT Num_Acc, hrmn, {sql_int('an')} AS y, {sql_int('mois')} AS m, {sql_int('jour')} AS d,
    nullif(upper(trim(dep)), '') AS dep FROM caracteristiques)"""

BUILD_ACCIDENT_TABLE_SQL = f"""
WITH p AS (SELECT Num_Acc, count(*) AS n, count(*) FILTER (WHERE g = 2) AS k, count(*) FILTER (WHERE g = 3) AS h,
    count(*) FILTER (WHERE g = 4) AS l, count(*) FILTER (WHERE g = 1) AS u FROM {_PERSONS} GROUP BY Num_Acc),
a AS ({DATED_ACCIDENTS_SQL})
SELECT a.Num_Acc, accident_date, dep,
    coalesce(s.n, 0) AS locations, coalesce(v.n, 0) AS vehicles, coalesce(p.n, 0) AS persons, coalesce(k, 0) AS killed,
    coalesce(h, 0) AS hospitalised, coalesce(l, 0) AS lightly_injured, coalesce(u, 0) AS unhurt
FROM a LEFT JOIN p USING (Num_Acc)
LEFT JOIN (SELECT Num_Acc, count(*) AS n FROM (SELECT DISTINCT * FROM lieux) GROUP BY Num_Acc) s USING (Num_Acc)
LEFT JOIN (SELECT Num_Acc, count(DISTINCT id_vehicule) AS n FROM vehicules GROUP BY Num_Acc) v USING (Num_Acc)"""
