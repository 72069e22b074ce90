"""Building blocks of the reference SQL that states what the jobs compute.

The reference queries run on DuckDB over views named like the raw tables
(`caracteristiques`, `lieux`, `vehicules`, `usagers`, `code_labels`). They
are written from the definitions of the results, independently of the Spark
plans, and the tests compare the two.
"""

from __future__ import annotations

_INT_TEXT = r"^\s*[+-]?\d+(\.\d*)?\s*$"
_INT_HEAD = r"^\s*([+-]?\d+)"
_ZERO_TEXT = r"^\s*([+-]\.\d*|\.\d+)\s*$"
_ZERO_TEXT_WITH_DOT = r"^\s*[+-]?\.\d*\s*$"
_DECIMAL_TEXT = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def sql_int(x: str, dot_is_null: bool = True) -> str:
    """Lenient integer reading of a text expression, in DuckDB SQL."""
    zero = _ZERO_TEXT if dot_is_null else _ZERO_TEXT_WITH_DOT
    return (f"(CASE WHEN regexp_matches({x}, '{_INT_TEXT}') "
            f"THEN TRY_CAST(regexp_extract({x}, '{_INT_HEAD}', 1) AS INTEGER) "
            f"WHEN regexp_matches({x}, '{zero}') THEN 0 END)")


def sql_double(x: str) -> str:
    """Decimal-comma reading of a text expression as DOUBLE, in DuckDB SQL."""
    t = f"replace({x}, ',', '.')"
    return f"(CASE WHEN regexp_matches({t}, '{_DECIMAL_TEXT}') THEN TRY_CAST(trim({t}) AS DOUBLE) END)"


def sql_hour(hrmn: str) -> str:
    return f"(CASE WHEN contains({hrmn}, ':') THEN {sql_int(f'split_part({hrmn}, chr(58), 1)', False)} END)"


def sql_minute(hrmn: str) -> str:
    return f"(CASE WHEN contains({hrmn}, ':') THEN {sql_int(f'split_part({hrmn}, chr(58), 2)', False)} END)"


def sql_slot(h: str) -> str:
    return (f"(CASE WHEN {h} BETWEEN 0 AND 5 THEN 'nuit' WHEN {h} BETWEEN 6 AND 8 THEN 'matin_trafic' "
            f"WHEN {h} BETWEEN 9 AND 11 THEN 'matinee' WHEN {h} BETWEEN 12 AND 13 THEN 'midi' "
            f"WHEN {h} BETWEEN 14 AND 16 THEN 'apres_midi' WHEN {h} BETWEEN 17 AND 19 THEN 'soir_trafic' "
            f"WHEN {h} BETWEEN 20 AND 23 THEN 'soiree' ELSE 'inconnu' END)")


def sql_weekday(an: str, mois: str, jour: str) -> str:
    """Day of week 1 (Sunday) to 7 (Saturday) of a real date with a four-digit year."""
    d = (f"(CASE WHEN {an} BETWEEN 1000 AND 9999 AND {mois} BETWEEN 1 AND 12 AND {jour} BETWEEN 1 AND 31 "
         f"THEN TRY_CAST(printf('%04d-%02d-%02d', {an}, {mois}, {jour}) AS DATE) END)")
    return f"(dayofweek({d}) + 1)"


def sql_rate(graves: str, total: str) -> str:
    return f"round(CAST({graves} AS DOUBLE) / {total} * 100, 2)"


# Cleaned accidents, cleaned locations, both rollups and the merged rows.
MERGED_CTES = f"""
acc AS (
  SELECT Num_Acc, hrmn, dep, com, adr,
    {sql_int('jour')} AS jour, {sql_int('mois')} AS mois, {sql_int('an')} AS an,
    {sql_int('lum')} AS lum_raw, {sql_int('atm')} AS atm_raw, {sql_int('col')} AS col_raw,
    {sql_int('"int"')} AS int_raw, {sql_int('agg')} AS agg_raw,
    {sql_double('lat')} AS lat, {sql_double('long')} AS long,
    {sql_hour('hrmn')} AS heure, {sql_minute('hrmn')} AS minute
  FROM caracteristiques
),
acc2 AS (
  SELECT *,
    CASE WHEN lum_raw IS NULL OR lum_raw IN (-1, 0) THEN 1 ELSE lum_raw END AS lum,
    CASE WHEN atm_raw IS NULL OR atm_raw = -1 THEN 1 ELSE atm_raw END AS atm,
    CASE WHEN col_raw IS NULL OR col_raw = -1 THEN 7 ELSE col_raw END AS col,
    CASE WHEN int_raw IS NULL OR int_raw = 0 THEN 1 ELSE int_raw END AS "int",
    CASE WHEN agg_raw IS NULL OR agg_raw = 0 THEN 2 ELSE agg_raw END AS agg,
    {sql_slot('heure')} AS tranche_horaire,
    {sql_weekday('an', 'mois', 'jour')} AS jour_semaine
  FROM acc
),
acc3 AS (
  SELECT *, CASE WHEN jour_semaine IN (1, 7) THEN 1 ELSE 0 END AS weekend FROM acc2
),
loc AS (
  SELECT Num_Acc AS l_key, 1 AS has_loc,
    COALESCE({sql_int('catr')}, 0) AS catr,
    CASE WHEN {sql_int('circ')} IS NULL OR {sql_int('circ')} = -1 THEN 0 ELSE {sql_int('circ')} END AS circ,
    COALESCE({sql_int('nbv')}, 2) AS nbv,
    CASE WHEN {sql_int('prof')} IS NULL OR {sql_int('prof')} = -1 THEN 1 ELSE {sql_int('prof')} END AS prof,
    CASE WHEN {sql_int('plan')} IS NULL OR {sql_int('plan')} = -1 THEN 1 ELSE {sql_int('plan')} END AS plan,
    CASE WHEN {sql_int('surf')} IS NULL OR {sql_int('surf')} = -1 THEN 1 ELSE {sql_int('surf')} END AS surf,
    CASE WHEN {sql_int('infra')} IS NULL OR {sql_int('infra')} = -1 THEN 0 ELSE {sql_int('infra')} END AS infra,
    CASE WHEN {sql_int('situ')} IS NULL OR {sql_int('situ')} = -1 THEN 1 ELSE {sql_int('situ')} END AS situ,
    CASE WHEN {sql_int('vma')} IS NULL OR {sql_int('vma')} = 0 THEN 50 ELSE {sql_int('vma')} END AS vma
  FROM lieux
),
veh AS (
  SELECT Num_Acc AS v_key, count(*) AS v_n, max(c) AS catv_max,
    count(*) FILTER (WHERE c = 7) AS v_vl, count(*) FILTER (WHERE c BETWEEN 13 AND 17) AS v_pl,
    count(*) FILTER (WHERE c BETWEEN 30 AND 34) AS v_2rm, count(*) FILTER (WHERE c = 1) AS v_velo
  FROM (SELECT Num_Acc, {sql_int('catv')} AS c FROM vehicules) GROUP BY Num_Acc
),
per AS (
  SELECT Num_Acc AS p_key, max(g) AS gravite_max, count(*) AS nb_usagers,
    count(*) FILTER (WHERE g = 2) AS nb_tues, count(*) FILTER (WHERE g = 3) AS nb_hospitalises,
    count(*) FILTER (WHERE g = 4) AS nb_blesses_legers,
    CASE WHEN max(g) <= 3 THEN 1 ELSE 0 END AS accident_grave
  FROM (SELECT Num_Acc, {sql_int('grav')} AS g FROM usagers) GROUP BY Num_Acc
),
merged AS (
  SELECT a.*, COALESCE(l.has_loc, 0) AS has_loc, l.catr, l.circ, l.nbv, l.prof, l.plan, l.surf,
    l.infra, l.situ, l.vma,
    CAST(COALESCE(v.v_n, 0) AS BIGINT) AS nb_vehicules, CAST(COALESCE(v.v_vl, 0) AS BIGINT) AS nb_vl,
    CAST(COALESCE(v.v_pl, 0) AS BIGINT) AS nb_pl, CAST(COALESCE(v.v_2rm, 0) AS BIGINT) AS nb_2rm,
    CAST(COALESCE(v.v_velo, 0) AS BIGINT) AS nb_velo,
    CASE WHEN COALESCE(v.v_pl, 0) > 0 THEN 1 ELSE 0 END AS has_pl, v.catv_max,
    p.gravite_max, p.nb_usagers, p.nb_tues, p.nb_hospitalises, p.nb_blesses_legers, p.accident_grave
  FROM acc3 a
  LEFT JOIN loc l ON a.Num_Acc = l.l_key
  LEFT JOIN veh v ON a.Num_Acc = v.v_key
  JOIN per p ON a.Num_Acc = p.p_key
),
extract AS (
  SELECT * FROM merged
  WHERE has_loc = 1 AND jour IS NOT NULL AND mois IS NOT NULL AND heure IS NOT NULL AND minute IS NOT NULL
)"""


def with_merged(select: str) -> str:
    """A full query: the merged-row CTEs followed by `select`."""
    return f"WITH {MERGED_CTES}\n{select}"


def rate_table_sql(factor: str, source: str = "merged") -> str:
    """Rate table of one factor over `source`, highest rate first, NULL a group."""
    return with_merged(
        f"SELECT {factor}, count(*) AS total, count(*) FILTER (WHERE accident_grave = 1) AS graves, "
        f"{sql_rate('count(*) FILTER (WHERE accident_grave = 1)', 'count(*)')} AS taux_gravite "
        f"FROM {source} GROUP BY {factor} ORDER BY taux_gravite DESC, {factor} ASC NULLS LAST")
