"""Typing and cleaning of the raw accident and location tables.

Every step is a projection over one table: no shuffle, no Python, and each
output column is a built-in expression, so Catalyst collapses the whole
cleaning into one generated-code stage right after the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from crashlens.functions.codes import (
    ACCIDENT_DEFAULTS,
    ACCIDENT_INT_COLUMNS,
    LOCATION_DEFAULTS,
    LOCATION_INT_COLUMNS,
    impute_sql,
    time_slot_sql,
)
from crashlens.functions.parsing import (
    decimal_comma_double_sql,
    hour_sql,
    lenient_int_sql,
    minute_sql,
    ref,
    weekday_sql,
)
from crashlens.sources.schemas import RAW_COLUMNS

# Columns of the cleaned accident table, in order.
CLEAN_ACCIDENT_COLUMNS: tuple[str, ...] = RAW_COLUMNS["caracteristiques"] + (
    "heure", "minute", "tranche_horaire", "jour_semaine", "weekend",
)


def _project(df: DataFrame, exprs: dict[str, str]) -> DataFrame:
    """Apply a projection given as {output name: SQL expression} in one call."""
    return df.selectExpr(*[f"{e} AS {ref(name)}" for name, e in exprs.items()])


def _with(df: DataFrame, exprs: dict[str, str]) -> DataFrame:
    """Replace or add the given columns, keeping every other column in place."""
    out = {c: ref(c) for c in df.columns}
    out.update(exprs)
    return _project(df, out)


def clean_code_columns(df: DataFrame, cols: tuple[str, ...] | list[str]) -> DataFrame:
    """Type code columns as integers, in place; blank, `.` and junk become NULL."""
    return _with(df, {c: lenient_int_sql(ref(c)) for c in cols})


def clean_coordinates(df: DataFrame, cols: tuple[str, ...] | list[str] = ("lat", "long")) -> DataFrame:
    """Type coordinates written with a decimal comma as doubles, in place."""
    return _with(df, {c: decimal_comma_double_sql(ref(c)) for c in cols})


def derive_time_of_day(df: DataFrame, time_col: str = "hrmn") -> DataFrame:
    """Add `heure` and `minute` from an `HH:MM` text; both NULL without a `:`."""
    t = ref(time_col)
    return _with(df, {"heure": hour_sql(t), "minute": minute_sql(t)})


def derive_time_slot(df: DataFrame, hour_col: str = "heure") -> DataFrame:
    """Add `tranche_horaire`, the named slot of the hour."""
    return _with(df, {"tranche_horaire": time_slot_sql(ref(hour_col))})


def derive_calendar(df: DataFrame) -> DataFrame:
    """Add `jour_semaine` (1 Sunday to 7 Saturday) and `weekend` from typed day, month, year.

    A date that does not exist, or a year without four digits, gives a NULL
    day of week and `weekend` 0.
    """
    day = weekday_sql(ref("an"), ref("mois"), ref("jour"))
    return _with(df, {"jour_semaine": day,
                      "weekend": f"CASE WHEN {day} IN (1, 7) THEN 1 ELSE 0 END"})


def impute_codes(df: DataFrame, rules: dict[str, tuple[tuple[int, ...], int]]) -> DataFrame:
    """Replace NULL and per-column sentinels of typed code columns with defaults."""
    return _with(df, {c: impute_sql(ref(c), s, d) for c, (s, d) in rules.items()})


def clean_accidents(raw: DataFrame,
                    defaults: dict[str, tuple[tuple[int, ...], int]] | None = None) -> DataFrame:
    """The accident table typed and cleaned: 20 columns.

    Codes become integers, five of them are defaulted, coordinates become
    doubles, and the time and date give hour, minute, time slot, day of week
    and weekend flag. `hrmn`, `dep`, `com` and `adr` stay as text. The
    result is two projections (typing, then deriving), each sent to Spark in
    one call, which Catalyst collapses into one.
    """
    rules = ACCIDENT_DEFAULTS if defaults is None else defaults
    typed = {c: ref(c) for c in RAW_COLUMNS["caracteristiques"]}
    typed.update({c: lenient_int_sql(ref(c)) for c in ACCIDENT_INT_COLUMNS})
    typed.update({c: decimal_comma_double_sql(ref(c)) for c in ("lat", "long")})
    typed["heure"] = hour_sql(ref("hrmn"))
    typed["minute"] = minute_sql(ref("hrmn"))
    stage = _project(raw, typed)
    day = weekday_sql(ref("an"), ref("mois"), ref("jour"))
    out = {c: ref(c) for c in typed}
    out.update({c: impute_sql(ref(c), s, d) for c, (s, d) in rules.items()})
    out["tranche_horaire"] = time_slot_sql(ref("heure"))
    out["jour_semaine"] = day
    out["weekend"] = f"CASE WHEN {day} IN (1, 7) THEN 1 ELSE 0 END"
    return _project(stage, {c: out[c] for c in CLEAN_ACCIDENT_COLUMNS})


def clean_locations(raw: DataFrame,
                    defaults: dict[str, tuple[tuple[int, ...], int]] | None = None) -> DataFrame:
    """The location table with nine code columns typed and defaulted: 18 columns.

    The other columns (road name, indexes, reserved lane, milestones and
    widths) stay as text. Repeated rows and rows of unknown accidents stay.
    """
    rules = LOCATION_DEFAULTS if defaults is None else defaults
    typed = {c: ref(c) for c in RAW_COLUMNS["lieux"]}
    typed.update({c: lenient_int_sql(ref(c)) for c in LOCATION_INT_COLUMNS})
    out = {c: ref(c) for c in typed}
    out.update({c: impute_sql(ref(c), s, d) for c, (s, d) in rules.items()})
    return _project(_project(raw, typed), out)
