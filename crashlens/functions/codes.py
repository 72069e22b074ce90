"""Code tables of the accident files, kept as data.

Each rule here is a plain value so that callers can pass their own; the
defaults are the rules the severity reports use.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time slots by hour, bounds inclusive, in the order of the day.
TIME_SLOTS: tuple[tuple[str, int, int], ...] = (
    ("nuit", 0, 5),
    ("matin_trafic", 6, 8),
    ("matinee", 9, 11),
    ("midi", 12, 13),
    ("apres_midi", 14, 16),
    ("soir_trafic", 17, 19),
    ("soiree", 20, 23),
)
# Slot of a missing or out-of-range hour; it comes last in the day's order.
UNKNOWN_SLOT = "inconnu"
SLOT_ORDER: tuple[str, ...] = tuple(s for s, _, _ in TIME_SLOTS) + (UNKNOWN_SLOT,)

# Accident code defaults: column -> (values also replaced besides NULL, default).
ACCIDENT_DEFAULTS: dict[str, tuple[tuple[int, ...], int]] = {
    "lum": ((-1, 0), 1),
    "atm": ((-1,), 1),
    "col": ((-1,), 7),
    "int": ((0,), 1),
    "agg": ((0,), 2),
}

# Location code defaults: column -> (values also replaced besides NULL, default).
LOCATION_DEFAULTS: dict[str, tuple[tuple[int, ...], int]] = {
    "catr": ((), 0),
    "circ": ((-1,), 0),
    "prof": ((-1,), 1),
    "plan": ((-1,), 1),
    "surf": ((-1,), 1),
    "infra": ((-1,), 0),
    "situ": ((-1,), 1),
    "nbv": ((), 2),
    "vma": ((0,), 50),
}

# Integer code columns of the accident table (typed, not all defaulted).
ACCIDENT_INT_COLUMNS: tuple[str, ...] = ("jour", "mois", "an", "lum", "agg", "int", "atm", "col")
# Integer code columns of the location table.
LOCATION_INT_COLUMNS: tuple[str, ...] = tuple(LOCATION_DEFAULTS)

# Vehicle classes by category code `catv`: name -> (lowest, highest), inclusive.
VEHICLE_CLASSES: dict[str, tuple[int, int]] = {
    "vl": (7, 7),        # car
    "pl": (13, 17),      # heavy goods vehicle
    "2rm": (30, 34),     # motorised two-wheeler
    "velo": (1, 1),      # bicycle
}

# Injury codes `grav` of a person.
GRAV_KILLED = 2
GRAV_HOSPITALISED = 3
GRAV_LIGHT = 4
# An accident is labelled severe when its largest injury code is at most this.
SEVERE_MAX_CODE = 3

# The eight factors of the severity rate tables, in report order.
RATE_FACTORS: tuple[str, ...] = (
    "lum", "atm", "tranche_horaire", "agg", "catr", "nb_vehicules", "has_pl", "weekend",
)

# Model inputs: 26 numeric columns in vector order, then the one-hot time slot.
NUMERIC_FEATURES: tuple[str, ...] = (
    "heure", "minute", "jour", "mois", "weekend",
    "lum", "atm", "col", "int", "agg",
    "catr", "circ", "prof", "plan", "surf", "infra", "situ", "nbv", "vma",
    "nb_vehicules", "nb_vl", "nb_pl", "nb_2rm", "nb_velo", "has_pl", "nb_usagers",
)
CATEGORICAL_FEATURES: tuple[str, ...] = ("tranche_horaire",)


def time_slot_sql(hour: str) -> str:
    """Named time slot of the SQL expression `hour`; NULL, negative or above 23 give the unknown slot."""
    branches = " ".join(f"WHEN {hour} BETWEEN {lo} AND {hi} THEN '{name}'"
                        for name, lo, hi in TIME_SLOTS)
    return f"CASE {branches} ELSE '{UNKNOWN_SLOT}' END"


def time_slot(name: str) -> Column:
    """Named time slot of an hour column."""
    return F.expr(time_slot_sql(f"`{name}`"))


def impute_sql(x: str, sentinels: tuple[int, ...], default: int) -> str:
    """Replace NULL and the sentinel values of the SQL expression `x` with the default."""
    if not sentinels:
        return f"coalesce({x}, {default})"
    values = ", ".join(str(v) for v in sentinels)
    return f"CASE WHEN {x} IS NULL OR {x} IN ({values}) THEN {default} ELSE {x} END"


def impute(name: str, sentinels: tuple[int, ...], default: int) -> Column:
    """Replace NULL and the sentinel values of a column with the default."""
    return F.expr(impute_sql(f"`{name}`", sentinels, default))


def in_class(catv: Column, vehicle_class: str) -> Column:
    """True when a category code belongs to the named vehicle class."""
    lo, hi = VEHICLE_CLASSES[vehicle_class]
    return catv.between(lo, hi)


def severity_rate(graves: Column, total: Column) -> Column:
    """Percentage of severe rows, rounded to two places, halves up.

    The division happens first, in doubles, as the published tables do; a
    zero total gives NULL.
    """
    return F.round(F.try_divide(graves.cast("double"), total.cast("double")) * 100, 2)
