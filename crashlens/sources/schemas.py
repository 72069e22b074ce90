"""Fixed schemas of the raw road-accident files and of the exports.

The national files are read as text only: every raw column is a string and
columns bind by their position in the file, so the order below is the file
order and must not change.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Column names of each raw table, in file order.
RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    "caracteristiques": (
        "Num_Acc", "jour", "mois", "an", "hrmn", "lum", "dep", "com", "agg", "int",
        "atm", "col", "adr", "lat", "long",
    ),
    "lieux": (
        "Num_Acc", "catr", "voie", "v1", "v2", "circ", "nbv", "vosp", "prof", "pr", "pr1",
        "plan", "lartpc", "larrout", "surf", "infra", "situ", "vma",
    ),
    "vehicules": (
        "Num_Acc", "id_vehicule", "num_veh", "senc", "catv", "obs", "obsm", "choc", "manv",
        "motor", "occutc",
    ),
    "usagers": (
        "Num_Acc", "id_usager", "id_vehicule", "num_veh", "place", "catu", "grav", "sexe",
        "an_nais", "trajet", "secu1", "secu2", "secu3", "locp", "actp", "etatp",
    ),
}

RAW_TABLES: tuple[str, ...] = ("caracteristiques", "lieux", "vehicules", "usagers")
CHILD_TABLES: tuple[str, ...] = ("lieux", "vehicules", "usagers")

LABEL_TABLE = "code_labels"
LABEL_COLUMNS: tuple[str, ...] = ("factor", "code", "label")


def text_schema(columns: tuple[str, ...] | list[str]) -> T.StructType:
    """An all-string, all-nullable schema for the given column names."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in columns])


def raw_schema(table: str) -> T.StructType:
    """The all-text schema of one raw table."""
    return text_schema(RAW_COLUMNS[table])


# Columns of the visualisation extract, in export order.
EXTRACT_COLUMNS: tuple[str, ...] = (
    "Num_Acc", "heure", "tranche_horaire", "lum", "atm", "dep", "agg", "catr",
    "nb_vehicules", "nb_vl", "nb_pl", "nb_2rm", "has_pl", "weekend", "nb_tues",
    "nb_hospitalises", "accident_grave", "lat", "long",
)

# Columns of one predictions export, in export order.
PREDICTION_COLUMNS: tuple[str, ...] = (
    "Num_Acc", "label", "prediction", "proba_accident_grave", "heure", "lum", "atm", "dep",
    "agg", "nb_vehicules",
)

METRIC_COLUMNS: tuple[str, ...] = ("model", "accuracy", "precision", "recall", "f1", "auc")

EXTRACT_SCHEMA = T.StructType([
    T.StructField("Num_Acc", T.StringType()),
    T.StructField("heure", T.IntegerType()),
    T.StructField("tranche_horaire", T.StringType()),
    T.StructField("lum", T.IntegerType()),
    T.StructField("atm", T.IntegerType()),
    T.StructField("dep", T.StringType()),
    T.StructField("agg", T.IntegerType()),
    T.StructField("catr", T.IntegerType()),
    T.StructField("nb_vehicules", T.LongType()),
    T.StructField("nb_vl", T.LongType()),
    T.StructField("nb_pl", T.LongType()),
    T.StructField("nb_2rm", T.LongType()),
    T.StructField("has_pl", T.IntegerType()),
    T.StructField("weekend", T.IntegerType()),
    T.StructField("nb_tues", T.LongType()),
    T.StructField("nb_hospitalises", T.LongType()),
    T.StructField("accident_grave", T.IntegerType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("long", T.DoubleType()),
])

PREDICTION_SCHEMA = T.StructType([
    T.StructField("Num_Acc", T.StringType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("proba_accident_grave", T.DoubleType()),
    T.StructField("heure", T.IntegerType()),
    T.StructField("lum", T.IntegerType()),
    T.StructField("atm", T.IntegerType()),
    T.StructField("dep", T.StringType()),
    T.StructField("agg", T.IntegerType()),
    T.StructField("nb_vehicules", T.LongType()),
])

METRICS_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("accuracy", T.DoubleType()),
    T.StructField("precision", T.DoubleType()),
    T.StructField("recall", T.DoubleType()),
    T.StructField("f1", T.DoubleType()),
    T.StructField("auc", T.DoubleType()),
])
