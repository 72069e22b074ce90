"""Model inputs: the visualisation extract, the feature pipeline and the train/test split.

The feature vector holds 26 numeric inputs in a fixed order followed by a
one-hot time slot. The category index is fitted once on the merged rows
(its only driver-side state is the list of slot names, bounded by the slot
table), then reused unchanged to score any later data.
"""

from __future__ import annotations

import math

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import OneHotEncoder, StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.codes import CATEGORICAL_FEATURES, NUMERIC_FEATURES
from crashlens.sources.schemas import EXTRACT_COLUMNS

LABEL = "accident_grave"
FEATURES = "features"


def complete_rows(merged: DataFrame) -> DataFrame:
    """Merged rows whose 26 numeric model inputs are all present.

    The merge defaults or zero-fills every input but these: rows need a location
    (whose road class is then set), a typed day and month, and a time with readable
    hour and minute. Only these are tested, so that codes are read once.
    """
    return merged.where(" AND ".join(f"{name} IS NOT NULL" for name in ("catr", "jour", "mois", "heure", "minute")))


def viz_extract(merged: DataFrame) -> DataFrame:
    """The 19-column visualisation extract: complete merged rows only."""
    return extract_columns(complete_rows(merged))


def extract_columns(complete: DataFrame) -> DataFrame:
    """The 19 extract columns of rows already known to be complete (such as a feature table)."""
    return complete.select(*[F.col(f"`{c}`") for c in EXTRACT_COLUMNS])


def index_stage(col: str = "tranche_horaire") -> StringIndexer:
    """Index a category by falling frequency, ties by name; unseen values share one extra index."""
    return StringIndexer(inputCol=col, outputCol=f"{col}_index", handleInvalid="keep",
                         stringOrderType="frequencyDesc")


def one_hot_stage(col: str = "tranche_horaire") -> OneHotEncoder:
    """One-hot encode an index, keeping a slot for every index including the unseen one."""
    return OneHotEncoder(inputCol=f"{col}_index", outputCol=f"{col}_vec", dropLast=False)


def assembler_stage(numeric: tuple[str, ...] = NUMERIC_FEATURES,
                    categorical: tuple[str, ...] = CATEGORICAL_FEATURES) -> VectorAssembler:
    """Assemble numeric inputs then one-hot blocks; rows with a missing input are dropped."""
    return VectorAssembler(inputCols=list(numeric) + [f"{c}_vec" for c in categorical],
                           outputCol=FEATURES, handleInvalid="skip")


def feature_pipeline(merged: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Fit the feature pipeline on the merged rows; return it and the feature table.

    The feature table keeps every merged column and adds the slot index, the
    one-hot vector and `features`; rows with a missing numeric input are
    dropped by the assembler.
    """
    stages = []
    for c in CATEGORICAL_FEATURES:
        stages += [index_stage(c), one_hot_stage(c)]
    stages.append(assembler_stage())
    model = Pipeline(stages=stages).fit(merged)
    return model, model.transform(merged)


def feature_names(numeric: tuple[str, ...] = NUMERIC_FEATURES,
                  slot_labels: list[str] | None = None) -> list[str]:
    """Names of the vector slots: the numeric inputs, then `tranche_horaire_<value>`.

    The unseen-value slot at the end of the one-hot block is named
    `tranche_horaire___unseen`.
    """
    names = list(numeric)
    for label in slot_labels or []:
        names.append(f"tranche_horaire_{label}")
    names.append("tranche_horaire___unseen")
    return names


def slot_labels(model: PipelineModel) -> list[str]:
    """The category labels of the fitted index, in index order."""
    for stage in model.stages:
        if isinstance(stage, StringIndexerModel):
            return list(stage.labelsArray[0])
    return []


def index_time_slots(merged: DataFrame) -> DataFrame:
    """Slot index of each time slot present, with its number of merged rows."""
    counts = merged.groupBy("tranche_horaire").agg(F.count(F.lit(1)).alias("rows"))
    place = F.row_number().over(Window.orderBy(F.desc("rows"), "tranche_horaire")) - 1  # few slots
    return counts.withColumn("slot_index", place.cast("double")).orderBy("slot_index")


def one_hot_time_slots(merged: DataFrame) -> DataFrame:
    """Each merged row's time slot, its index and its one-hot list (k + 1 wide)."""
    model = Pipeline(stages=[index_stage(), one_hot_stage()]).fit(merged)
    return model.transform(merged).select(
        "Num_Acc", "tranche_horaire", F.col("tranche_horaire_index").alias("slot_index"),
        vector_to_array("tranche_horaire_vec").alias("one_hot"))


def assembled_features(features: DataFrame) -> DataFrame:
    """Key, label and the feature vector as a list of doubles, one row per complete row."""
    return features.select("Num_Acc", F.col(LABEL).alias("label"),
                           vector_to_array(FEATURES).alias("features"))


def training_table(features: DataFrame) -> DataFrame:
    """Key, feature vector and label (renamed from `accident_grave`), complete rows only."""
    return features.select("Num_Acc", FEATURES, F.col(LABEL).alias("label")).dropna()


def training_partitions(table: DataFrame) -> int:
    """How many partitions to train on, from the number of rows alone.

    Follows the square root of the rows, so that both the partitions and their size
    grow with the data: 16 for 100,000 rows, 1,600 for a billion.
    """
    return math.ceil(math.sqrt(table.count()) / 20) or 1


def train_test_split(table: DataFrame, method: str = "random", seed: int = 42,
                     test_fraction: float = 0.2) -> tuple[DataFrame, DataFrame]:
    """Split into (train, test).

    `random` sends each row to the test side independently with probability
    `test_fraction`. Spark draws per partition, so the rows are first dealt by
    accident number into `training_partitions`: the sides then depend
    neither on how the input is laid out nor on the cluster. `key` decides
    by a hash of the accident number, so an accident never straddles both
    sides and repeated runs give identical sides.
    """
    if method == "random":
        dealt = table.repartition(training_partitions(table), "Num_Acc")
        train, test = dealt.randomSplit([1.0 - test_fraction, test_fraction], seed)
        return train, test
    if method == "key":
        buckets = 1000
        h = F.pmod(F.xxhash64(F.col("Num_Acc")), F.lit(buckets))
        in_test = h < int(round(test_fraction * buckets))
        return table.filter(~in_test), table.filter(in_test)
    raise ValueError(f"unknown split method: {method!r}")


def split_sizes(train: DataFrame, test: DataFrame, with_accidents: bool = False) -> DataFrame:
    """Row count (and distinct accident numbers) of each side."""
    def side(df: DataFrame, name: str) -> DataFrame:
        aggs = [F.count(F.lit(1)).alias("rows")]
        if with_accidents:
            aggs.append(F.count_distinct("Num_Acc").alias("accidents"))
        return df.agg(*aggs).select(F.lit(name).alias("side"), "*")
    return side(train, "train").unionByName(side(test, "test"))
