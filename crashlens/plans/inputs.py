"""Shared inputs of the jobs: raw tables, label table, merged table and extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crashlens.operators.features import viz_extract
from crashlens.operators.merge import merge_accidents
from crashlens.sources.readers import load_code_labels, load_raw_tables


def raw(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The four raw tables of a data folder, all text, columns bound by position."""
    return load_raw_tables(spark, data_dir)


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The display-label table of a data folder."""
    return load_code_labels(spark, data_dir)


def merged(spark: SparkSession, data_dir: str, rule: str = "max_code",
           include_types: bool = False) -> DataFrame:
    """The merged analysis table of a data folder."""
    return merge_accidents(raw(spark, data_dir), rule=rule, include_types=include_types)


def extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The visualisation extract of a data folder: complete merged rows, 19 columns."""
    return viz_extract(merged(spark, data_dir))
