"""Parquet readers for the call record tables under one root folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from callscope.sources.schemas import TABLES


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema; column pruning and filters
    reach the Parquet scan."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def read_with_extra_keys(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table with its declared columns first and any others that its files hold."""
    found = spark.read.option("mergeSchema", "true").parquet(table_path(root, name)).schema
    extra = [f for f in found if f.name not in TABLES[name].names]
    return spark.read.schema(StructType([*TABLES[name], *extra])).parquet(table_path(root, name))


class CallTables:
    """Lazy accessors for the tables of one corpus root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLES:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
