"""Shared inputs of the jobs: the call table, with and without themes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callscope.config import DEFAULT_CONFIG, CallConfig
from callscope.operators.calls import add_theme, build_calls
from callscope.sources.tables import read_table


def calls(spark: SparkSession, root: str, config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    return build_calls(read_table(spark, root, "meeting_info"), read_table(spark, root, "call_summaries"), config)


def themed_calls(spark: SparkSession, root: str, config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    return add_theme(calls(spark, root, config), config)


def utterances(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "utterances")
