"""Account jobs: health scores and the outreach lists built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from callscope.config import DEFAULT_CONFIG, CallConfig
from callscope.operators import accounts as A
from callscope.plans.common import themed_calls
from callscope.session import materialize


def _health(calls: DataFrame) -> DataFrame:
    """Health scores from a rollup written once (one row per account), so the
    call table is built once for both the per-account rows and the largest
    signal."""
    return A.scores_from_rollup(materialize(A.account_rollup(calls), "account_rollup"))


def account_health(spark: SparkSession, root: str, config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    return _health(themed_calls(spark, root, config))


def weakest_accounts(spark: SparkSession, root: str, n: int = 8, config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    return A.weakest_accounts(_health(themed_calls(spark, root, config)), n)


def account_extremes(spark: SparkSession, root: str, config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    return A.account_extremes(_health(themed_calls(spark, root, config)))


def competitor_risk_accounts(spark: SparkSession, root: str, threshold: float = 50.0,
                             config: CallConfig = DEFAULT_CONFIG) -> DataFrame:
    calls = themed_calls(spark, root, config)
    return A.competitor_risk_accounts(_health(calls), calls, threshold)
