"""Spend jobs: read the calls (and findings or missions) under ``root`` and report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cantera.operators import spend
from cantera.sources.tables import Tables


def cost_variance(spark: SparkSession, root: str) -> DataFrame:
    return spend.cost_variance(Tables(spark, root).costos_ia)


def daily_spend(spark: SparkSession, root: str) -> DataFrame:
    return spend.daily_spend(Tables(spark, root).costos_ia)


def monthly_spend(spark: SparkSession, root: str) -> DataFrame:
    return spend.monthly_spend(Tables(spark, root).costos_ia)


def cost_per_company(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return spend.cost_per_company(t.costos_ia, t.hallazgos, fan_out=True)


def cost_per_company_once(spark: SparkSession, root: str) -> DataFrame:
    """The same report with each call counted once (the figure to rely on)."""
    t = Tables(spark, root)
    return spend.cost_per_company(t.costos_ia, t.hallazgos, fan_out=False)


def estimate_costs(spark: SparkSession, root: str) -> DataFrame:
    return spend.estimate_costs(Tables(spark, root).costos_ia, spend.price_list(spark))


def price_drift(spark: SparkSession, root: str) -> DataFrame:
    return spend.price_drift(Tables(spark, root).costos_ia)


def budget_status(spark: SparkSession, root: str) -> DataFrame:
    return spend.budget_status(Tables(spark, root).costos_ia)


def spend_by_mission_type(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return spend.spend_by_mission_type(t.costos_ia, t.misiones)


def scope_budget_status(spark: SparkSession, root: str) -> DataFrame:
    """Daily and month-to-date spend against the global budget and those of mission types and strategies."""
    t = Tables(spark, root)
    return spend.scope_budget_status(t.costos_ia, t.misiones)


def calls_past_budget(spark: SparkSession, root: str) -> DataFrame:
    """Model calls made when a budget that covers them was used up already."""
    t = Tables(spark, root)
    return spend.calls_past_budget(t.costos_ia, t.misiones)
