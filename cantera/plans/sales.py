"""Sales jobs over the tables under ``root``: what signals lead to and where sales stall."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cantera.operators import sales
from cantera.sources.tables import Tables


def signal_conversion(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return sales.signal_conversion(t.senales, t.audit_logs)


def sales_state_moves(spark: SparkSession, root: str) -> DataFrame:
    return sales.sales_state_moves(Tables(spark, root).audit_logs)
