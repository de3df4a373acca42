"""Territory jobs: read the store's tables under ``root`` and report coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cantera.operators import coverage
from cantera.sources.tables import Tables


def locality_coverage(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return coverage.locality_coverage(t.localidades, t.partidos, t.provincias, t.denominadores, t.empresas)


def coverage_by_district(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return coverage.coverage_by_district(t.localidades, t.partidos, t.provincias, t.denominadores, t.empresas)


def sweep_status(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return coverage.sweep_status(t.localidades, t.partidos, t.misiones)


def geography_census(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return coverage.geography_census(t.provincias, t.partidos, t.localidades)


def stalest_localities(spark: SparkSession, root: str) -> DataFrame:
    return coverage.stalest_localities(Tables(spark, root).localidades, k=100)


def table_census(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return coverage.table_census({name: t.get(name) for name in coverage.CENSUS_TABLES})


def coverage_gaps(spark: SparkSession, root: str) -> DataFrame:
    """The 100 localities with the most firms still to find against their best-backed source."""
    return coverage.coverage_gaps(locality_coverage(spark, root), k=100)
