"""Jobs over the tables under ``root`` that find, found, merge and separate companies."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cantera.operators import firms, history, merging, placing
from cantera.operators.missions import mission_type_config
from cantera.session import new_output_dir
from cantera.sources.sinks import write_snapshot
from cantera.sources.tables import Tables

#: Enrichments from this time on are undone.
UNDO_SINCE = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
#: The agent that promotes findings, as the audit log names it.
PROMOTER = "promote_findings"


def company_merge_groups(spark: SparkSession, root: str) -> DataFrame:
    """Companies that are or may be one firm, in groups, for people to approve their merge."""
    return firms.company_merge_groups(Tables(spark, root).empresas)


def promote_findings(spark: SparkSession, root: str) -> DataFrame:
    """Turn validated findings into companies; write both tables and the audit rows; return the decisions."""
    t = Tables(spark, root)
    done = firms.promote_findings(t.hallazgos, t.misiones, t.evidencias, t.empresas, mission_type_config(spark), PROMOTER)
    out = new_output_dir(spark, "promote_findings")
    for name in ("empresas", "hallazgos", "audit"):
        write_snapshot(getattr(done, name), f"{out}/{name}")
    return done.decisions


def write_merged(spark: SparkSession, merged: merging.Merged, name: str) -> merging.Merged:
    """Write all tables of a merge, its log and its moves, and continue from what was written."""
    out = new_output_dir(spark, name)
    tables = {table: write_snapshot(rows, f"{out}/{table}") for table, rows in merged.tables.items()}
    return replace(merged, tables=tables, log=write_snapshot(merged.log, f"{out}/fusiones"), moves=write_snapshot(merged.moves, f"{out}/referencias"))


def merged_store(spark: SparkSession, root: str) -> merging.Merged:
    t = Tables(spark, root)
    return write_merged(spark, merging.merge_companies({name: t.get(name) for name in ("empresas", *merging.COMPANY_REFERENCES)}), "merge_companies")


def merge_companies(spark: SparkSession, root: str) -> DataFrame:
    """Merge the companies of each firm; write the tables; report each survivor."""
    return merging.merge_report(merged_store(spark, root))


def undo_merges(spark: SparkSession, root: str) -> DataFrame:
    """Merge all firms, then take those apart that no shared tax id supports; report their companies.

    The history rows that the merge and its undoing logged don't count in ``historial``.
    """
    merged = merged_store(spark, root)
    survivors = write_snapshot(merging.unsupported_merges(merged), new_output_dir(spark, "unsupported_merges"))
    undone = write_merged(spark, merging.undo_merges(merged, survivors), "undo_merges")
    apart = survivors.unionByName(undone.log.select(F.col("empresa_id").alias("id")))
    result = undone.tables["empresas"].join(apart, "id").select("id", "nombre", *merging.FILLED, "veces_encontrada")
    logged = merged.log.select("id").unionByName(undone.log.select("id"))
    for column, table in (("historial", "empresa_historial"), ("hallazgos", "hallazgos"), ("senales", "senales"), ("misiones", "misiones")):
        rows = undone.tables[table]
        if column == "historial":
            rows = rows.join(logged, "id", "left_anti")
        counts = rows.where("empresa_id is not null").groupBy("empresa_id").agg(F.count("*").alias(column))
        result = result.join(counts, F.col("id") == F.col("empresa_id"), "left").drop("empresa_id").withColumn(column, F.coalesce(column, F.lit(0)))
    return result


def undo_enrichments(spark: SparkSession, root: str) -> DataFrame:
    """Undo all company enrichments since UNDO_SINCE; write the companies, what was logged and what was refused."""
    t = Tables(spark, root)
    done = history.undo_enrichments(t.empresas, t.empresa_historial, t.localidades, UNDO_SINCE)
    out = new_output_dir(spark, "undo_enrichments")
    for name, rows in (("empresas", done.empresas), ("historial", done.log), ("rechazados", done.refused)):
        write_snapshot(rows, f"{out}/{name}")
    return done.report


def place_companies(spark: SparkSession, root: str) -> DataFrame:
    """Give companies without a locality the one that their findings name; write companies and history."""
    t = Tables(spark, root)
    done = placing.place_companies(t.empresas, t.hallazgos, t.localidades, t.partidos, t.provincias, t.empresa_historial.schema)
    out = new_output_dir(spark, "place_companies")
    write_snapshot(done.empresas, f"{out}/empresas")
    write_snapshot(done.log, f"{out}/historial")
    return done.places
