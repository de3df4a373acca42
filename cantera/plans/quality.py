"""Data-quality jobs over the tables under ``root``.

Row checks write one snapshot of the checked table partitioned by
``rechazada``: the passing rows and the rejects (with ``motivos``) come out of
a single pass and always add up to the input. The job returns the rejects.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cantera.operators import keys, missions, quality
from cantera.session import new_output_dir
from cantera.sources.sinks import write_snapshot
from cantera.sources.tables import Tables


def write_checked(spark: SparkSession, flagged: DataFrame, name: str) -> DataFrame:
    """Write passing and rejected rows in one pass; return the rejects (id, motivos)."""
    out = new_output_dir(spark, f"{name}_checked")
    marked = flagged.withColumn("rechazada", F.size("motivos") > 0)
    snapshot = write_snapshot(marked, out, partition_by=["rechazada"])
    # Partition values are read back as text; the filter prunes to one partition.
    return snapshot.where(F.col("rechazada") == "true").select("id", "motivos")


def check_company_rows(spark: SparkSession, root: str) -> DataFrame:
    flagged = quality.with_violations(Tables(spark, root).empresas, quality.company_rules())
    return write_checked(spark, flagged, "empresas")


def check_mission_rows(spark: SparkSession, root: str) -> DataFrame:
    flagged = quality.with_violations(Tables(spark, root).misiones, quality.mission_rules())
    return write_checked(spark, flagged, "misiones")


def check_signal_rows(spark: SparkSession, root: str) -> DataFrame:
    flagged = quality.with_violations(Tables(spark, root).senales, quality.signal_rules())
    return write_checked(spark, flagged, "senales")


def check_history_rows(spark: SparkSession, root: str) -> DataFrame:
    """Company history rows whose actor type is unknown or that lack a company or a type."""
    flagged = quality.with_violations(Tables(spark, root).empresa_historial, quality.history_rules())
    return write_checked(spark, flagged, "empresa_historial")


def check_audit_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the store's change log whose actor type is unknown."""
    flagged = quality.with_violations(Tables(spark, root).audit_logs, quality.audit_rules())
    return write_checked(spark, flagged, "audit_logs")


def check_evidence_rows(spark: SparkSession, root: str) -> DataFrame:
    flagged = quality.with_violations(Tables(spark, root).evidencias, quality.evidence_rules())
    return write_checked(spark, flagged, "evidencias")


def check_denominator_rows(spark: SparkSession, root: str) -> DataFrame:
    flagged = quality.check_denominators(Tables(spark, root).denominadores)
    return write_checked(spark, flagged, "denominadores")


def check_approval_rows(spark: SparkSession, root: str) -> DataFrame:
    """Current approval requests, as the change log tells them, that break the store's rules."""
    requests = quality.approval_requests(Tables(spark, root).audit_logs)
    return write_checked(spark, quality.with_violations(requests, quality.approval_rules()), "aprobaciones")


def company_key_conflicts(spark: SparkSession, root: str) -> DataFrame:
    return quality.company_key_conflicts(Tables(spark, root).empresas)


def find_orphans(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    names = {c for c, _, p in quality.FOREIGN_KEYS} | {p for _, _, p in quality.FOREIGN_KEYS}
    return quality.find_orphans({n: t.get(n) for n in names})


def evidence_gate(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.evidence_gate(t.hallazgos, t.misiones, t.evidencias, missions.mission_type_config(spark))


def provenance_gate(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return quality.provenance_gate(t.empresas, t.hallazgos)


def company_name_key(spark: SparkSession, root: str) -> DataFrame:
    return keys.company_name_keys(Tables(spark, root).empresas)


def company_domain_key(spark: SparkSession, root: str) -> DataFrame:
    return keys.company_domain_keys(Tables(spark, root).empresas)


def place_fold_key(spark: SparkSession, root: str) -> DataFrame:
    return keys.place_fold_keys(Tables(spark, root).localidades)


def evidence_by_source(spark: SparkSession, root: str) -> DataFrame:
    """Evidence counts, verification rate and support of accepted findings per type and source domain."""
    t = Tables(spark, root)
    return quality.evidence_by_source(t.evidencias, t.hallazgos)
