"""Which companies and findings are one firm: merge groups and the promotion of findings.

Tax ids and web domains identify a firm; near-identical names only suggest it. See
``groups`` for how shared identifiers connect records.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cantera.functions.keys import cuit_digits, domain_key, js_trim, name_key, plain_name_key, site_key
from cantera.functions.time import DEFAULT_AS_OF, instant
from cantera.functions.trigrams import set_text, trigram_set
from cantera.operators.changes import audit_changes
from cantera.operators.geography import natural_id
from cantera.operators.groups import group_records
from cantera.operators.matching import similar_pairs, spread_nulls
from cantera.session import durable

NAME_SIMILARITY = Decimal("0.9")


def _typed(kind: str, value: Column) -> Column:
    return F.concat(F.lit(f"{kind}:"), value)


def verified_cuit() -> Column:
    return F.when(F.col("cuit_verificado"), cuit_digits("cuit"))


def company_merge_groups(empresas: DataFrame, similarity: Decimal = NAME_SIMILARITY) -> DataFrame:
    """Companies that share a verified tax id, a domain or a near-identical name, in groups.

    Returns a row for each company of a group of two or more: the group's earliest company
    (``superviviente``), its size and the kinds of link (``motivos``) the company itself has.
    Names are compared by their sets of trigrams: equal sets are one identifier, and only
    distinct sets are searched for similar ones.
    """
    name = _typed("nombre", F.nullif(set_text(trigram_set(plain_name_key("nombre"))), F.lit("")))
    claves = F.array_compact(F.array(_typed("cuit", verified_cuit()), _typed("dominio", site_key("web")), name))
    companies = durable(empresas.select("id", "fecha_alta", claves.alias("claves")))
    keys = companies.select("id", F.explode("claves").alias("clave"))
    counts = durable(keys.groupBy("clave").count())
    sets = counts.where(F.col("clave").startswith("nombre:")).select(
        F.col("clave").alias("key"), F.substring_index("clave", ":", -1).alias("g")
    )
    similar = durable(similar_pairs(sets, similarity))
    linking = counts.where("count > 1").select("clave").unionByName(similar.select(F.explode(F.array("a", "b")).alias("clave"))).distinct()
    reasons = keys.join(linking, "clave").groupBy("id").agg(F.sort_array(F.collect_set(F.substring_index("clave", ":", 1))).alias("motivos"))
    grouped = durable(group_records(companies, similar).select("id", "fecha_alta", "grupo"))
    groups = grouped.groupBy(F.col("grupo").alias("_g")).agg(F.min(F.struct("fecha_alta", "id")).alias("_first"), F.count("*").alias("tamano"))
    return (
        grouped.join(groups.where("tamano > 1"), F.col("grupo").eqNullSafe(F.col("_g")))
        .join(reasons, "id")
        .select("id", F.col("_first.id").alias("superviviente"), "tamano", "motivos")
    )


def founding_evidence(hallazgos: DataFrame, misiones: DataFrame, evidencias: DataFrame, types: DataFrame) -> DataFrame:
    """Add ``califica`` to findings: named, with the evidence that their mission type asks for
    (one piece if it is unknown), and of a type that needs no human review."""
    pieces = evidencias.groupBy(F.col("hallazgo_id").alias("_h")).agg(F.count("*").alias("_tiene"))
    settings = types.select("mission_type", "min_evidencias", "requiere_revision")
    kinds = misiones.join(F.broadcast(settings), "mission_type", "left").select(F.col("id").alias("_m"), "min_evidencias", "requiere_revision")
    named = F.coalesce(js_trim("nombre_crudo") != "", F.lit(False))
    enough = F.coalesce("_tiene", F.lit(0)) >= F.coalesce("min_evidencias", F.lit(1))
    return (
        hallazgos.join(pieces, F.col("id") == F.col("_h"), "left")
        .join(kinds, spread_nulls(F.col("mision_id"), F.col("id")).eqNullSafe(F.col("_m")), "left")
        .withColumn("califica", named & enough & ~F.coalesce("requiere_revision", F.lit(False)))
        .select(*hallazgos.columns, "califica")
    )


@dataclass(frozen=True)
class Promotion:
    """What promoting findings changes: ``decisions`` (a row for each finding taken), both
    tables afterwards, and the audit rows of all companies written."""

    decisions: DataFrame
    empresas: DataFrame
    hallazgos: DataFrame
    audit: DataFrame


def decide_promotions(hallazgos: DataFrame, empresas: DataFrame) -> DataFrame:
    """What becomes of each validated finding (``hallazgos`` with ``califica``).

    Findings and companies of a firm share a tax id or domain, directly or through others. A
    finding whose firm has companies is a duplicate of the earliest one. Otherwise the firm's
    earliest qualifying finding founds its company, and the others are duplicates of that.
    """
    finding = F.array_compact(F.array(_typed("cuit", cuit_digits("cuit_crudo")), _typed("dominio", site_key("web_cruda"))))
    company = F.array_compact(F.array(_typed("cuit", verified_cuit()), _typed("dominio", site_key("web"))))
    taken = hallazgos.where("estado = 'validado'").select("id", "creado", "califica", finding.alias("claves"), F.lit(False).alias("es_empresa"))
    known = empresas.select("id", F.col("fecha_alta").alias("creado"), F.lit(False).alias("califica"), company.alias("claves"), F.lit(True).alias("es_empresa"))
    records = durable(group_records(taken.unionByName(known.where(F.size("claves") > 0))).drop("claves"))
    when = F.struct("creado", "id")
    firms = records.groupBy(F.col("grupo").alias("_g")).agg(
        F.min(F.when(F.col("es_empresa"), when)).alias("_company"), F.min(F.when(F.col("califica"), when)).alias("_founder")
    )
    known_firm, founded = F.col("_company").isNotNull(), F.col("_founder").isNotNull()
    state = F.when(known_firm, "duplicado").when(F.col("_founder.id") == F.col("id"), "aceptado").when(founded, "duplicado").otherwise("validado")
    return records.where(~F.col("es_empresa")).join(firms, F.col("grupo").eqNullSafe(F.col("_g"))).select(
        F.col("id").alias("hallazgo_id"),
        state.alias("estado_nuevo"),
        F.col("_company.id").alias("empresa_id"),
        F.when(~known_firm, F.col("_founder.id")).alias("origen_hallazgo_id"),
    )


def founded_id(finding: str) -> Column:
    """The id of the company that a finding founds."""
    return natural_id("hallazgo", F.col(finding))


def promote_findings(
    hallazgos: DataFrame,
    misiones: DataFrame,
    evidencias: DataFrame,
    empresas: DataFrame,
    types: DataFrame,
    actor_id: str,
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> Promotion:
    """Turn validated findings into companies; ``actor_id`` is the agent that does it."""
    qualified = founding_evidence(hallazgos.where("estado = 'validado'"), misiones, evidencias, types)
    decisions = durable(decide_promotions(qualified, empresas))
    company = F.coalesce("empresa_id", F.when(F.col("origen_hallazgo_id").isNotNull(), founded_id("origen_hallazgo_id")))
    owners = decisions.where("estado_nuevo <> 'validado'").select("hallazgo_id", "estado_nuevo", company.alias("_empresa"))
    found = owners.groupBy(F.col("_empresa").alias("_e")).agg(F.count("*").cast("int").alias("_veces"))

    founders = hallazgos.join(owners.where("estado_nuevo = 'aceptado'"), F.col("id") == F.col("hallazgo_id")).join(found, F.col("_empresa") == F.col("_e"))
    stamp = instant(as_of)
    values = {
        "id": F.col("_empresa"),
        "nombre": js_trim("nombre_crudo"),
        "nombre_normalizado": name_key(js_trim("nombre_crudo")),
        "cuit": cuit_digits("cuit_crudo"),
        "cuit_verificado": F.lit(False),
        "pais_id": F.lit("AR"),
        "geo_precision": F.lit("sin_geo"),
        "web": F.col("web_cruda"),
        "dominio": domain_key("web_cruda"),
        "redes": F.lit("{}"),
        "estado": F.lit("no_investigada"),
        "origen_hallazgo_id": F.col("hallazgo_id"),
        "veces_encontrada": F.col("_veces"),
        "fecha_alta": stamp,
        "activa": F.lit(True),
        "actualizado": stamp,
    }
    new = founders.select(*[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in empresas.schema])
    again = F.col("_veces").isNotNull()
    old = empresas.join(found, F.col("id") == F.col("_e"), "left").withColumns(
        {
            "veces_encontrada": F.coalesce("veces_encontrada", F.lit(0)) + F.coalesce("_veces", F.lit(0)),
            "actualizado": F.when(again, stamp).otherwise(F.col("actualizado")),
        }
    )
    written = durable(old.where(again).select(*empresas.columns).unionByName(new))
    before = empresas.join(written.select("id"), "id", "left_semi").select(*empresas.columns)

    moved = hallazgos.join(owners, F.col("id") == F.col("hallazgo_id"), "left")
    decided = F.col("hallazgo_id").isNotNull()
    findings = moved.withColumns(
        {
            "estado": F.coalesce("estado_nuevo", "estado"),
            "empresa_id": F.coalesce("_empresa", "empresa_id"),
            "procesado": F.when(decided, stamp).otherwise(F.col("procesado")),
        }
    )
    return Promotion(
        decisions,
        old.where(~again).select(*empresas.columns).unionByName(written),
        findings.select(*hallazgos.columns),
        audit_changes(before, written, actor_tipo="agente", actor_id=actor_id),
    )
