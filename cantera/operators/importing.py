"""Importing a device backup into the store.

``import_prospects`` composes the import from the backup's cards:

* ``match_prospects`` labels each card create, enrich or skip;
* zones are resolved to the geography;
* new companies are built with the store's defaults and keys, and those that
  would break domain uniqueness (against stored companies or an earlier card)
  are rejected instead of aborting the load;
* matched companies are enriched: every non-empty incoming value replaces
  the stored one (``mode="overwrite"``, what the import does) or only fills an
  empty field (``mode="fill"``, what its comments promise). Name, country and
  creation date are never touched. When several cards enrich the same
  company, the latest card (by ``seq``) that has a value wins per field;
* history and contact rows are derived for the created companies;
* the dry-run report counts everything.

An import is a human write, so created companies need no origin finding.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cantera.functions.keys import domain_key, name_key
from cantera.functions.time import DEFAULT_AS_OF, instant
from cantera.operators import prospects
from cantera.operators.geography import natural_id
from cantera.operators.quality import find_key_conflicts
from cantera.session import durable

# Import reads the stage as written (case-sensitive), unlike the sync.
IMPORT_STAGES = (
    ("nuevo", "no_investigada"),
    ("contactado", "investigada"),
    ("reunión", "calificada"),
    ("reunion", "calificada"),
    ("propuesta", "calificada"),
    ("cerrado", "cliente"),
    ("perdido", "descartada"),
)

# Fields an import may write into an existing company.
ENRICHED_FIELDS = (
    "provincia_id", "partido_id", "localidad_id", "web", "email", "telefono", "tipo",
    "obras_estimadas", "observaciones", "estado", "geo_precision",
)


def _blank(c: Column) -> Column:
    return F.when(c != "", c)


def company_fields(matched: DataFrame, zones: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The company row each named card describes (before it is created or merged)."""
    stage = F.coalesce(
        F.try_element_at(F.create_map(*[F.lit(x) for pair in IMPORT_STAGES for x in pair]), F.col("estado")),
        F.lit("no_investigada"),
    )
    places = zones.select(F.col("zona").alias("_zona"), "localidad_id", "partido_id", "provincia_id")
    zone = prospects.spread_nulls(F.col("zona"), F.col("id"))
    rows = matched.where(F.col("accion") != "omitir").join(places, zone.eqNullSafe(F.col("_zona")), "left")
    return rows.select(
        "id",
        "seq",
        "accion",
        "empresa_id",
        "historial",
        F.col("empresa").alias("_empresa"),
        F.col("nombre").alias("_contacto"),
        F.col("mail").alias("_mail"),
        F.col("tel").alias("_tel"),
        F.col("_name").alias("nombre"),
        "provincia_id",
        "partido_id",
        "localidad_id",
        _blank(F.col("web")).alias("web"),
        _blank(F.col("mail")).alias("email"),
        _blank(F.col("tel")).alias("telefono"),
        _blank(F.col("rol")).alias("tipo"),
        prospects.parse_project_count(F.col("obras")).alias("obras_estimadas"),
        _blank(F.col("dolor")).alias("observaciones"),
        stage.alias("estado"),
        F.when(F.col("localidad_id").isNotNull(), "localidad").otherwise("sin_geo").alias("geo_precision"),
        F.coalesce(prospects.parse_iso_instant(F.col("alta_iso")), instant(as_of)).alias("fecha_alta"),
    )


def new_companies(rows: DataFrame, empresas: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Companies for ``crear`` cards, shaped like the companies table."""
    stamp = instant(as_of)
    created = rows.where(F.col("accion") == "crear")
    values = {
        "id": natural_id("import", F.col("id")),
        "nombre": F.col("nombre"),
        "nombre_normalizado": name_key("nombre"),
        "cuit_verificado": F.lit(False),
        "pais_id": F.lit("AR"),
        "dominio": domain_key("web"),
        "redes": F.lit("{}"),
        "veces_encontrada": F.lit(1),
        "activa": F.lit(True),
        "actualizado": stamp,
    }
    cols = []
    for field in empresas.columns:
        if field in values:
            value = values[field]
        elif field in rows.columns:
            value = F.col(field)
        else:
            value = F.lit(None)
        cols.append(value.cast(empresas.schema[field].dataType).alias(field))
    return created.select(*cols, F.col("id").alias("_prospecto"))


def enrich(empresas: DataFrame, rows: DataFrame, mode: str = "overwrite", as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Apply ``enriquecer`` cards to the matched companies (see the module notes)."""
    cards = rows.where(F.col("accion") == "enriquecer")
    latest = [
        F.max_by(F.col(f), F.when(F.col(f).isNotNull(), F.col("seq"))).alias(f"_in_{f}") for f in ENRICHED_FIELDS
    ]
    patch = cards.groupBy(F.col("empresa_id").alias("id")).agg(*latest, F.lit(True).alias("_hit"))
    joined = empresas.join(patch, "id", "left")
    out = {}
    for f in ENRICHED_FIELDS:
        incoming, current = F.col(f"_in_{f}"), F.col(f)
        if mode == "fill":
            value = F.when(current.isNull() | (current.cast("string") == ""), incoming).otherwise(current)
        else:
            value = F.coalesce(incoming, current)
        out[f] = F.when(F.col("_hit"), value.cast(empresas.schema[f].dataType)).otherwise(current)
    out["nombre_normalizado"] = F.when(F.col("_hit"), name_key("nombre")).otherwise(F.col("nombre_normalizado"))
    out["dominio"] = F.when(F.col("_hit"), domain_key(out["web"])).otherwise(F.col("dominio"))
    out["actualizado"] = F.when(F.col("_hit"), instant(as_of)).otherwise(F.col("actualizado"))
    return joined.select(*[out.get(c, F.col(c)).alias(c) for c in empresas.columns])


def import_prospects(
    cards: DataFrame,
    empresas: DataFrame,
    localidades: DataFrame,
    partidos: DataFrame,
    as_of: dt.datetime = DEFAULT_AS_OF,
    mode: str = "overwrite",
) -> dict[str, DataFrame]:
    """The whole import. Returns companies, history, contacts, rejects and report.

    The matched cards and the accepted new companies feed several outputs, so
    both are checkpointed (written once to the shared checkpoint folder):
    calling this runs those two Spark jobs, and every output then starts from
    them instead of recomputing the matching.
    """
    matched = durable(prospects.match_prospects(cards, empresas))
    zone_text = cards.where(F.col("zona").isNotNull()).select("zona").distinct()
    zones = prospects.resolve_zones(zone_text, localidades, partidos)
    rows = company_fields(matched, zones, as_of)
    created = new_companies(rows, empresas, as_of)
    enriched = enrich(empresas, rows, mode, as_of)
    # uniqueness holds on the merged table: stored keys are stale, and enriched companies may have gained a domain
    keyed = created.select("id", "dominio", F.lit(1).alias("_nuevo")).unionByName(
        enriched.select("id", domain_key("web").alias("dominio"), F.lit(0).alias("_nuevo"))
    ).where(F.col("dominio").isNotNull())
    conflicts = find_key_conflicts(keyed, ["dominio"], ["_nuevo"]).where(F.col("_nuevo") == 1)
    rejects = conflicts.select("id", F.lit("dominio_repetido").alias("motivo"), "superviviente")
    accepted = durable(created.join(rejects.select("id"), "id", "left_anti"))
    companies = enriched.unionByName(accepted.drop("_prospecto"))
    ids = accepted.select(F.col("_prospecto").alias("id"), F.col("id").alias("empresa_id"))
    history = prospects.extract_history(matched).join(ids, "id").select(
        "empresa_id", "tipo", "texto", "actor_tipo", F.coalesce("creado", instant(as_of)).alias("creado"), "pos"
    )
    contacts = prospects.extract_contacts(matched).join(ids.withColumnRenamed("id", "prospecto_id"), "prospecto_id")
    report = prospects.import_report(matched, zones)
    return {
        "empresas": companies,
        "empresa_historial": history,
        "empresa_contactos": contacts,
        "rechazos": rejects,
        "informe": report,
    }
