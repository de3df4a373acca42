"""Data-quality gates: row rules, key conflicts, orphans, evidence and provenance.

The store enforced these rules by aborting writes. Here each gate returns the
rows that fail together with their reasons, so a whole table is validated in
one pass and passing plus rejected rows always add up to the input.

Uniqueness is checked with an aggregation per key (partial, map-side) joined
back to the rows, never with a window: a key that holds a third of all rows
would put all of them into one window task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cantera.functions.keys import domain_key, is_valid_cuit, raw_domain
from cantera.functions.money import ratio

# Enum domains of the store.
COMPANY_STATES = ("no_investigada", "investigada", "calificada", "cliente", "descartada")
GEO_PRECISIONS = ("exacta", "localidad", "sin_geo")
MISSION_TYPES = ("discovery", "enrichment", "verification", "contact_research", "radar", "coverage_estimation")
MISSION_STATES = ("pendiente", "en_ejecucion", "completada", "revision", "cancelada", "fallida")
MISSION_CREATORS = ("planificador", "humano")
SIGNAL_TYPES = (
    "licitacion_ganada",
    "desarrollo_anunciado",
    "empresa_nueva",
    "busquedas_laborales",
    "sucursal_nueva",
    "permiso_obra",
    "cambio_autoridades",
)
SIGNAL_STATES = ("detectada", "verificada", "procesada", "descartada", "vencida")
EVIDENCE_TYPES = (
    "cuit",
    "identificador_oficial",
    "ieric",
    "boletin_oficial",
    "camara_empresarial",
    "portal_publico",
    "sitio_institucional",
    "perfil_institucional",
    "documento_oficial",
)
COVERAGE_METHODS = ("padron_oficial", "extrapolacion", "sin_datos")
ACTOR_TYPES = ("humano", "agente", "sistema")


def _outside(c: str, low: int, high: int) -> Column:
    """Range rule: fails only for a non-null value outside [low, high]."""
    return F.col(c).isNotNull() & ((F.col(c) < low) | (F.col(c) > high))


def _not_in(c: str, values: Sequence[str]) -> Column:
    """Domain rule for a required column: null or a value outside the domain fails."""
    return F.col(c).isNull() | ~F.col(c).isin(*values)


def with_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Add ``motivos``: the sorted names of the rules a row breaks.

    Each rule is a condition that is true when the row fails; a rule that
    evaluates to null passes.
    """
    names = sorted(rules)
    broken = F.array(*[F.when(F.coalesce(rules[n], F.lit(False)), F.lit(n)) for n in names])
    return df.withColumn("motivos", F.array_compact(broken))


APPROVAL_TYPES = ("fusion", "estrategia", "denominador", "accion_externa", "autonomia", "contacto")
APPROVAL_STATES = ("pendiente", "aprobada", "rechazada", "vencida")


def approval_requests(log: DataFrame) -> DataFrame:
    """The current approval requests, rebuilt from the change log: the last image of each that isn't deleted."""
    last = F.max_by(F.struct("accion", "valor_despues"), "id").alias("last")
    rows = log.where((F.col("entidad") == "aprobaciones") & F.col("entidad_id").isNotNull()).groupBy(F.col("entidad_id").alias("id")).agg(last)
    fields = [F.get_json_object("last.valor_despues", f"$.{c}").alias(c) for c in ("tipo", "descripcion", "carga", "estado", "solicitada", "vence")]
    return rows.where(~F.col("last.accion").eqNullSafe("delete")).select("id", *fields)


def approval_rules() -> dict[str, Column]:
    return {
        "tipo_invalido": _not_in("tipo", APPROVAL_TYPES),
        "estado_invalido": _not_in("estado", APPROVAL_STATES),
        "descripcion_null": F.col("descripcion").isNull(),
        "carga_null": F.col("carga").isNull(),
    }


def split_rows(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passing rows without ``motivos``, rejected rows with them)."""
    bad = F.size("motivos") > 0
    return flagged.where(~bad).drop("motivos"), flagged.where(bad)


def company_rules() -> dict[str, Column]:
    return {
        "nombre_null": F.col("nombre").isNull(),
        "estado_invalido": _not_in("estado", COMPANY_STATES),
        "puntaje_ia": _outside("puntaje_ia", 0, 100),
        "probabilidad_cierre": _outside("probabilidad_cierre", 0, 100),
        "cuit_formato": F.col("cuit").isNotNull() & ~is_valid_cuit("cuit"),
        "geo_precision": F.col("geo_precision").isNotNull() & ~F.col("geo_precision").isin(*GEO_PRECISIONS),
    }


def mission_rules() -> dict[str, Column]:
    return {
        "prioridad": _outside("prioridad", 0, 100),
        "creada_por": _not_in("creada_por", MISSION_CREATORS),
        "tipo_invalido": _not_in("mission_type", MISSION_TYPES),
        "estado_invalido": _not_in("estado", MISSION_STATES),
        "sin_empresa": F.col("mission_type").isin("enrichment", "verification") & F.col("empresa_id").isNull(),
    }


def signal_rules() -> dict[str, Column]:
    return {
        "confianza": _outside("confianza", 0, 100),
        "puntaje": _outside("puntaje", 0, 100),
        "empresa_sin_hallazgo": F.col("empresa_id").isNotNull() & F.col("hallazgo_id").isNull(),
        "tipo_invalido": _not_in("tipo", SIGNAL_TYPES),
        "estado_invalido": _not_in("estado", SIGNAL_STATES),
    }


def history_rules() -> dict[str, Column]:
    return {
        "actor_invalido": _not_in("actor_tipo", ACTOR_TYPES),
        "empresa_null": F.col("empresa_id").isNull(),
        "tipo_null": F.col("tipo").isNull(),
    }


def audit_rules() -> dict[str, Column]:
    return {"actor_invalido": _not_in("actor_tipo", ACTOR_TYPES)}


def evidence_rules() -> dict[str, Column]:
    return {
        "sin_fuente": F.col("url").isNull() & F.col("identificador").isNull(),
        "tipo_invalido": _not_in("tipo", EVIDENCE_TYPES),
    }


DENOMINATOR_KEY = ("localidad_id", "partido_id", "provincia_id", "tipo_empresa", "fuente_nombre")


def denominator_rules(repeated: Column) -> dict[str, Column]:
    areas = sum(F.col(c).isNotNull().cast("int") for c in ("localidad_id", "partido_id", "provincia_id"))
    return {
        "cantidad_negativa": F.col("cantidad") < 0,
        "area": areas != 1,
        "metodo_invalido": _not_in("metodo", COVERAGE_METHODS),
        "clave_repetida": repeated,
    }


def key_survivors(df: DataFrame, keys: Sequence[str], order: Sequence[str], id_col: str = "id") -> DataFrame:
    """Per key group with two or more rows: the first row by ``order`` then id.

    Null key values group together (as nulls-equal uniqueness needs). The
    aggregation is partial, so a huge group costs one row per task in the
    shuffle.
    """
    first = F.min(F.struct(*[F.col(c) for c in order], F.col(id_col).alias("_sid")))
    return (
        df.groupBy(*keys)
        .agg(first.alias("_first"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(*keys, F.col("_first._sid").alias("superviviente"))
    )


def find_key_conflicts(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], id_col: str = "id", nulls_equal: bool = True
) -> DataFrame:
    """Rows that repeat a key and are not its earliest row, with the survivor's id.

    Returns the input columns plus ``superviviente``. With ``nulls_equal`` a
    null key value matches another null (nulls-equal uniqueness); otherwise
    rows with a null key part never conflict.
    """
    if not nulls_equal:
        for k in keys:
            df = df.where(F.col(k).isNotNull())
    survivors = key_survivors(df, keys, order, id_col).alias("s")
    cond = [F.col(f"d.{k}").eqNullSafe(F.col(f"s.{k}")) for k in keys]
    joined = df.alias("d").join(survivors, cond)
    return joined.where(F.col(f"d.{id_col}") != F.col("s.superviviente")).select("d.*", "s.superviviente")


def check_denominators(denominadores: DataFrame) -> DataFrame:
    """Denominators with ``motivos``, including repeated area-type-source keys."""
    repeats = find_key_conflicts(denominadores, DENOMINATOR_KEY, ["creado"]).select(
        "id", F.lit(True).alias("_repetida")
    )
    flagged = denominadores.join(repeats, "id", "left")
    return with_violations(flagged, denominator_rules(F.col("_repetida"))).drop("_repetida")


def company_key_conflicts(empresas: DataFrame) -> DataFrame:
    """Companies that break partial uniqueness on verified cuit, domain or official id.

    All three keys are checked in one pass: each company is unpivoted into
    (key name, value) pairs where the key applies, one aggregation finds the
    earliest company per pair (by fecha_alta, then id), and every other member
    is reported with the survivor's id.
    """
    pairs = F.array(
        F.when(F.col("cuit_verificado") & F.col("cuit").isNotNull(), F.struct(F.lit("cuit").alias("clave"), F.col("cuit").alias("valor"))),
        F.when(domain_key("web").isNotNull(), F.struct(F.lit("dominio").alias("clave"), domain_key("web").alias("valor"))),
        F.when(
            F.col("identificador_oficial").isNotNull(),
            F.struct(F.lit("identificador_oficial").alias("clave"), F.col("identificador_oficial").alias("valor")),
        ),
    )
    keyed = empresas.select("id", "fecha_alta", F.explode(F.array_compact(pairs)).alias("k")).select(
        "id", "fecha_alta", "k.clave", "k.valor"
    )
    return find_key_conflicts(keyed, ["clave", "valor"], ["fecha_alta"]).select(
        "id", "clave", "valor", "superviviente"
    )


# Foreign keys checked for orphans: child table, column, parent table.
FOREIGN_KEYS = (
    ("partidos", "provincia_id", "provincias"),
    ("localidades", "partido_id", "partidos"),
    ("denominadores", "localidad_id", "localidades"),
    ("denominadores", "partido_id", "partidos"),
    ("denominadores", "provincia_id", "provincias"),
    ("empresas", "provincia_id", "provincias"),
    ("empresas", "partido_id", "partidos"),
    ("empresas", "localidad_id", "localidades"),
    ("empresas", "origen_hallazgo_id", "hallazgos"),
    ("empresa_historial", "empresa_id", "empresas"),
    ("empresa_historial", "mision_id", "misiones"),
    ("misiones", "empresa_id", "empresas"),
    ("misiones", "provincia_id", "provincias"),
    ("misiones", "partido_id", "partidos"),
    ("misiones", "localidad_id", "localidades"),
    ("hallazgos", "mision_id", "misiones"),
    ("hallazgos", "empresa_id", "empresas"),
    ("hallazgos", "candidato_de", "empresas"),
    ("hallazgos", "senal_id", "senales"),
    ("evidencias", "hallazgo_id", "hallazgos"),
    ("senales", "mision_id", "misiones"),
    ("senales", "empresa_id", "empresas"),
    ("senales", "provincia_id", "provincias"),
    ("senales", "localidad_id", "localidades"),
    ("senales", "hallazgo_id", "hallazgos"),
    ("costos_ia", "mision_id", "misiones"),
    ("costos_ia", "hallazgo_id", "hallazgos"),
)


def find_orphans(tables: Mapping[str, DataFrame], foreign_keys=FOREIGN_KEYS) -> DataFrame:
    """Child rows whose non-null reference has no parent row.

    References to the same parent table are unioned first, so each parent is
    scanned once and meets all its children in a single anti-join.
    """
    by_parent: dict[str, list[tuple[str, str]]] = {}
    for child, column, parent in foreign_keys:
        by_parent.setdefault(parent, []).append((child, column))
    result = None
    for parent, refs in by_parent.items():
        refs_df = None
        for child, column in refs:
            part = tables[child].where(F.col(column).isNotNull()).select(
                F.lit(child).alias("tabla"), F.lit(column).alias("columna"), "id", F.col(column).alias("valor")
            )
            refs_df = part if refs_df is None else refs_df.unionByName(part)
        parent_ids = tables[parent].select(F.col("id").alias("valor"))
        orphans = refs_df.join(parent_ids, "valor", "left_anti").select("tabla", "columna", "id", "valor")
        result = orphans if result is None else result.unionByName(orphans)
    return result


def find_orphans_sql(foreign_keys=FOREIGN_KEYS) -> str:
    """Reference SQL for ``find_orphans``: one anti-join per foreign key."""
    parts = [
        f"select '{child}' as tabla, '{column}' as columna, c.id, c.{column} as valor from {child} c "
        f"where c.{column} is not null and not exists (select 1 from {parent} p where p.id = c.{column})"
        for child, column, parent in foreign_keys
    ]
    return "\nunion all\n".join(parts)


FIND_ORPHANS_SQL = find_orphans_sql()


def evidence_gate(hallazgos: DataFrame, misiones: DataFrame, evidencias: DataFrame, types: DataFrame) -> DataFrame:
    """Accepted findings against the minimum evidence of their mission type.

    Every piece counts, verified or not. A finding whose mission is missing,
    or whose type has no setting, needs one piece.
    """
    pieces = evidencias.groupBy("hallazgo_id").agg(F.count(F.lit(1)).alias("tiene"))
    accepted = hallazgos.where(F.col("estado") == "aceptado").select(F.col("id").alias("hallazgo_id"), "mision_id")
    mtype = misiones.select(F.col("id").alias("mision_id"), "mission_type")
    needs = types.select("mission_type", F.col("min_evidencias").cast("int").alias("_min"))
    joined = (
        accepted.join(mtype, "mision_id", "left")
        .join(pieces, "hallazgo_id", "left")
        .join(F.broadcast(needs), "mission_type", "left")
    )
    tiene = F.coalesce(F.col("tiene"), F.lit(0))
    necesita = F.coalesce(F.col("_min"), F.lit(1))
    return joined.select(
        "hallazgo_id",
        "mission_type",
        tiene.alias("tiene"),
        necesita.alias("necesita"),
        (tiene >= necesita).alias("pasa"),
    )


EVIDENCE_GATE_SQL = """
with e as (select hallazgo_id, count(*) as n from evidencias group by 1)
select h.id as hallazgo_id, m.mission_type, coalesce(e.n, 0)::bigint as tiene,
       (case when m.mission_type = 'coverage_estimation' then 2 else 1 end)::integer as necesita,
       coalesce(e.n, 0) >= (case when m.mission_type = 'coverage_estimation' then 2 else 1 end) as pasa
from hallazgos h left join misiones m on m.id = h.mision_id left join e on e.hallazgo_id = h.id
where h.estado = 'aceptado'
"""


def provenance_gate(empresas: DataFrame, hallazgos: DataFrame) -> DataFrame:
    """Agent-created companies that do not trace back to an accepted finding.

    A company with no device id is an agent insert. ``sin_origen``: it names
    no origin finding; ``origen_no_aceptado``: the origin is missing or is
    neither accepted nor a duplicate. Rows with no origin never enter the
    join, so a null key cannot pile up in one task.
    """
    agent = empresas.where(F.col("origen_local_id").isNull()).select("id", "origen_hallazgo_id")
    no_origin = agent.where(F.col("origen_hallazgo_id").isNull()).select("id", F.lit("sin_origen").alias("motivo"))
    good = hallazgos.where(F.col("estado").isin("aceptado", "duplicado")).select(
        F.col("id").alias("origen_hallazgo_id")
    )
    bad_origin = (
        agent.where(F.col("origen_hallazgo_id").isNotNull())
        .join(good, "origen_hallazgo_id", "left_anti")
        .select("id", F.lit("origen_no_aceptado").alias("motivo"))
    )
    return no_origin.unionByName(bad_origin)


PROVENANCE_GATE_SQL = """
select e.id, case when e.origen_hallazgo_id is null then 'sin_origen' else 'origen_no_aceptado' end as motivo
from empresas e
where e.origen_local_id is null and (
  e.origen_hallazgo_id is null or not exists (
    select 1 from hallazgos h where h.id = e.origen_hallazgo_id and h.estado in ('aceptado', 'duplicado')))
"""


def _rules_sql(table: str, rules: Mapping[str, str]) -> str:
    """Reference SQL for a row check: sorted names of the failing rules."""
    items = ", ".join(f"case when coalesce({cond}, false) then '{name}' end" for name, cond in sorted(rules.items()))
    return (
        f"select id, motivos from (select id, list_filter([{items}], lambda x: x is not null) as motivos from {table}) "
        f"where len(motivos) > 0"
    )


CHECK_COMPANY_ROWS_SQL = _rules_sql(
    "empresas",
    {
        "nombre_null": "nombre is null",
        "estado_invalido": "(estado is null or estado not in ('no_investigada','investigada','calificada','cliente','descartada'))",
        "puntaje_ia": "(puntaje_ia < 0 or puntaje_ia > 100)",
        "probabilidad_cierre": "(probabilidad_cierre < 0 or probabilidad_cierre > 100)",
        "cuit_formato": "(cuit is not null and not regexp_full_match(cuit, '[0-9]{11}'))",
        "geo_precision": "(geo_precision not in ('exacta','localidad','sin_geo'))",
    },
)

CHECK_MISSION_ROWS_SQL = _rules_sql(
    "misiones",
    {
        "prioridad": "(prioridad < 0 or prioridad > 100)",
        "creada_por": "(creada_por is null or creada_por not in ('planificador','humano'))",
        "tipo_invalido": "(mission_type is null or mission_type not in ('discovery','enrichment','verification','contact_research','radar','coverage_estimation'))",
        "estado_invalido": "(estado is null or estado not in ('pendiente','en_ejecucion','completada','revision','cancelada','fallida'))",
        "sin_empresa": "(mission_type in ('enrichment','verification') and empresa_id is null)",
    },
)

CHECK_SIGNAL_ROWS_SQL = _rules_sql(
    "senales",
    {
        "confianza": "(confianza < 0 or confianza > 100)",
        "puntaje": "(puntaje < 0 or puntaje > 100)",
        "empresa_sin_hallazgo": "(empresa_id is not null and hallazgo_id is null)",
        "tipo_invalido": "(tipo is null or tipo not in ('licitacion_ganada','desarrollo_anunciado','empresa_nueva','busquedas_laborales','sucursal_nueva','permiso_obra','cambio_autoridades'))",
        "estado_invalido": "(estado is null or estado not in ('detectada','verificada','procesada','descartada','vencida'))",
    },
)

CHECK_HISTORY_ROWS_SQL = _rules_sql(
    "empresa_historial",
    {
        "actor_invalido": "(actor_tipo is null or actor_tipo not in ('humano','agente','sistema'))",
        "empresa_null": "empresa_id is null",
        "tipo_null": "tipo is null",
    },
)

CHECK_AUDIT_ROWS_SQL = _rules_sql("audit_logs", {"actor_invalido": "(actor_tipo is null or actor_tipo not in ('humano','agente','sistema'))"})

CHECK_EVIDENCE_ROWS_SQL = _rules_sql(
    "evidencias",
    {
        "sin_fuente": "(url is null and identificador is null)",
        "tipo_invalido": "(tipo is null or tipo not in ('cuit','identificador_oficial','ieric','boletin_oficial','camara_empresarial','portal_publico','sitio_institucional','perfil_institucional','documento_oficial'))",
    },
)

CHECK_DENOMINATOR_ROWS_SQL = _rules_sql(
    "(select *, row_number() over (partition by localidad_id, partido_id, provincia_id, tipo_empresa, fuente_nombre "
    "order by creado, id) > 1 as repetida from denominadores)",
    {
        "cantidad_negativa": "cantidad < 0",
        "area": "((localidad_id is not null)::int + (partido_id is not null)::int + (provincia_id is not null)::int <> 1)",
        "metodo_invalido": "(metodo is null or metodo not in ('padron_oficial','extrapolacion','sin_datos'))",
        "clave_repetida": "repetida",
    },
)


def evidence_by_source(evidencias: DataFrame, hallazgos: DataFrame) -> DataFrame:
    """Evidence per type and source domain: how much, how much verified, how much backs accepted findings.

    The domain is the store's domain key of the evidence URL (null when there
    is none). Evidence is first counted per finding, type and domain, so a
    finding with a great many pieces becomes a few rows before it meets the
    findings; then the counts are summed per type and domain. tasa_verificacion
    is verified over all, 4 decimals, half up.
    """
    per_finding = evidencias.groupBy("hallazgo_id", "tipo", raw_domain("url").alias("dominio")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("verificada")).alias("_v")
    )
    accepted = hallazgos.where(F.col("estado") == "aceptado").select(F.col("id").alias("hallazgo_id"), F.lit(True).alias("_acc"))
    per_source = (
        per_finding.join(accepted, "hallazgo_id", "left")
        .groupBy("tipo", "dominio")
        .agg(
            F.sum("_n").cast("bigint").alias("evidencias"),
            F.sum("_v").cast("bigint").alias("verificadas"),
            F.coalesce(F.sum(F.when(F.col("_acc"), F.col("_n"))), F.lit(0)).cast("bigint").alias("de_aceptados"),
        )
    )
    return per_source.withColumn("tasa_verificacion", ratio(F.col("verificadas"), F.col("evidencias"), 4, 10))
