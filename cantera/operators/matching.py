"""Matching findings to companies: trigram similarity, triage, rediscovery hot spots.

The similarity join is the expensive part:

1. Texts are reduced to their sorted trigram sets and deduplicated by set,
   so case, spacing and punctuation variants of one name (a firm named in a
   tenth of all findings, say) become a single row.
2. Sets that occur on both sides are settled by a plain equi-join on the
   set: similarity 1 is the best there is.
3. For the rest, both sides are dealt into parts, and each task compares one
   part of the left with one of the right (see ``functions.overlaps``). Names
   of firms share few, common trigrams, so a join on trigrams would meet most
   pairs anyway, and many of them more than once.

A similarity exactly at the threshold counts.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cantera.functions.keys import cuit_digits, domain_key
from cantera.functions.money import ratio
from cantera.functions.overlaps import most_similar
from cantera.functions.trigrams import set_members, set_text, trigram_set
from cantera.session import durable

#: So many trigram sets of each side are compared in one go, which takes seconds.
PART_ROWS = 65536


def spread_nulls(key: Column, salt: Column) -> Column:
    """A join key whose nulls are replaced by distinct values that match nothing.

    Null keys would otherwise all hash to one shuffle partition; with the salt
    (a row id) they spread evenly and still find no partner.
    """
    return F.coalesce(key, F.concat(F.lit("\u0000"), salt))


def _merge(left: DataFrame, right: DataFrame, on: str | Column, how: str = "inner") -> DataFrame:
    """Join two tables that both grow with the store.

    Without the hint Spark sends a side that it takes for small whole to every task. All of
    those sides pass through the driver, and the joins of one query fill its memory together.
    """
    return left.join(right.hint("merge"), on, how)


def _text_sets(df: DataFrame, text_col: str) -> DataFrame:
    """Distinct non-null texts of ``text_col`` with their trigram set ``g`` (empty sets dropped)."""
    # A text has trigrams exactly when it has a letter or digit; testing the
    # text keeps the filter below the (interpreted) trigram expression.
    return (
        df.select(F.col(text_col).alias("t"))
        .where(F.col("t").rlike(r"[\p{L}\p{N}]"))
        .distinct()
        .select("t", set_text(trigram_set(F.col("t"))).alias("g"))
    )


def _compare(left: DataFrame, right: DataFrame, compare: Callable[[pa.Table, pa.Table], pa.Table], schema: T.StructType) -> DataFrame:
    """Let ``compare`` see every row of ``left`` with every row of ``right``, a part of each at a time.

    Rows are dealt by their trigram set ``g``. There are at least as many pairs of parts as
    shuffle partitions, so that small tables keep all tasks busy too.
    """
    tasks = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    across = max(1, math.ceil(right.count() / PART_ROWS))
    down = max(1, math.ceil(left.count() / PART_ROWS), math.ceil(tasks / across))
    part, every = (lambda n: F.pmod(F.xxhash64("g"), F.lit(n)).cast("int")), (lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1))))
    lefts = left.select("*", part(down).alias("_down"), every(across).alias("_across"))
    rights = right.select("*", part(across).alias("_across"), every(down).alias("_down"))
    return lefts.groupBy("_down", "_across").cogroup(rights.groupBy("_down", "_across")).applyInArrow(compare, schema)


def _best_at(left: DataFrame, right: DataFrame, t: Decimal) -> DataFrame:
    """Best right key per left set among all pairs with similarity >= t."""
    least = float(t)

    def compare(ls: pa.Table, rs: pa.Table) -> pa.Table:
        return most_similar(ls["g"].combine_chunks(), rs["rk"].combine_chunks(), rs["g"].combine_chunks(), least)

    schema = T.StructType([left.schema["g"], right.schema["rk"], T.StructField("inter", T.IntegerType()), T.StructField("uni", T.IntegerType())])
    sim = F.col("inter").cast("decimal(10,0)") / F.col("uni").cast("decimal(10,0)")
    return _compare(left, right, compare, schema).groupBy("g").agg(F.min(F.struct((-sim).alias("neg"), "rk", "inter", "uni")).alias("b"))


def best_similar(
    left: DataFrame,
    left_key: str,
    left_text: str,
    right: DataFrame,
    right_key: str,
    right_text: str,
    threshold=Decimal("0.3"),
    levels=(Decimal("0.8"), Decimal("0.65"), Decimal("0.5")),
) -> DataFrame:
    """For each left row, the most similar right row (ties to the smaller right key).

    Returns left_key, ``match_key`` and ``similitud`` = round(100 * similarity,
    2) as decimal(5,2), only for rows whose best similarity reaches the
    threshold (trigram Jaccard similarity).

    Similarity depends only on the two trigram sets, so the search runs over
    distinct sets: each right set keeps its smallest key, and each left set's
    best is shared by all its texts. Identical sets are matched first by an
    equi-join. The rest runs as a cascade of thresholds, highest first. Each
    level finds every pair above its threshold, so a set with a match there
    has its exact best; only the sets left without one go on to the next,
    lower level, which compares sets of more different sizes. Intermediate results are checkpointed, so calling
    this runs Spark jobs before the returned DataFrame is used.
    """
    t = Decimal(str(threshold))
    steps = sorted({Decimal(str(x)) for x in levels if Decimal(str(x)) > t} | {t}, reverse=True)
    left_texts = _text_sets(left, left_text)
    right_min = right.where(F.col(right_text).isNotNull()).groupBy(F.col(right_text).alias("t")).agg(
        F.min(right_key).alias("rk")
    )
    right_sets = _merge(_text_sets(right, right_text), right_min, "t").groupBy("g").agg(F.min("rk").alias("rk"))
    left_sets = left_texts.select("g").distinct()
    # Sets and each level's result feed later steps: they are
    # checkpointed (written to the shared checkpoint folder) so each is
    # computed once and later steps start from durable data.
    left_sets, right_sets = durable(left_sets), durable(right_sets)
    size = F.length("g") / 3
    found = [_merge(left_sets, right_sets, "g").select("g", "rk", size.cast("int").alias("inter"), size.cast("int").alias("uni"))]
    remaining = _merge(left_sets, right_sets.select("g"), "g", "left_anti")
    for step in steps:
        remaining = durable(remaining)
        best = durable(_best_at(remaining, right_sets, step))
        found.append(best.select("g", "b.rk", "b.inter", "b.uni"))
        remaining = _merge(remaining, best.select("g"), "g", "left_anti")
    best_per_set = found[0]
    for part in found[1:]:
        best_per_set = best_per_set.unionByName(part)
    best_per_text = _merge(left_texts, best_per_set, "g").select(
        F.col("t").alias("t_l"),
        F.col("rk").alias("match_key"),
        ratio(F.lit(100) * F.col("inter"), F.col("uni"), 2, 5).alias("similitud"),
    )
    texts = left.select(left_key, F.col(left_text).alias("t_l"))
    return _merge(texts, best_per_text, "t_l").select(left_key, "match_key", "similitud")


def similar_pairs(sets: DataFrame, threshold: Decimal) -> DataFrame:
    """All pairs (a, b), a < b, of rows whose trigram sets have at least this similarity.

    ``sets`` has a ``key`` for each distinct trigram set ``g``, written as ``set_text`` does.
    Sets of n and m trigrams are so similar only if at most (1 - t) / (1 + t) * (n + m)
    trigrams are in just one of them. If all trigrams are dealt into one part more than
    that, both sets have the same ones in some part. So only sets that agree on a part are
    compared, which suits high thresholds: there are few parts, and each tells much.
    """
    t = F.lit(threshold)

    def apart(both: Column) -> Column:
        return F.floor(F.lit(1 - threshold) * both / F.lit(1 + threshold)).cast("int")

    def dealt(gram: Column, parts: Column | int) -> Column:
        return F.pmod(F.xxhash64(gram), parts)

    n = F.size("grams")
    one = F.lit(1).cast("long")
    counts = F.sequence(apart(n + F.ceil(t * n)) + 1, apart(n + F.floor(n / t)) + 1)
    same_part = F.flatten(
        F.transform(
            F.filter(counts, lambda k: k > 1),
            lambda k: F.transform(
                F.sequence(F.lit(0), k - 1),
                lambda i: F.struct(k.alias("k"), i.alias("i"), F.array_join(F.filter("grams", lambda g: dealt(g, k) == i), "").alias("part")),
            ),
        )
    )
    # Each trigram sets one of 64 bits, so sets differ in no more bits than trigrams.
    bits = F.aggregate("grams", F.lit(0).cast("long"), lambda all_, g: all_.bitwiseOR(F.call_function("shiftleft", one, dealt(g, F.lit(64)).cast("int"))))
    rows = durable(sets.select("key", "g", set_members("g").alias("grams")).select("key", "g", n.alias("n"), bits.alias("bits"), F.inline(same_part)))
    a, b = (rows.select("k", "i", "part", *[F.col(c).alias(f"{c}_{side}") for c in ("key", "g", "n", "bits")]) for side in "ab")
    most = apart(F.col("n_a") + F.col("n_b"))
    near = (F.col("key_a") < F.col("key_b")) & (F.col("k") == most + 1) & (F.bit_count(F.col("bits_a").bitwiseXOR(F.col("bits_b"))) <= most)
    common = F.size(F.array_intersect(set_members("g_a"), set_members("g_b")))
    # Spark takes the rows for as few as the sets, and would send them whole to every task without the hint.
    met = a.hint("merge").join(b, ["k", "i", "part"]).where(near)
    return met.where(common >= t * (F.col("n_a") + F.col("n_b") - common)).select(F.col("key_a").alias("a"), F.col("key_b").alias("b")).distinct()


def similar_company_names(hallazgos: DataFrame, empresas: DataFrame, threshold=Decimal("0.3")) -> DataFrame:
    """Each finding's raw name against existing company names by trigram similarity."""
    best = best_similar(
        hallazgos.select("id", "nombre_crudo"), "id", "nombre_crudo", empresas.select("id", "nombre"), "id", "nombre", threshold
    )
    return best.select(F.col("id").alias("hallazgo_id"), F.col("match_key").alias("empresa_id"), "similitud")


_TRIGRAMS_SQL = (
    "list_distinct(flatten(list_transform(list_filter(regexp_split_to_array(lower({c}), '[^\\pL\\pN]+'), "
    "lambda w: length(w) > 0), lambda w: list_transform(range(1, length(w) + 2), "
    "lambda i: substr('  ' || w || ' ', i, 3)))))"
)

SIMILAR_COMPANY_NAMES_SQL = f"""
with ft as (select t, {_TRIGRAMS_SQL.format(c='t')} as g from (select distinct nombre_crudo as t from hallazgos where nombre_crudo is not null)),
et as (select id, {_TRIGRAMS_SQL.format(c='nombre')} as g from empresas where nombre is not null),
p as (
  select ft.t, et.id, len(list_intersect(ft.g, et.g)) as inter, len(ft.g) + len(et.g) - len(list_intersect(ft.g, et.g)) as uni
  from ft, et where len(ft.g) > 0 and len(et.g) > 0
), ok as (select * from p where inter * 10 >= 3 * uni),
best as (
  select t, id, inter, uni, row_number() over (partition by t order by inter::double / uni desc, id asc) as r from ok
)
select h.id as hallazgo_id, b.id as empresa_id, (((20000 * b.inter + b.uni) // (2 * b.uni)) * 0.01)::decimal(5,2) as similitud
from hallazgos h join best b on b.t = h.nombre_crudo and b.r = 1
"""


def triage_findings(hallazgos: DataFrame, empresas: DataFrame, threshold=Decimal("0.3")) -> DataFrame:
    """Triage raw findings: duplicate by tax id or domain, review on a similar name, else validated.

    A raw finding whose 11-digit tax id equals a company's verified cuit, or
    else whose domain key equals a company's domain key, is ``duplicado`` of
    that company (the greatest id when several match). Otherwise a company
    name with trigram similarity of at least ``threshold`` makes it
    ``revision`` with that candidate; else ``validado``.
    """
    raw = hallazgos.where(F.col("estado") == "crudo").select(
        "id", "nombre_crudo", cuit_digits("cuit_crudo").alias("_cuit"), domain_key("web_cruda").alias("_dom")
    )
    by_cuit = (
        empresas.where(F.col("cuit_verificado") & F.col("cuit").isNotNull())
        .groupBy(F.col("cuit").alias("_ck"))
        .agg(F.max("id").alias("_by_cuit"))
    )
    by_dom = (
        empresas.select(domain_key("web").alias("_dk"), "id")
        .where(F.col("_dk").isNotNull())
        .groupBy("_dk")
        .agg(F.max("id").alias("_by_dom"))
    )
    # Null-safe comparison makes Spark shuffle both sides anew, though the lookups
    # were just grouped by these keys; only then can it split a hot key's partition.
    keyed = _merge(raw, by_cuit, spread_nulls(F.col("_cuit"), F.col("id")).eqNullSafe(F.col("_ck")), "left")
    keyed = _merge(keyed, by_dom, spread_nulls(F.col("_dom"), F.col("id")).eqNullSafe(F.col("_dk")), "left")
    # Both the search for similar names and the result need these rows: they are looked up once.
    keyed = durable(keyed.select("id", "nombre_crudo", F.coalesce("_by_cuit", "_by_dom").alias("_dup")))
    undecided = keyed.where(F.col("_dup").isNull()).select("id", "nombre_crudo")
    similar = best_similar(undecided, "id", "nombre_crudo", empresas.select("id", "nombre"), "id", "nombre", threshold)
    out = _merge(keyed, similar, "id", "left")
    estado = (
        F.when(F.col("_dup").isNotNull(), "duplicado").when(F.col("match_key").isNotNull(), "revision").otherwise("validado")
    )
    is_rev = F.col("_dup").isNull()
    return out.select(
        F.col("id").alias("hallazgo_id"),
        estado.alias("estado_nuevo"),
        F.col("_dup").alias("empresa_id"),
        F.when(is_rev, F.col("match_key")).alias("candidato_de"),
        F.when(is_rev, F.col("similitud")).alias("similitud"),
    )


def finding_name_hotspots(hallazgos: DataFrame, k: int = 20) -> DataFrame:
    """The k tax ids most often rediscovered in findings.

    Counts findings, distinct missions and accepted findings per 11-digit tax
    id; the top-k is a distributed ordered take and ranks are numbered over at
    most k rows.
    """
    per_cuit = (
        hallazgos.select(cuit_digits("cuit_crudo").alias("cuit"), "mision_id", "estado")
        .where(F.col("cuit").isNotNull())
        .groupBy("cuit")
        .agg(
            F.count(F.lit(1)).alias("hallazgos"),
            F.count_distinct("mision_id").alias("misiones"),
            F.count_if(F.col("estado") == "aceptado").alias("aceptados"),
        )
    )
    order = [F.col("hallazgos").desc(), F.col("cuit").asc()]
    top = per_cuit.orderBy(*order).limit(k)
    return top.withColumn("rango", F.row_number().over(Window.orderBy(*order)))


FINDING_NAME_HOTSPOTS_SQL = """
with k as (
  select regexp_replace(coalesce(cuit_crudo, ''), '[^0-9]', '', 'g') as cuit, mision_id, estado from hallazgos
), g as (
  select cuit, count(*)::bigint as hallazgos, count(distinct mision_id)::bigint as misiones,
         count(*) filter (where estado = 'aceptado')::bigint as aceptados
  from k where length(cuit) = 11 group by cuit
)
select *, row_number() over (order by hallazgos desc, cuit asc)::integer as rango from g
order by hallazgos desc, cuit asc limit 20
"""


def distinct_domains_approx(empresas: DataFrame) -> DataFrame:
    """Distinct company domains per province (a null province is a group), counted exactly.

    A province whose companies have no usable domain gives no row. Domains are
    first reduced per province and task, so a large province is shuffled as its
    distinct domains, spread over all tasks.
    """
    doms = empresas.select("provincia_id", domain_key("web").alias("dominio")).where(F.col("dominio").isNotNull())
    return doms.groupBy("provincia_id").agg(F.count_distinct("dominio").alias("dominios"))
