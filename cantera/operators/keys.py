"""Table-level key jobs: recompute the stored name, domain and place keys.

The store recomputed these keys row by row on every save. Here they are
recomputed for whole tables at once with built-in expressions (see
``cantera.functions.keys``); the stale stored columns are ignored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cantera.functions.keys import domain_key, fold_key, name_key
from cantera.functions.time import DEFAULT_AS_OF, instant


def company_name_keys(empresas: DataFrame) -> DataFrame:
    return empresas.select("id", name_key("nombre").alias("nombre_normalizado"))


def company_domain_keys(empresas: DataFrame) -> DataFrame:
    return empresas.select("id", domain_key("web").alias("dominio"))


def place_fold_keys(localidades: DataFrame) -> DataFrame:
    return localidades.select("id", fold_key("nombre").alias("clave"))


def canonicalize_companies(empresas: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Recompute the stored keys of every company and stamp ``actualizado``.

    This is what the store did on every save: name key, domain key with the
    shared domains nulled, and the update time.
    """
    return empresas.withColumns(
        {
            "nombre_normalizado": name_key("nombre"),
            "dominio": domain_key("web"),
            "actualizado": instant(as_of),
        }
    )


PLACE_FOLD_KEY_SQL = """
select id, trim(regexp_replace(regexp_replace(strip_accents(lower(coalesce(nombre, ''))), '[^a-z0-9 ]', ' ', 'g'), ' +', ' ', 'g')) as clave
from localidades
"""

