"""Lookups into the repeated key/value parameter bag.

The bag is an array of (key, value{string_value, int_value}) structs, not a
map: keys may repeat and entries arrive in any order.  A lookup takes the
first entry with the key, and is NULL when the key is missing or the bag is
NULL or empty.

Lookups find the first position of the key in the array of the bag's keys
and index the bag there: ordinary expressions that stay inside whole-stage
code generation (a lambda ``filter`` per lookup would be evaluated row by
row outside it).  The key array is read from ``coalesce(bag, [])`` rather
than straight from the ``event_params.key`` field path: Spark's
nested-column aliasing can otherwise rewrite that path below a union or
repartition while the whole bag is still needed, and fail to plan.  No row
ever fans out.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickpulse.schema import PARAM_ENTRY

BAG_TYPE = T.ArrayType(PARAM_ENTRY)


def keys_of(params: Column) -> Column:
    """The array of keys of the bag, in order."""
    return F.coalesce(params, F.array().cast(BAG_TYPE)).getField("key")


def entries(params: Column, key: str) -> Column:
    """All entries of ``params`` whose key equals ``key``, in array order."""
    return F.filter(params, lambda p: p["key"] == F.lit(key))


def first_value(params: Column, key: str, keys: Column | None = None) -> Column:
    """The value struct of the first entry with ``key`` (NULL if none).

    ``keys`` is the bag's key array when already computed.
    """
    position = F.array_position(keys if keys is not None else keys_of(params), F.lit(key))
    return F.get(params, (position - F.lit(1)).cast("int"))["value"]


def int_param(params: Column, key: str, keys: Column | None = None) -> Column:
    return first_value(params, key, keys)["int_value"]


def str_param(params: Column, key: str, keys: Column | None = None) -> Column:
    return first_value(params, key, keys)["string_value"]


def count_entries(params: Column, key: str, keys: Column | None = None) -> Column:
    """Number of entries with ``key``; 0 for a NULL or empty bag."""
    keys = keys if keys is not None else keys_of(params)
    return F.coalesce(F.size(keys) - F.size(F.array_remove(keys, F.lit(key))), F.lit(0))


def has_entries(params: Column) -> Column:
    """True when the bag is non-NULL and non-empty."""
    return F.coalesce(F.size(params) > 0, F.lit(False))
