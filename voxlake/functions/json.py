"""JSON text checks on top of Spark's VARIANT type.

``try_parse_json`` reads the first JSON value of a text and ignores anything
after it, so ``{"a": 1} junk`` would pass as an object. ``single_json`` only
accepts text that is exactly one JSON value with optional surrounding white
space: it parses the text wrapped in ``[`` ``]`` and requires a one-element
array. Trailing text either breaks that parse or adds elements, except when it
starts with ``]`` and closes the wrapper early; for texts containing ``]`` a
second parse inside ``{"k": ...}`` rejects that case, since there a ``]``
after the value is a syntax error.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def single_json(text) -> Column:
    """VARIANT of ``text`` when it is exactly one JSON value, else NULL."""
    t = _col(text)
    items = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), t, F.lit("]"))),
                              "$", "array<variant>")
    return F.when((F.size(items) == 1) & ~closed_early(t), items.getItem(0))


def closed_early(text) -> Column:
    """True when ``text`` has a ``]`` that would close an array written around it."""
    t = _col(text)
    keyed = F.try_variant_get(F.try_parse_json(F.concat(F.lit('{"k":'), t, F.lit("}"))),
                              "$", "map<string,variant>")
    return (F.instr(t, "]") > 0) & F.coalesce(F.size(keyed) != 1, F.lit(True))


def is_object(v) -> Column:
    """True when the VARIANT ``v`` holds a JSON object; NULL input gives false."""
    return F.coalesce(F.try_variant_get(_col(v), "$", "struct<>").isNotNull(), F.lit(False))


def is_array(v) -> Column:
    return F.coalesce(F.try_variant_get(_col(v), "$", "array<variant>").isNotNull(), F.lit(False))


def json_type(v) -> Column:
    """JSON type name of a VARIANT: object, array, string, number, boolean or null.

    When the type is tested more than once, materialize ``schema_of_variant``
    in its own column and use :func:`type_name` on it, so it is computed once.
    """
    return type_name(F.schema_of_variant(_col(v)))


def type_name(kind) -> Column:
    """JSON type name from the text of ``schema_of_variant``."""
    kind = _col(kind)
    return (F.when(kind.startswith("OBJECT"), "object")
            .when(kind.startswith("ARRAY"), "array")
            .when(kind == "STRING", "string")
            .when(kind == "BOOLEAN", "boolean")
            .when(kind == "VOID", "null")
            .when(kind.isNotNull(), "number"))


def field(v, name: str, dtype: str) -> Column:
    """Field ``name`` of a JSON object as ``dtype``; absent, JSON null or unconvertible is NULL."""
    path = "$." + name if name.isidentifier() else '$["' + name + '"]'
    return F.try_variant_get(_col(v), path, dtype)


def has_field(v, name: str) -> Column:
    """True when the object has the field, even if its value is JSON null."""
    return field(v, name, "variant").isNotNull()


def object_fields(v) -> Column:
    """The object's top-level fields as ``map<string, variant>`` (NULL for non-objects)."""
    return F.try_variant_get(_col(v), "$", "map<string,variant>")
