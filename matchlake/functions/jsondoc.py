"""JSON documents as Spark variants: strict parsing and typed field checks.

Documents are parsed once, on the JVM, into a ``VARIANT``. The helpers here
return SQL expression text over a variant expression, so that the same check
can be used at the top level and inside ``forall``/``transform`` lambdas for
nested lists.

Strictness: ``try_parse_json`` stops after the first complete value and
ignores what follows. To accept exactly one JSON value, the text is parsed
inside a two-element array whose second element is a fixed marker string;
trailing text either breaks the array or shifts the marker out of place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Marker closing the wrapper array; plain ASCII so that it reads the same in
# SQL and JSON text.
_MARKER = "matchlake:end-of-document:5c1e9a"

INT_TYPES = "('TINYINT', 'SMALLINT', 'INT', 'BIGINT')"


def bind(value_sql: str, var: str, body_sql: str) -> Column:
    """``body_sql`` (written over ``var``) with ``var`` bound to ``value_sql``, evaluated once.

    The one-element ``transform`` gives the value a name, so the expression
    holds the value once even where the optimizer copies it into a
    pushed-down filter.
    """
    return F.expr(f"element_at(transform(array({value_sql}), {var} -> {body_sql}), 1)")


def document_sql(text_sql: str) -> Column:
    """The text as a VARIANT when it is exactly one JSON value, else NULL."""
    wrapped = f"try_parse_json(concat('[', {text_sql}, ',\"{_MARKER}\"]'))"
    check = (
        f"CASE WHEN try_variant_get(w, '$[1]', 'string') = '{_MARKER}' "
        f"AND try_variant_get(w, '$[2]', 'variant') IS NULL THEN try_variant_get(w, '$[0]', 'variant') END"
    )
    return bind(wrapped, "w", check)


def with_document(df: DataFrame, text: str, out: str = "doc") -> DataFrame:
    """Add ``out``, the parsed document of column ``text`` (see :func:`document_sql`).

    The parse is the argument of a one-element ``explode`` (a generator):
    filters on the document stay above it instead of being pushed down with
    a copy of the parse, so each text is parsed exactly once.
    """
    return df.select("*", F.explode(F.array(document_sql(f"`{text}`"))).alias(out))


def get(x: str, path: str) -> str:
    """Field at ``path`` as a variant: SQL NULL when absent, a variant null for JSON null."""
    return f"try_variant_get({x}, '{path}', 'variant')"


def typ(e: str) -> str:
    return f"schema_of_variant({e})"


def is_absent_or_null(e: str) -> str:
    return f"({e} IS NULL OR is_variant_null({e}))"


def as_list(e: str) -> str:
    """The value as ARRAY<VARIANT>; NULL when absent, JSON null or not a list."""
    return f"try_variant_get({e}, '$', 'array<variant>')"


def as_map(e: str) -> str:
    return f"try_variant_get({e}, '$', 'map<string,variant>')"


def str_ok(e: str) -> str:
    """A present JSON string."""
    return f"coalesce({typ(e)} = 'STRING', false)"


def opt_str(e: str) -> str:
    return f"({is_absent_or_null(e)} OR {str_ok(e)})"


def int_ok(e: str) -> str:
    """A present integer: a JSON integer, an integral number, or a string of digits."""
    t = typ(e)
    return (
        f"coalesce(CASE WHEN {t} IN {INT_TYPES} THEN true "
        f"WHEN {t} = 'STRING' THEN try_variant_get({e}, '$', 'string') RLIKE '^[-+]?[0-9]+$' "
        f"WHEN {t} LIKE 'DECIMAL%' OR {t} IN ('DOUBLE', 'FLOAT') THEN "
        f"try_variant_get({e}, '$', 'double') = floor(try_variant_get({e}, '$', 'double')) "
        f"ELSE false END, false)"
    )


def opt_int(e: str) -> str:
    return f"({is_absent_or_null(e)} OR {int_ok(e)})"


def number_ok(e: str) -> str:
    """A present number, or a string that reads as one."""
    t = typ(e)
    return (
        f"coalesce(CASE WHEN {t} IN {INT_TYPES} OR {t} LIKE 'DECIMAL%' OR {t} IN ('DOUBLE', 'FLOAT') THEN true "
        f"WHEN {t} = 'STRING' THEN try_cast(try_variant_get({e}, '$', 'string') AS DOUBLE) IS NOT NULL "
        f"ELSE false END, false)"
    )


def as_double(e: str) -> str:
    return (
        f"CASE WHEN {typ(e)} = 'STRING' THEN try_cast(try_variant_get({e}, '$', 'string') AS DOUBLE) "
        f"ELSE try_variant_get({e}, '$', 'double') END"
    )


def opt_bool(e: str) -> str:
    return f"({is_absent_or_null(e)} OR coalesce({typ(e)} = 'BOOLEAN', false))"


def obj_ok(e: str) -> str:
    """A present JSON object (use on small objects: the check reads its shape)."""
    return f"coalesce({typ(e)} LIKE 'OBJECT%', false)"


def opt_obj(e: str, inner: str = "true") -> str:
    """Absent, JSON null, or an object satisfying ``inner``."""
    return f"({is_absent_or_null(e)} OR ({obj_ok(e)} AND {inner}))"


def req_list(e: str, each: str | None = None, var: str = "x") -> str:
    """A present list (not JSON null) whose every element satisfies ``each`` over ``var``."""
    if each is None:
        return f"({as_list(e)} IS NOT NULL)"
    return f"coalesce(forall({as_list(e)}, {var} -> {each}), false)"


def opt_list(e: str, each: str | None = None, var: str = "x") -> str:
    """Absent, or a list (an explicit JSON null is rejected)."""
    return f"({e} IS NULL OR {req_list(e, each, var)})"


def text(x: str, path: str) -> str:
    """A string field's value (NULL when absent, null or not a string)."""
    e = get(x, path)
    return f"CASE WHEN {str_ok(e)} THEN try_variant_get({x}, '{path}', 'string') END"
