"""Strict JSON in native Spark expressions.

Spark's variant parser rejects trailing commas, and ``NaN`` and single quotes
with the options below, but ignores text after the first document. Wrapping the value as
``[<value>,"<hash of value>"]`` and requiring the second element to be that
hash makes any trailing text fail, so a value passes exactly when it is one
strict JSON document with optional surrounding JSON white space. The parsed
document stays inside the wrapper; :func:`field` reads paths from element 0
without copying the document out. With
``spark.sql.variant.allowDuplicateKeys`` on (see ``eventgate.session``) the last
of several equal keys wins.

Field access goes through the parsed variant, which tells an absent key
(SQL NULL) from a JSON null (type ``VOID``) and from every other JSON type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer types a variant reports for JSON integers that fit 64 bits.
_VARIANT_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
# Types a variant reports for any other JSON number.
_VARIANT_WIDE_NUMBER = r"\A(DECIMAL\(.*|DOUBLE|FLOAT)\z"
# A JSON number token written as an integer: optional minus and digits only.
INTEGER_TOKEN = r"\A-?[0-9]+\z"
# JSON's own white space, the only padding allowed around a document.
_OBJECT_START = r"\A[ \t\n\r]*\{"

# Without these, valid documents with long numbers, long strings or deep nesting would not parse.
WIDE_LIMITS = {"maxNumLen": "2147483647", "maxStringLen": "2147483647", "maxNestingDepth": "3000"}
_STRICT = {**WIDE_LIMITS, "allowNonNumericNumbers": "false", "allowSingleQuotes": "false"}


def parse_strict(value: Column) -> Column:
    """The wrapped variant when ``value`` is exactly one strict JSON document, else NULL."""
    digest = F.xxhash64(value).cast("string")
    wrapped = F.from_json(F.concat(F.lit("["), value, F.lit(',"'), digest, F.lit('"]')), "variant", _STRICT)
    intact = F.try_variant_get(wrapped, "$[1]", "string") == digest
    return F.when(intact, wrapped)


def is_object_text(value: Column) -> Column:
    """True when strictly valid JSON text is an object (its first token is ``{``)."""
    return value.rlike(_OBJECT_START)


def field(doc: Column, path: str) -> Column:
    """The variant at ``path`` (``$.a.b``) of a :func:`parse_strict` document; NULL when absent."""
    return F.variant_get(doc, "$[0]" + path[1:], "variant")


def json_type(v: Column) -> Column:
    """JSON type name of a variant: STRING, BIGINT, BOOLEAN, VOID (null), OBJECT<..>, ..."""
    return F.schema_of_variant(v)


def is_string(vtype: Column) -> Column:
    return vtype == "STRING"


def is_object(vtype: Column) -> Column:
    return vtype.startswith("OBJECT")


def string_value(v: Column, vtype: Column) -> Column:
    return F.when(is_string(vtype), F.try_variant_get(v, "$", "string"))


def is_wide_number(vtype: Column) -> Column:
    """A number outside the 64-bit integer range or written with a fraction or exponent."""
    return vtype.rlike(_VARIANT_WIDE_NUMBER)


def integer_kind(vtype: Column, token: Column) -> Column:
    """'int' for a JSON integer within 64 bits, 'huge' beyond it, NULL for anything else.

    A variant reports ``1.0`` and ``10000000000000000000`` both as decimals, so
    wide numbers are told apart by their token text, which ``from_json`` keeps
    for string-typed fields (see :func:`number_tokens`).
    """
    return (
        F.when(vtype.isin(*_VARIANT_INTEGER_TYPES), F.lit("int"))
        .when(is_wide_number(vtype) & token.rlike(INTEGER_TOKEN), F.lit("huge"))
    )


def integer_value(v: Column, kind: Column) -> Column:
    return F.when(kind == "int", F.try_variant_get(v, "$", "bigint"))


def number_tokens(value: Column, schema: str, needed: Column) -> Column:
    """Token texts of the fields in ``schema`` (all strings), parsed only where ``needed``.

    Only rows holding a wide number pay for this second parse.
    """
    return F.when(needed, F.from_json(value, schema, WIDE_LIMITS))
