"""Which JSON fields producers really send, to notice when they drift from the contract."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventgate import contract as C
from eventgate.functions import json as J
from eventgate.plans.steps import evaluated, spread

LEVELS = {
    "envelope": frozenset(C.LENIENT_ENVELOPE_SCHEMA.names),
    "payload": frozenset(name for names in C.PAYLOAD_FIELDS.values() for name in names),
}


def _type_name(value: Column) -> Column:
    """JSON's own name for the type of a variant."""
    found = J.json_type(value)
    return (
        F.when(found == "VOID", "null")
        .when(J.is_string(found), "string")
        .when(found == "BOOLEAN", "boolean")
        .when(J.is_object(found), "object")
        .when(found.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def _fields(doc: Column, path: str, level: str) -> Column:
    """Level, name and type of every field of the object at ``path``; none where there is no object."""
    entries = F.map_entries(F.try_variant_get(J.field(doc, path), "$", "map<string,variant>"))
    named = F.transform(entries, lambda e: F.struct(F.lit(level).alias("level"), e.key.alias("field"), _type_name(e.value).alias("json_type")))
    return F.coalesce(named, F.array().cast("array<struct<level:string,field:string,json_type:string>>"))


def field_inventory(raw: DataFrame) -> DataFrame:
    """Records per level, field and JSON type, with the first and last broker time and whether the contract has the field.

    Only values that are strict JSON objects count, each publication once. A
    repeated name counts once, with its last value. Few different sets of fields
    occur, so records are counted per set before the sets are taken apart.
    """
    docs = spread(raw).select(*C.COORDINATES, "timestamp", F.when(J.is_object_text(F.col("value")), J.parse_strict(F.col("value"))).alias("doc"))
    shapes = docs.filter(F.col("doc").isNotNull()).select(
        *C.COORDINATES, "timestamp", F.array_sort(F.concat(_fields(F.col("doc"), "$", "envelope"), _fields(F.col("doc"), "$.payload", "payload"))).alias("shape")
    )
    seen = [F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")]
    counted = evaluated(shapes).dropDuplicates(list(C.COORDINATES)).groupBy("shape").agg(F.count(F.lit(1)).alias("records"), *seen)
    fields = counted.select("records", "first_seen", "last_seen", F.inline("shape")).groupBy("level", "field", "json_type")
    known = F.lit(False)
    for level, names in LEVELS.items():
        known = known | ((F.col("level") == level) & F.col("field").isin(*sorted(names)))
    return fields.agg(F.sum("records").alias("records"), F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen")).withColumn("in_contract", known)
