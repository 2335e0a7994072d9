"""Parsing raw change requests into typed records.

A request body is one JSON object. A key that is absent means "leave as
is", and an explicit null means "set to null", so the parser reports which
known fields are *present* besides their values. Bodies are parsed into
Spark's VARIANT type inside the JVM; a field's JSON type is read from the
variant, so a number sent as a string (``"235x"``) or a truncated body is
told apart from a good one without any Python in the loop.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coachlytics.functions.expressions import parse_json
from coachlytics.schemas import CHANGE_FIELDS, SPARK_TYPE_OF_JSON

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

RECORD_COLUMNS = ("seq", "actor_id", "changed_at", "kind", "valid", "present",
                  *CHANGE_FIELDS.keys())


def _type_ok(kind: str, vtype: Column, raw: Column) -> Column:
    """Whether a present, non-null field of JSON type ``vtype`` has the wanted type."""
    if kind == "integer":
        return vtype.isin(*_INTEGER_TYPES)
    if kind == "number":
        return vtype.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | vtype.startswith("DECIMAL")
    if kind == "boolean":
        return vtype == "BOOLEAN"
    if kind == "date":
        text = F.variant_get(raw, "$", "string")
        return ((vtype == "STRING") & text.rlike(_DATE_PATTERN)
                & F.try_to_date(text, "yyyy-MM-dd").isNotNull())
    return vtype == "STRING"


def parse_bodies(rows: DataFrame, body: str, carried: tuple) -> DataFrame:
    """``carried`` columns, then what the JSON text in ``body`` says.

    ``is_object`` tells whether the text is one JSON object, ``valid`` whether
    all known fields in it have the right type too. ``present`` names these
    fields, sorted. Where a text is not valid, ``present`` is empty and every
    field null.
    """
    parsed = rows.select(*carried, parse_json(F.col(body)).alias("_v"))
    is_object = F.coalesce(F.schema_of_variant("_v").startswith("OBJECT<"), F.lit(False))
    subs = {name: F.variant_get("_v", f"$.{name}", "variant") for name in CHANGE_FIELDS}
    cols = [F.col(c) for c in carried]
    cols.append(is_object.alias("is_object"))
    for name, kind in CHANGE_FIELDS.items():
        sub = subs[name]
        cols.append(sub.isNotNull().alias(f"_has_{name}"))
        cols.append(F.is_variant_null(sub).alias(f"_null_{name}"))
        cols.append(F.coalesce(_type_ok(kind, F.schema_of_variant(sub), sub),
                               F.lit(False)).alias(f"_ok_{name}"))
        cols.append(sub.alias(f"_sub_{name}"))
    field_ok = [(~F.col(f"_has_{n}")) | F.col(f"_null_{n}") | F.col(f"_ok_{n}")
                for n in CHANGE_FIELDS]
    # One array test instead of a long AND chain keeps the optimizer's
    # constraint inference small.
    checked = parsed.select(*cols).withColumn(
        "_valid", F.col("is_object") & F.forall(F.array(*field_ok), lambda ok: ok))
    valid = F.col("_valid")
    present = F.array_compact(F.array(*[
        F.when(F.col(f"_has_{n}"), F.lit(n)) for n in sorted(CHANGE_FIELDS)]))
    out = [*[F.col(c) for c in carried], F.col("is_object"), valid.alias("valid"),
           F.when(valid, present).otherwise(F.array().cast("array<string>")).alias("present")]
    for name, kind in CHANGE_FIELDS.items():
        sub = F.col(f"_sub_{name}")
        if kind == "date":
            value = F.try_to_date(F.variant_get(sub, "$", "string"), "yyyy-MM-dd")
        else:
            value = F.variant_get(sub, "$", SPARK_TYPE_OF_JSON[kind].simpleString())
        keep = valid & F.col(f"_has_{name}") & ~F.col(f"_null_{name}")
        out.append(F.when(keep, value).alias(name))
    return checked.select(*out)


def parse_changes(change_requests: DataFrame) -> DataFrame:
    """One typed record per distinct seq, with ``valid`` and the sorted ``present`` fields.

    Invalid records keep seq, actor, time and kind; their ``present`` is
    empty and every payload column null.
    """
    return parse_bodies(change_requests.dropDuplicates(["seq"]), "body",
                        ("seq", "actor_id", "changed_at", "kind", "body")).drop("is_object")


def read_changes(change_requests: DataFrame) -> DataFrame:
    """Typed change records (without the raw body)."""
    return parse_changes(change_requests).select(*RECORD_COLUMNS)


def quarantined(change_requests: DataFrame) -> DataFrame:
    """Invalid records with their raw body, for inspection and resubmission."""
    return (parse_changes(change_requests).where(~F.col("valid"))
            .select("seq", "actor_id", "changed_at", "kind", "body"))
