"""Fitting rows and serialized messages to a record schema.

Messages arrive as text: a key and a JSON payload.  They are parsed with
Spark's ``VARIANT`` functions, which keep the JSON type of every value, so the
schema test is exact: a string ``"12"`` is not an integer, ``1.5`` is not an
integer, and field names match case-sensitively.  Everything stays in built-in
expressions; nothing is parsed in Python.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# JSON types of the variant encoding that count as integers and as strings.
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
STRING_TYPES = ("STRING",)

KIND_SQL_TYPE = {"string": "string", "integer": "bigint", "epoch_micros": "bigint"}


@dataclass(frozen=True)
class JsonField:
    """One record field: its JSON name, kind and whether it must be present."""

    name: str
    kind: str  # 'string', 'integer' or 'epoch_micros' (an integer read as an instant)
    required: bool = False


def parse_key(raw: Column) -> Column:
    """A decimal record key: ASCII digits after trimming white space, fitting a
    signed 64-bit integer; null otherwise."""
    trimmed = F.regexp_replace(raw, r"^\s+|\s+$", "")
    return F.when(trimmed.rlike("^[0-9]+$"), trimmed.try_cast("bigint"))


def _path(name: str) -> str:
    return "$." + name


def _json_type(variant: Column, name: str) -> Column:
    return F.schema_of_variant(F.variant_get(variant, _path(name), "variant"))


def _present(variant: Column, name: str) -> Column:
    value = F.variant_get(variant, _path(name), "variant")
    return value.isNotNull() & ~F.is_variant_null(value)


def _type_ok(variant: Column, f: JsonField) -> Column:
    allowed = STRING_TYPES if f.kind == "string" else INTEGER_TYPES
    return _json_type(variant, f.name).isin(list(allowed))


def _value(variant: Column, f: JsonField) -> Column:
    raw = F.try_variant_get(variant, _path(f.name), KIND_SQL_TYPE[f.kind])
    value = F.timestamp_micros(raw) if f.kind == "epoch_micros" else raw
    return F.when(_present(variant, f.name) & _type_ok(variant, f), value)


def with_variant(messages: DataFrame, payload: Column, name: str) -> DataFrame:
    """Add ``name``, the payload as a variant; null unless the payload is one JSON value and nothing else.

    The parser stops after the first value and ignores what follows. So the payload is parsed
    inside an array that ends with a digest of the payload, which no payload can hold itself: text
    after the value breaks the array or moves the digest. The result is generated as a row, not
    computed as a column, so that each use of it reads the value instead of parsing again.
    """
    mark = F.sha2(payload, 256)
    whole = F.try_parse_json(F.concat(F.lit("["), payload, F.lit(',"'), mark, F.lit('"]')))
    parsed = messages.select("*", F.explode(F.array(F.struct(mark.alias("mark"), whole.alias("whole")))).alias(name))
    ended = F.try_variant_get(F.col(f"{name}.whole"), "$[1]", "string") == F.col(f"{name}.mark")
    value = F.when(ended, F.try_variant_get(F.col(f"{name}.whole"), "$[0]", "variant"))
    return parsed.withColumn(name, value)


def conform_messages(
    messages: DataFrame,
    fields: Sequence[JsonField],
    key_col: str = "msg_key",
    payload_col: str = "payload",
    tombstones: bool = True,
    reason: str = "reason",
    key: str = "k",
    deleted: str = "deleted",
) -> DataFrame:
    """Type serialized records; say why a message does not fit.

    Adds ``key``, ``deleted``, one typed column per field and ``reason``, the
    first rule a message breaks (null when it fits): 'key' (key is not a
    64-bit decimal), 'tombstone' (null payload where tombstones are not
    allowed), 'json' (payload is not one JSON object), 'missing' (a required
    field absent or JSON null), 'type' (a present value of the wrong JSON
    type).  Extra fields are ignored.  A null payload, where allowed, is a
    tombstone with all fields null.
    """
    payload = F.col(payload_col)
    with_v = with_variant(messages, payload, "__v")
    v = F.col("__v")
    is_object = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    missing = F.lit(False)
    for f in fields:
        if f.required:
            missing = missing | ~_present(v, f.name)
    wrong_type = F.lit(False)
    for f in fields:
        wrong_type = wrong_type | (_present(v, f.name) & ~_type_ok(v, f))
    k = parse_key(F.col(key_col))
    tomb = payload.isNull()
    why = (
        F.when(k.isNull(), F.lit("key"))
        .when(tomb, F.lit(None if tombstones else "tombstone").cast("string"))
        .when(~is_object, F.lit("json"))
        .when(missing, F.lit("missing"))
        .when(wrong_type, F.lit("type"))
    )
    typed = {f.name: F.when(~tomb, _value(v, f)) for f in fields}
    return with_v.withColumns(
        {key: k, deleted: tomb, **typed, reason: why}
    ).drop("__v")


def _json_kind(value: Column) -> Column:
    """'string', 'integer', 'number', 'boolean', 'object' or 'array'; null for a JSON null."""
    schema = F.schema_of_variant(value)
    # Integers beyond 64 bits are kept as decimals, like numbers written with a fraction.
    large = schema.endswith(",0)") & F.try_variant_get(value, "$", "bigint").isNull()
    return (F.when(schema == "VOID", F.lit(None).cast("string")).when(schema.isin(*STRING_TYPES), "string")
            .when(schema.isin(*INTEGER_TYPES) | large, "integer").when(schema == "BOOLEAN", "boolean")
            .when(schema.startswith("OBJECT"), "object").when(schema.startswith("ARRAY"), "array").otherwise("number"))


def departures(variant: Column, fields: Sequence[JsonField]) -> Column:
    """How a JSON object departs from a record schema: an array of ``field``, ``json_type`` and ``issue``.

    Issues are 'unknown' (a field that is not declared), 'type' (declared with another type) and
    'missing' (required, but absent or a JSON null).
    """
    declared = F.create_map(*[F.lit(x) for f in fields for x in (f.name, "string" if f.kind == "string" else "integer")])
    kind = lambda e: _json_kind(e["value"])
    issue = lambda e: F.when(declared[e["key"]].isNull(), "unknown").when(declared[e["key"]] != kind(e), "type")
    shape = lambda name, kind, issue: F.struct(name.alias("field"), kind.alias("json_type"), issue.alias("issue"))
    entries = F.map_entries(variant.cast("map<string, variant>"))
    present = F.transform(F.filter(entries, lambda e: kind(e).isNotNull()), lambda e: shape(e["key"], kind(e), issue(e)))
    missing = [F.when(~_present(variant, f.name), shape(F.lit(f.name), F.lit("absent"), F.lit("missing"))) for f in fields if f.required]
    absent = [F.array_compact(F.array(*missing))] if missing else []
    return F.concat(F.filter(present, lambda d: d["issue"].isNotNull()), *absent)


def conform_columns(df: DataFrame, schema: StructType, required: Sequence[str], reason: str = "reason") -> DataFrame:
    """Fit typed rows to ``schema`` by column name.

    Columns the schema does not name are dropped, absent ones become null, and
    values are cast with ``try_cast`` (a failed cast gives null).  ``reason`` is
    'missing' when a required field ends up null, else null.
    """
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            cols.append(F.col(f.name).try_cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    out = df.select(*cols)
    missing = F.lit(False)
    for name in required:
        missing = missing | F.col(name).isNull()
    return out.withColumn(reason, F.when(missing, F.lit("missing")))
