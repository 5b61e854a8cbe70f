"""Validation of booking event messages against the event schema.

Every message is decoded with Spark's variant parser and checked field by
field in schema order, collecting all errors as ``'<field>: <message>'``
texts (the wording of the event producer's validator). A message that is not
one JSON object - also a bare ``NaN``/``Infinity`` or a repeated key, which the
variant parser rejects - gets the single error ``'malformed JSON'``. Valid
messages carry their decoded, typed fields.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.schemas import EVENT_FIELDS, PAYMENT_METHODS, ROOM_TYPES

MALFORMED = "malformed JSON"
REQUIRED = "Field required"
NOT_A_STRING = "Input should be a valid string"
NOT_A_NUMBER = "Input should be a valid number"
UNPARSEABLE_NUMBER = "Input should be a valid number, unable to parse string as a number"
NEGATIVE = "Input should be greater than or equal to 0"

STRING_FIELDS = [f for f in EVENT_FIELDS if f not in ("room_type", "payment_method", "total_price_usd")]
# An ISO-8601 date or date-time, with an optional offset; anything else is not an instant.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?(Z|[+-]\d{2}(:?\d{2})?)?)?$"
# A number as text: no type letters such as the d in "12.5d", which a cast would accept.
NUMBER_TEXT = r"(?i)^\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf(inity)?|nan)\s*$"


def _choices(values: list[str]) -> str:
    quoted = [f"'{v}'" for v in values]
    return "Input should be " + ", ".join(quoted[:-1]) + " or " + quoted[-1]


def _field(v: Column, name: str) -> Column:
    return F.variant_get(v, f"$.{name}", "variant")



def parse_price(value: Column, kind: Column) -> Column:
    """The price as a double: numbers, numeric strings and booleans convert; anything else is NULL."""
    text = F.try_variant_get(value, "$", "string")
    return (
        F.when(kind == "BOOLEAN", F.try_variant_get(value, "$", "boolean").cast("int").cast("double"))
        .when(kind == "STRING", F.when(text.rlike(NUMBER_TEXT), F.trim(text).try_cast("double")))
        .when(
            kind.startswith("DECIMAL") | kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT"),
            F.try_variant_get(value, "$", "double"),
        )
    )


def event_time(text: Column) -> Column:
    """The instant of an ISO-8601 time text in UTC (no offset means UTC); NULL when it does not parse."""
    whole = F.regexp_replace(text, r"^(.{10}[T ]\d{2}:\d{2})(?=$|[Z+-])", "$1:00")  # seconds may be left out,
    whole = F.regexp_replace(whole, r"(:\d{2}(?:\.\d+)?[+-]\d{2})(?::?(\d{2}))?$", "$1:$2")  # and an offset's minutes or colon
    return F.when(text.rlike(ISO_INSTANT), F.try_to_timestamp(F.regexp_replace(whole, ":$", ":00")))


def decode_events(messages: DataFrame, value_col: str = "value") -> DataFrame:
    """Validate and decode each message.

    Keeps the message columns and adds ``errors`` (empty when valid),
    ``is_valid``, the ten event fields typed as the consumers use them
    (``total_price_usd`` as a double) and ``event_time``, the parsed
    ``timestamp`` (NULL when it is not an ISO-8601 instant).
    """
    # The parser stops after the first value. Text behind it breaks at least one of these two wrappers.
    listed = F.try_parse_json(F.concat(F.lit("["), F.col(value_col), F.lit("]")))
    named = F.try_parse_json(F.concat(F.lit('{"m":'), F.col(value_col), F.lit("}")))
    v = F.when(named.isNotNull(), F.variant_get(listed, "$[0]", "variant"))
    # Parse once, pick each field once and type it once; the checks below only read these columns.
    df = messages.withColumn("__v", v)
    df = df.select("*", *[_field(F.col("__v"), n).alias(f"__f_{n}") for n in EVENT_FIELDS])
    df = df.select(
        "*",
        F.schema_of_variant("__v").alias("__k"),
        *[F.schema_of_variant(f"__f_{n}").alias(f"__k_{n}") for n in EVENT_FIELDS],
    )
    vcol = F.col("__v")
    is_object = vcol.isNotNull() & F.col("__k").startswith("OBJECT")

    checks = []
    typed = {}
    for name in EVENT_FIELDS:
        fv = F.col(f"__f_{name}")
        kind = F.col(f"__k_{name}")
        missing = fv.isNull()
        if name == "total_price_usd":
            price = parse_price(fv, kind)
            checks.append(
                F.when(missing, F.lit(f"{name}: {REQUIRED}"))
                .when(kind == "VOID", F.lit(f"{name}: {NOT_A_NUMBER}"))
                .when((kind == "STRING") & price.isNull(), F.lit(f"{name}: {UNPARSEABLE_NUMBER}"))
                .when(price.isNull(), F.lit(f"{name}: {NOT_A_NUMBER}"))
                .when(F.isnan(price) | (price < 0), F.lit(f"{name}: {NEGATIVE}"))
            )
            typed[name] = price
            continue
        text = F.when(kind == "STRING", F.try_variant_get(fv, "$", "string"))
        if name in ("room_type", "payment_method"):
            allowed = ROOM_TYPES if name == "room_type" else PAYMENT_METHODS
            checks.append(
                F.when(missing, F.lit(f"{name}: {REQUIRED}")).when(
                    ~F.coalesce(text.isin(allowed), F.lit(False)), F.lit(f"{name}: {_choices(allowed)}")
                )
            )
        else:
            checks.append(F.when(missing, F.lit(f"{name}: {REQUIRED}")).when(text.isNull(), F.lit(f"{name}: {NOT_A_STRING}")))
        typed[name] = text

    errors = F.when(is_object, F.array_compact(F.array(*checks))).otherwise(F.array(F.lit(MALFORMED)))
    # The fields come out of a one-row generator: filters on them (is_valid, event_time) then stay above it
    # instead of being pushed down with the JSON parse copied into every condition.
    fields = F.struct(errors.alias("errors"), *[typed[n].alias(f"__{n}") for n in EVENT_FIELDS])
    out = df.select(*messages.columns, F.inline(F.array(fields))).withColumn("is_valid", F.size("errors") == 0)
    out = out.select(
        *messages.columns,
        "errors",
        "is_valid",
        *[F.when(F.col("is_valid"), F.col(f"__{n}")).alias(n) for n in EVENT_FIELDS],
    )
    return out.withColumn("event_time", event_time(F.col("timestamp")))


def is_late(lateness: dt.timedelta) -> Column:
    """Whether a decoded message was received more than ``lateness`` after its event time."""
    return F.col("received_at") > F.col("event_time") + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(int(lateness.total_seconds())))


def python_list_text(items: Column) -> Column:
    """An array of strings printed as a Python list: ``['a', "it's"]``."""
    quoted = F.transform(
        items,
        lambda e: F.when(
            e.contains("'") & ~e.contains('"'), F.concat(F.lit('"'), e, F.lit('"'))
        ).otherwise(F.concat(F.lit("'"), F.replace(F.replace(e, F.lit("\\"), F.lit("\\\\")), F.lit("'"), F.lit("\\'")), F.lit("'"))),
    )
    return F.concat(F.lit("["), F.array_join(quoted, ", "), F.lit("]"))


def error_text(errors: Column) -> Column:
    """The dead-letter error: ``'malformed JSON'`` or ``'schema validation failed: [...]'``."""
    return F.when(
        (F.size(errors) == 1) & (errors.getItem(0) == MALFORMED), F.lit(MALFORMED)
    ).otherwise(F.concat(F.lit("schema validation failed: "), python_list_text(errors)))
