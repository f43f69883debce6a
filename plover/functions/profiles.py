"""Profile deliveries: JSON validity and binding fields to the profile record.

A delivery body is valid when, after optional white space, it holds one or
more complete JSON objects (strict RFC 8259: no comments, NaN or trailing
commas) separated and followed only by white space. Spark's JSON functions
are lenient (they ignore trailing text and accept NaN), so the validity
check and the split into objects is a small vectorised Python step; all
field typing afterwards is done JVM-side on ``VARIANT`` values.
"""

from __future__ import annotations

import json
import re

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# JSON white space (RFC 8259): space, tab, line feed, carriage return.
_JSON_WS = re.compile(r"[ \t\n\r]*")


def _reject_constant(name: str):
    raise ValueError(f"non-standard JSON constant {name}")


def split_objects(body: str | None) -> list[str] | None:
    """The top-level objects of ``body`` as text, or None when it is invalid.

    Where an object repeats a field name, the last value wins: such objects
    are written anew, as ``VARIANT`` refuses repeated names.
    """
    if body is None:
        return None
    pos = _JSON_WS.match(body, 0).end()
    if pos == len(body):
        return None
    out, repeats = [], []

    def last_value_wins(members: list[tuple[str, object]]) -> dict:
        fields = dict(members)
        if len(fields) < len(members):
            repeats.append(len(out))
        return fields

    decoder = json.JSONDecoder(parse_constant=_reject_constant, object_pairs_hook=last_value_wins)
    try:
        while pos < len(body):
            if body[pos] != "{":
                return None
            value, end = decoder.raw_decode(body, pos)
            out.append(json.dumps(value) if repeats and repeats[-1] == len(out) else body[pos:end])
            pos = _JSON_WS.match(body, end).end()
    except (ValueError, RecursionError):  # or nested too deeply for the parser
        return None
    return out


@F.pandas_udf(T.ArrayType(T.StringType()))
def json_objects(bodies: pd.Series) -> pd.Series:
    """Arrow-batched: each body's top-level object texts, null when invalid."""
    return bodies.map(split_objects)


# ---------------------------------------------------------------------------
# Field binding on VARIANT values


def json_type(v: Column, name: str) -> Column:
    """The JSON type of field ``name`` (``BIGINT``, ``STRING``, ``DECIMAL(..)``,
    ``DOUBLE``, ``BOOLEAN``, ``VOID``, ``OBJECT<..>``, ``ARRAY<..>``), or null
    when the field is absent."""
    return F.schema_of_variant(F.try_variant_get(v, f"$.{name}", "variant"))


def integer_field(v: Column, name: str, sql_type: str = "bigint") -> Column:
    """An unquoted JSON integer that fits ``sql_type``; null otherwise."""
    return F.when(json_type(v, name) == "BIGINT", F.try_variant_get(v, f"$.{name}", sql_type))


def string_field(v: Column, name: str) -> Column:
    """A JSON string as written; null when absent, null or not a string."""
    return F.when(json_type(v, name) == "STRING", F.try_variant_get(v, f"$.{name}", "string"))


def string_array_field(v: Column, name: str) -> Column:
    """A JSON array as an array of strings (non-string elements become null);
    null when absent or not an array."""
    arr = F.try_variant_get(v, f"$.{name}", "array<variant>")
    return F.when(json_type(v, name).startswith("ARRAY"),
                  F.transform(arr, lambda x: F.when(F.schema_of_variant(x) == "STRING",
                                                    F.variant_get(x, "$", "string"))))


def lenient_age(v: Column, name: str = "age", low: int = 0, high: int = 150) -> Column:
    """Age from an integer, a number with zero fraction or a string of ASCII
    digits, kept when within [low, high]; null otherwise."""
    t = json_type(v, name)
    text = F.try_variant_get(v, f"$.{name}", "string")
    # Decimals are judged by their digits: a cast would round a small fraction away.
    whole = (t == "DOUBLE") | text.rlike(r"^-?[0-9]+(\.0*)?\z")
    numeric = F.when((t.isin("BIGINT", "DOUBLE") | t.startswith("DECIMAL")) & whole,
                     F.try_variant_get(v, f"$.{name}", "double"))
    digits = F.when((t == "STRING") & text.rlike(r"^[0-9]+\z"), text.try_cast("double"))
    value = F.coalesce(numeric, digits)
    ok = (value == F.floor(value)) & value.between(low, high)
    return F.when(ok, value.cast("int"))


# YYYY-MM-DDTHH:MM:SS then Z or +HH:MM / -HH:MM, nothing else.
STRICT_INSTANT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(Z|[+-][0-9]{2}:[0-9]{2})\z"
# ISO-8601 instant with optional fractional seconds and a Z or offset.
ISO_INSTANT = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?"
               r"(Z|[+-][0-9]{2}:[0-9]{2})\z")


def instant_field(v: Column, name: str, pattern: str = STRICT_INSTANT) -> Column:
    """A JSON string matching ``pattern``, as the UTC instant it names; null
    when absent, not a string, malformed or not a real date and time."""
    text = string_field(v, name)
    return F.when(text.rlike(pattern), text.try_cast("timestamp"))
