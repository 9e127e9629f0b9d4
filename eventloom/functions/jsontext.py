"""JSON text columns: parsing, field access and canonical re-serialisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


_ENTRIES = "array<struct<key:string,value:string>>"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


#: Numbers that a decimal, or with an exponent a double, can't hold exactly: such a text stays as it was delivered.
_LONG_NUMBER = r"[0-9.]{38}|[0-9.]{16}[eE]|[0-9.][eE][+-]?[0-9]{3}"

#: Spark's JSON reader accepts these departures from the standard unless told otherwise.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_object_map(text: Column | str) -> Column:
    """Top-level members of a JSON object as ``map<string,string>``.

    Keys keep their case. String values are unescaped, numbers and booleans
    stay JSON text, nested objects and arrays become JSON text and a JSON null
    becomes a null value. A key written twice keeps its last value. Null,
    invalid JSON and non-objects give null.
    """
    c = _col(text)
    # With an empty object after it in an array, anything that follows the value changes the array's length.
    pair = F.from_json(F.concat(F.lit("["), c, F.lit(",{}]")), "array<map<string,string>>", _STRICT)
    parsed = F.when(F.size(pair) == 2, pair[0])
    last_wins = F.aggregate(
        F.map_entries(parsed),
        F.array().cast(_ENTRIES),
        lambda acc, e: F.concat(F.filter(acc, lambda a: a["key"] != e["key"]), F.array(e)),
    )
    # Repeated keys are rare: the quadratic de-duplication only runs for them.
    distinct = F.size(F.array_distinct(F.map_keys(parsed))) == F.size(parsed)
    return F.when(distinct, parsed).otherwise(F.map_from_entries(last_wins))


def json_field(text: Column | str, name: str) -> Column:
    """Value of one top-level member of a JSON object as text (last one if repeated)."""
    return F.from_json(_col(text), f"struct<`{name}`:string>")[name]


def _single_value(c: Column) -> Column:
    # The variant parser stops after the first complete value; as the first of
    # two array elements, anything after that value is an error or changes the
    # array's length.
    return F.json_array_length(F.concat(F.lit("["), c, F.lit(",0]"))) == 2


def normalize_json(text: Column | str) -> Column:
    """Canonical JSON text of the same value, or null when the text is not valid JSON.

    Duplicate keys, NaN and text after the value make a text invalid. Key
    order and spacing of the result are Spark's own; the value is unchanged.
    """
    c = _col(text)
    return F.when(is_valid_json(c), F.when(c.rlike(_LONG_NUMBER), F.trim(c)).otherwise(F.to_json(F.try_parse_json(c))))


def is_valid_json(text: Column | str) -> Column:
    """True for valid JSON text, false for invalid text, null for null."""
    c = _col(text)
    return F.when(c.isNotNull(), F.coalesce(_single_value(c), F.lit(False)) & F.try_parse_json(c).isNotNull())
