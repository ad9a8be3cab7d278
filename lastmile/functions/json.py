"""Strict JSON typing on top of Spark's variant type.

Text is parsed with ``try_parse_json``; malformed text, text behind the value,
single quotes, NaN and repeated keys give a null variant. Fields are then typed exactly from
the variant: an integer literal that fits 64 bits is ``BIGINT``, a literal
with a fraction is a decimal or double, a quoted number stays a string.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


# After a complete object, these let text go on although it stands inside another one.
_MAY_GO_ON = r'\}\s*(\}|,\s*")'


def parse(text: Column) -> Column:
    """Variant of a JSON text, null when the text is not strict JSON.

    Spark's parser stops behind the first value, whatever follows it. The text
    is therefore parsed as a field's value, where only a closing brace or
    another field may follow. Texts that could hold such an end of their own must also
    parse as an array's element, where neither may follow.
    """
    whole = F.try_variant_get(F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))), "$.v", "variant")
    element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    return F.when(~text.rlike(_MAY_GO_ON) | element.isNotNull(), whole)


def field(variant: Column, name: str) -> Column:
    """A top-level field as a variant; SQL null when the key is absent."""
    return F.try_variant_get(variant, f"$.{name}", "variant")


def kind(value: Column) -> Column:
    """Spark's type name of a variant value (``BIGINT``, ``STRING``, ...)."""
    return F.schema_of_variant(value)


def is_integer(value: Column) -> Column:
    """True when the value is a JSON integer that fits a signed 64-bit long."""
    return F.coalesce(kind(value) == F.lit("BIGINT"), F.lit(False))


def is_string(value: Column) -> Column:
    """True when the value is a JSON string."""
    return F.coalesce(kind(value) == F.lit("STRING"), F.lit(False))


def as_long(value: Column) -> Column:
    return F.try_variant_get(value, "$", "bigint")


def as_string(value: Column) -> Column:
    return F.try_variant_get(value, "$", "string")


def type_name(value: Column) -> Column:
    """JSON type of a variant value: string, integer, number, boolean, null,
    object or array.

    Integers beyond 64 bits are stored as decimals of scale 0 with at least
    19 digits; a literal written with a fraction that is whole (``3.0``)
    is stored as a shorter decimal of scale 0, so it counts as a number.
    """
    k = kind(value)
    big_integer = k.rlike(r"^DECIMAL\((19|[2-9][0-9]|1[0-9]{2}),0\)$")
    return (F.when(k == "STRING", F.lit("string"))
            .when((k == "BIGINT") | big_integer, F.lit("integer"))
            .when(k.startswith("DECIMAL") | (k == "DOUBLE") | (k == "FLOAT"), F.lit("number"))
            .when(k == "BOOLEAN", F.lit("boolean"))
            .when(k == "VOID", F.lit("null"))
            .when(k.startswith("OBJECT"), F.lit("object"))
            .when(k.startswith("ARRAY"), F.lit("array"))
            .otherwise(F.lower(k)))


def top_level_fields(variant: Column) -> Column:
    """Map of key to value for a JSON object; null for anything else."""
    return F.try_variant_get(variant, "$", "map<string,variant>")


def utf8_text(binary: Column) -> Column:
    """Bytes as text when they are valid UTF-8, else null."""
    text = binary.cast("string")
    return F.when(F.is_valid_utf8(text), text)
