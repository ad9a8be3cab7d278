"""Data quality: payload type profiles and zipcode format audit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.functions import json as J
from lastmile.functions.text import ZIPCODE_PATTERN, strip_spaces


def payload_type_profile(texts: DataFrame, text: Column) -> DataFrame:
    """(field, json_type, n): in how many JSON-object payloads each top-level
    field has each JSON type. Payloads that are not objects are skipped."""
    fields = texts.select(J.top_level_fields(J.parse(text)).alias("_m"))
    exploded = fields.select(F.explode("_m").alias("field", "_value"))
    return (exploded.groupBy("field", J.type_name(F.col("_value")).alias("json_type"))
            .agg(F.count(F.lit(1)).alias("n")))


def zipcode_format_audit(first: DataFrame) -> DataFrame:
    """Orders whose zipcode is not four digits and one capital letter twice,
    with the first fault that applies: missing, padded, lower_case, invalid."""
    z = F.col("zipcode")
    problem = (F.when(z.isNull(), F.lit("missing"))
               .when(z.rlike(ZIPCODE_PATTERN), F.lit(None))
               .when(strip_spaces(z).rlike(ZIPCODE_PATTERN), F.lit("padded"))
               .when(F.upper(z).rlike(ZIPCODE_PATTERN), F.lit("lower_case"))
               .otherwise(F.lit("invalid")))
    return (first.select("order_id", "zipcode", problem.alias("problem"))
            .where(F.col("problem").isNotNull()))
