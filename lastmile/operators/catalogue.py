"""The item catalogue: volume and completeness."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATALOGUE_COLUMNS = ["item_id", "height", "length", "width", "dimensions", "weight", "price"]
MEASURE_COLUMNS = ["height", "length", "width", "weight", "price"]


def item_volume(items: DataFrame) -> DataFrame:
    """Catalogue rows with ``dimensions`` = height * length * width in 64 bits;
    null when any factor is null."""
    volume = F.col("height").cast("long") * F.col("length").cast("long") * F.col("width").cast("long")
    return items.select("item_id", "height", "length", "width", volume.alias("dimensions"),
                        "weight", "price")


def item_catalog_quality(items: DataFrame) -> DataFrame:
    """Items with a missing measure, weight or price, naming the null columns
    in catalogue order."""
    names = [F.when(F.col(c).isNull(), F.lit(c)) for c in MEASURE_COLUMNS]
    any_null = F.lit(False)
    for c in MEASURE_COLUMNS:
        any_null = any_null | F.col(c).isNull()
    return items.where(any_null).select("item_id", F.concat_ws(",", *names).alias("missing"))
