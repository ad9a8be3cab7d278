"""Document fingerprints by winnowing.

Every run of ``GRAM`` bytes is hashed, and of every ``WINDOW`` neighbouring hashes
the smallest is kept, the rightmost among equals, with its position. Two texts
that share ``GRAM + WINDOW - 1`` bytes in a row therefore share a kept hash.

A text is taken in blocks of ``STARTS`` window starts. Each block's hashes and
minima are plain columns, which Spark compiles, instead of array functions that
call a lambda for every byte. Blocks of a text never leave their partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lastmile.llm.tables import texts
from lastmile.operators.joins import dimension_join

GRAM = 16
WINDOW = 16
# Rows of over 100 columns are compiled as many small methods. Fewer columns would
# share one method, which Java only interprets once it exceeds 8000 bytes.
STARTS = 104
BUCKET_BITS = 8  # neighbouring ids are handled together, at most 256 at a time
LEVEL_BITS = 16


def with_fingerprint(rows: DataFrame, text: str, keys: list[str], name: str) -> DataFrame:
    """Add the fingerprint of column ``text`` as ``name``: ascending numbers
    ``position * 2**32 + hash``, where positions are byte offsets in UTF-8.

    ``keys`` tell the rows apart; rows that are already partitioned by one of
    them don't move. A text of fewer than ``GRAM`` bytes is hashed as a whole, and
    an empty text has no fingerprint.
    """
    carried = [c for c in rows.columns if c not in keys]
    sized = rows.withColumn("_data", F.col(text).cast("binary")).withColumn("_size", F.octet_length(text))
    sized = sized.withColumn("_grams", F.expr(f"greatest(_size - {GRAM - 1}, least(_size, 1))"))
    sized = sized.withColumn("_last", F.expr(f"greatest(_grams - {WINDOW}, 0)"))
    # Block -1 carries the other columns, once per row.
    starts = F.expr(f"if(_size = 0, array(-1), concat(array(-1), sequence(0, _last, {STARTS})))")
    blocks = sized.withColumn("_at", F.explode(starts)).select(
        "*", F.expr(f"substring(_data, _at + 1, {STARTS + WINDOW + GRAM})").alias("_block")).drop("_data")
    own = [F.when(F.col("_at") < 0, F.col(c)).alias(c) for c in carried]
    fixed = [*keys, *carried, "_at", "_last"]
    # The hash leads and the position counts down, so the smallest number is the smallest hash that is rightmost.
    level = blocks.select(*keys, *own, "_at", "_last", *[F.expr(
        f"if(_at >= 0 and _at + {j} < _grams, shiftleft(bigint(hash(substring(_block, {j + 1}, {GRAM}))) + 2147483648, 31)"
        f" + (2147483647 - _at - {j}), 9223372036854775807)").alias(f"_m{j}") for j in range(STARTS + WINDOW - 1)])
    width, step = STARTS + WINDOW - 1, 1
    while step < WINDOW:  # minima of 2, 4, 8 ... neighbours
        width -= step
        level = level.select(*fixed, *[F.least(f"_m{j}", f"_m{j + step}").alias(f"_m{j}") for j in range(width)])
        step *= 2
    kept = [f"if(_at >= 0 and _at + {j} <= _last" + (f" and _m{j} <> _m{j - 1}" if j else "")
            + f", shiftleft(2147483647 - (_m{j} & 2147483647), 32) + shiftright(_m{j}, 31), -1)" for j in range(STARTS)]
    found = level.select(*keys, *carried, F.expr(f"array_remove(array({', '.join(kept)}), -1L)").alias("_kept"))
    return found.groupBy(*keys).agg(*[F.first(c, ignorenulls=True).alias(c) for c in carried],
                                    F.array_distinct(F.sort_array(F.flatten(F.collect_list("_kept")))).alias(name))


def likeness(a: Column, b: Column) -> Column:
    """Share of common hashes among all hashes of two fingerprints; 1 for two empty ones."""
    x, y = (F.transform(p, lambda v: v.bitwiseAND(F.lit(0xFFFFFFFF))) for p in (a, b))
    common, total = F.size(F.array_intersect(x, y)), F.size(F.array_union(x, y))
    return F.when(F.size(a) + F.size(b) == 0, 1.0).otherwise(common / total)


def printed(fingerprint: Column) -> Column:
    """The fingerprint's numbers, joined by commas."""
    return F.array_join(fingerprint.cast("array<string>"), ",")


def next_lower(keys: DataFrame, key: str) -> DataFrame:
    """The next smaller value, ``below``, of each distinct whole number ``key``; null for the smallest.

    Numbers are grouped by their leading bits, so a group has at most 2**16 of
    them; each group's smallest finds its neighbour among the groups.
    """
    above = F.shiftright(key, LEVEL_BITS)
    inside = keys.withColumn("up", above).withColumn("below", F.lead(key).over(Window.partitionBy("up").orderBy(F.desc(key))))
    heads = keys.groupBy(above.alias("up")).agg(F.max(key).alias("head"))
    outer = heads.withColumn("far", F.shiftright("up", LEVEL_BITS))
    reach = F.lead("head").over(Window.partitionBy("far").orderBy(F.desc("up")))
    # What is left are the borders between groups of 2**32 numbers.
    tops = outer.groupBy("far").agg(F.max_by("head", "up").alias("top"))
    tops = tops.select("far", F.lead("top").over(Window.orderBy(F.desc("far"))).alias("top"))
    outer = outer.withColumn("reach", reach).join(F.broadcast(tops), "far").select("up", F.coalesce("reach", "top").alias("reach"))
    return inside.join(outer, "up").select(key, F.coalesce("below", "reach").alias("below"))


def with_next_text(docs: DataFrame) -> DataFrame:
    """``bucket``, ``doc_id``, ``text``, its ``print`` and those of the next document by
    descending id (``next_text``, ``next_print``); the last is followed by the first.

    Ids are distinct. Texts move once, in groups of at most 2**BUCKET_BITS
    neighbouring ids; only the first text of each group is sent to another.
    """
    bucket = F.shiftright("doc_id", BUCKET_BITS)
    ids = docs.select("doc_id", bucket.alias("bucket"))
    heads = ids.groupBy("bucket").agg(F.max("doc_id").alias("head"))
    first = heads.agg(F.max("bucket"), F.max("head")).first()
    spread = docs.select("doc_id", "text", bucket.alias("bucket")).repartition("bucket")
    marked = with_fingerprint(spread, "text", ["bucket", "doc_id"], "print")
    order = Window.partitionBy("bucket").orderBy(F.desc("doc_id"))
    inside = marked.select("*", F.lead("text").over(order).alias("next_text"), F.lead("print").over(order).alias("next_print"))
    # One row per group: which group's first text follows its last one.
    follows = next_lower(heads.select("bucket"), "bucket").select(
        F.col("bucket").alias("to"), F.coalesce("below", F.lit(first[0]).cast("long")).alias("bucket"))
    firsts = dimension_join(docs, heads.select(F.col("head").alias("doc_id"), "bucket"), "doc_id", "inner").select("bucket", "doc_id", "text")
    guests = with_fingerprint(firsts, "text", ["bucket", "doc_id"], "print").join(follows, "bucket").select(
        F.col("to").alias("bucket"), F.col("text").alias("g_text"), F.col("print").alias("g_print"))
    return inside.join(guests, "bucket", "left").select(
        "bucket", "doc_id", "text", "print", F.coalesce("next_text", "g_text").alias("next_text"),
        F.coalesce("next_print", "g_print").alias("next_print"))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of their edited forms, and how alike they are.

    An edited text has its last half (``floor(n / 2)`` code points) replaced by as
    many code points from the start of the next document, or by all it has.
    ``docs`` has ``doc_id`` (unique) and ``text``; null texts count as empty.
    """
    rows = with_next_text(texts(docs)).withColumn("n_chars", F.length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = rows.select("bucket", "doc_id", "n_chars", "print", "next_print", F.concat(
        F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half), F.substring("next_text", F.lit(1), half)).alias("edited"))
    done = with_fingerprint(edited, "edited", ["bucket", "doc_id"], "edited_print")
    return done.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), printed(F.col("print")).alias("fingerprint"),
                       printed(F.col("edited_print")).alias("edited_fingerprint"),
                       likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
                       likeness(F.col("print"), F.col("next_print")).alias("near_next"))
