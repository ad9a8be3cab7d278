"""Personal data and the terms that give it away.

Emails, IP addresses, payment cards and phone numbers are found by pattern.
Words that stand near one of these values in the corpus may reveal it even where
it was removed: their pointwise mutual information with the value is compared
with the value's own information. A word above ``GENERALISE`` of it becomes a
placeholder, and above ``REMOVE`` it is deleted.

Only Spark columns are used. A pattern's matches and the text between them give
the positions, in code points.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastmile.llm.tables import texts, written
from lastmile.operators.joins import dimension_join

GENERALISE, REMOVE = 0.6, 0.9
NEAR = 60  # code points before and after a value in which words count as near
MIN_CONTEXTS = 3  # different surroundings in which a word must stand near a value; copies count once
WORD = r"\p{L}{4,}"

# Runs are possessive and may only begin where one can begin, so long runs take linear time; the matches stay the same.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# A cheap test that every text with such a value passes.
_CUES = {"email": "@", "ip": ".", "card": None, "phone": "+"}
_PART = "0*(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"
_SPANS = "array<struct<kind:string,start:int,end:int,value:string>>"
BLOCK = 128  # items folded into one array or text at a time, since each step of a fold copies what it has


def _holds(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(rf"\A{_PART}(?:\.{_PART}){{3}}\z")
    if kind == "card":
        return F.length(digits).between(16, 19) & F.call_function("luhn_check", digits)
    if kind == "phone":
        return F.length(digits).between(8, 15)
    return F.lit(True)


def _in_blocks(items: Column) -> Column:
    """An array cut into arrays of ``BLOCK`` items."""
    # As the only item of an array, ``items`` is worked out once and not for each block.
    return F.flatten(F.transform(F.array(items), lambda xs: F.transform(
        F.sequence(F.lit(0), F.floor((F.size(xs) - 1) / BLOCK).cast("int")), lambda b: F.slice(xs, b * BLOCK + 1, BLOCK))))


def _matches(text: Column, kind: str, pattern: Column) -> Column:
    """All matches of a pattern with their places."""
    between, found = F.split(text, pattern, -1), F.regexp_extract_all(text, pattern, F.lit(0))

    def add(s: Column, pair: Column) -> Column:
        start = s["at"] + F.length(pair["gap"])
        end = start + F.coalesce(F.length(pair["value"]), F.lit(0))
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.when(pair["value"].isNull(), s["spans"]).otherwise(F.array_append(s["spans"], span)).alias("spans"))

    def add_block(s: Column, block: Column) -> Column:
        state = F.struct(s["at"].alias("at"), F.array().cast(_SPANS).alias("spans"))
        return F.aggregate(block, state, add, lambda t: F.struct(t["at"].alias("at"), F.array_append(s["blocks"], t["spans"]).alias("blocks")))

    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("blocks"))
    return F.aggregate(_in_blocks(F.arrays_zip(between.alias("gap"), found.alias("value"))), start, add_block, lambda s: F.flatten(s["blocks"]))


def base_spans(text: Column) -> Column:
    """Spans of all four kinds, in the order of ``PATTERNS``, then by place."""
    none, found = F.array().cast(_SPANS), []
    for kind, pattern in PATTERNS.items():
        cue = F.contains(text, F.lit(_CUES[kind])) if _CUES[kind] else F.lit(True)
        if kind in ("ip", "card"):
            cue = cue & text.rlike(r"[0-9]\.[0-9]+\.[0-9]" if kind == "ip" else r"[0-9](?:[\x20-]?[0-9]){15}")
        spans = F.filter(_matches(text, kind, F.lit(pattern)), lambda s: _holds(kind, s["value"]))
        found.append(F.when(cue, spans).otherwise(none))
    return F.concat(*found)


def disclosing_terms(found: DataFrame) -> DataFrame:
    """``term`` and ``disclosure`` (largest share of a value's information that the term reveals).

    ``found`` has ``doc_id``, ``text`` and ``spans``. Words near values are counted by
    their different surroundings, and over all different texts of the corpus, so copies change nothing.
    """
    values = found.where(F.size("spans") > 0).select("text", F.explode("spans").alias("s"))
    around = values.select(F.xxhash64(F.lower("s.value")).alias("value"), F.lower(F.concat_ws(
        " | ", F.expr(f"substring(text, greatest(s.start - {NEAR}, 0) + 1, least(s.start, {NEAR}))"),
        F.expr(f"substring(text, s.end + 1, {NEAR})"))).alias("near")).distinct()
    pairs = around.select("value", F.explode(F.array_distinct(F.regexp_extract_all("near", F.lit(WORD), F.lit(0)))).alias("term"))
    together = written(pairs.groupBy("value", "term").agg(F.count(F.lit(1)).alias("both")).where(f"both >= {MIN_CONTEXTS}"), "near-values")
    if together.isEmpty():
        return together.select("term", F.lit(0.0).alias("disclosure"))
    # Words of all texts are counted where they are read. Only texts with copies are told apart, to take these off again.
    same = found.select(F.xxhash64("text").alias("same"), "text")
    sizes = written(same.groupBy("same").agg(F.count(F.lit(1)).alias("copies")), "text-copies")
    word = F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))).alias("term")
    copied = dimension_join(same, sizes.where("copies > 1"), "same", "inner").select("same", "copies", word).distinct()
    of_term = (same.select(word).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
               .unionByName(copied.groupBy("term").agg(F.sum(1 - F.col("copies")).alias("n")))
               .groupBy("term").agg(F.sum("n").alias("n_term")))
    of_value = around.groupBy("value").agg(F.count(F.lit(1)).alias("n_value"))
    n = sizes.count()
    joined = together.join(of_value, "value").join(of_term, "term")
    # log(p(both) / (p(term) * p(value))) / -log(p(value)): 1 if the term never stands without the value
    share = F.log(F.col("both") * n / (F.col("n_term") * F.col("n_value"))) / F.greatest(F.log(F.lit(n) / F.col("n_value")), F.lit(1e-9))
    return joined.groupBy("term").agg(F.max(share).alias("disclosure")).where(f"disclosure >= {GENERALISE}")


def find_personal_data(docs: DataFrame, *more: str) -> DataFrame:
    """``doc_id``, ``text``, all ``spans`` (kind, start, end, value) of every whole text and the columns ``more``.

    Spans of disclosing terms have the kind ``term`` or, to be removed, ``secret``,
    and follow those of the patterns. Null texts count as empty. ``doc_id`` is unique.
    """
    found = texts(docs, *more).withColumn("spans", base_spans(F.col("text")))
    terms = written(disclosing_terms(found), "terms")
    if terms.isEmpty():
        return found
    words = found.select("doc_id", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(WORD), F.lit(0)))).alias("term"))
    held = dimension_join(words, terms, "term", "inner").groupBy("doc_id").agg(*[
        F.array_join(F.sort_array(F.collect_set(F.when(which, F.col("term")))), "|").alias(kind)
        for kind, which in (("term", F.col("disclosure") < REMOVE), ("secret", F.col("disclosure") >= REMOVE))])
    of_terms = [F.when(F.length(kind) > 0, _matches(F.col("text"), kind, F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.col(kind), F.lit(r")(?!\p{L})"))))
                .otherwise(F.array().cast(_SPANS)) for kind in ("term", "secret")]
    return found.join(held, "doc_id", "left").select("doc_id", "text", F.concat("spans", *of_terms).alias("spans"), *more)


def masked(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind in brackets, or deleted if it is a ``secret``."""
    ordered = F.sort_array(F.transform(spans, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def add_block(s: Column, block: Column) -> Column:
        # The text from where the last block ended to the furthest end in this one.
        until = F.greatest(s["at"], F.array_max(F.transform(block, lambda span: span["end"])))
        part = F.substring(text, s["at"] + 1, until - s["at"])
        return F.struct(until.alias("at"), F.array_append(s["parts"], _hidden(part, s["at"], block)).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    whole = F.aggregate(_in_blocks(ordered), start, add_block,
                        lambda s: F.concat(F.array_join(s["parts"], ""), F.substring(text, s["at"] + 1, F.length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def _hidden(part: Column, offset: Column, spans: Column) -> Column:
    """``part``, which begins at ``offset`` of the text and ends with the last of ``spans``, with these replaced."""

    def add(s: Column, span: Column) -> Column:
        gap = F.substring(s["part"], s["at"] - offset + 1, F.greatest(span["start"] - s["at"], F.lit(0)))
        mark = F.when((span["start"] < s["at"]) | (span["kind"] == "secret"), "").otherwise(F.concat(F.lit("["), span["kind"], F.lit("]")))
        return F.struct(s["part"].alias("part"), F.greatest(s["at"], span["end"]).alias("at"), F.concat(s["out"], gap, mark).alias("out"))

    # The part is a field of the state, so that it is cut out once for all spans.
    return F.aggregate(spans, F.struct(part.alias("part"), offset.alias("at"), F.lit("").alias("out")), add, lambda s: s["out"])
