"""Order messages: decoding, lines, first records, repeats and nesting.

An order message is UTF-8 JSON:
``{"order_id": 17, "zipcode": "0420CC", "item_id": [{"item_id": 3, "quantity": 2}],
"timestamp": "2024-03-01T12:00:01.123456"}``. The line array is named
``item_id`` on the wire and ``items`` in every table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lastmile.functions import json as J
from lastmile.functions.text import DIGITS_PATTERN
from lastmile.functions.time import ORDER_TIME_FORMAT, format_utc, parse_wire_time
from lastmile.operators.common import ORDER_ARRIVAL, first_by, keep_where, spread
from lastmile.schemas import ORDER_LINES_DDL

QUARANTINE_COLUMNS = ["msg_partition", "msg_offset", "msg_ts", "raw_json", "reject_reason"]
DECODED_COLUMNS = ["msg_partition", "msg_offset", "order_id", "zipcode", "items", "order_ts"]
ORDER_FIELDS_DDL = "struct<order_id:variant,zipcode:variant,item_id:variant,timestamp:variant>"
LINE_COLUMNS = ["msg_partition", "msg_offset", "line_no", "order_id", "zipcode", "order_ts",
                "item_id", "quantity"]


# Merged variant schema of a well-typed line array: objects whose item_id
# and quantity are integers in every element.
_LINES_SCHEMA = r"^ARRAY<OBJECT<(.*, )?item_id: BIGINT(, .*)?>>$"
_QUANTITY_FIELD = r"(<|, )quantity: BIGINT(, |>)"


def _fields_are_integers(lines):
    """True when ``item_id`` and ``quantity`` of every element are JSON integers themselves."""
    parts = F.try_variant_get(lines, "$", "array<struct<item_id:variant,quantity:variant>>")
    return F.forall(parts, lambda p: (F.schema_of_variant(p["item_id"]) == "BIGINT")
                    & (F.schema_of_variant(p["quantity"]) == "BIGINT"))


def _lines_ok(arr_schema, typed):
    """True when every element is an object with integer item_id and quantity
    that fit 32 bits: the merged schema of the elements types both keys as
    integers, and the typed cast keeps every element and field non-null."""
    empty = (arr_schema == F.lit("ARRAY<VOID>")) & (F.size(typed) == 0)  # an array of nulls has that type too
    shaped = arr_schema.rlike(_LINES_SCHEMA) & arr_schema.rlike(_QUANTITY_FIELD)
    n = F.size(typed)
    complete = ((F.size(F.array_compact(typed)) == n)
                & (F.size(F.array_compact(typed["item_id"])) == n)
                & (F.size(F.array_compact(typed["quantity"])) == n))
    return empty | (shaped & typed.isNotNull() & complete)


def _order_lines_ok(kind, typed, lines):
    """``_lines_ok`` for a variant of any kind. The merged type can't tell a line's
    fields from those of an object nested in it, so those lines are read one by one."""
    nested = F.when(kind.rlike("OBJECT<.*OBJECT<"), _fields_are_integers(lines)).otherwise(True)
    return kind.startswith("ARRAY") & _lines_ok(kind, typed) & nested


def decode_orders(feed: DataFrame, dealt: bool = False) -> DataFrame:
    """Every record of the order feed with its decoded fields or a reject reason.

    A record is valid when its bytes are UTF-8 JSON holding an object whose
    ``order_id`` is a JSON integer, whose ``timestamp`` is a wire time string
    naming a real instant, and whose ``item_id`` is null, absent or an array
    of objects with integer ``item_id`` and ``quantity``. Rejected records
    keep their raw text and a reason; their typed columns are null.

    Columns: msg_partition, msg_offset, msg_ts, msg_value, raw_json, order_id,
    zipcode, items, order_ts, line_count, reject_reason, valid.
    """
    base = spread(feed, dealt).select("msg_partition", "msg_offset", "msg_ts", "msg_value",
                       J.utf8_text(F.col("msg_value")).alias("raw_json"))
    parsed = base.withColumn("_v", J.parse(F.col("raw_json")))
    # One pass over the object pulls the four known fields as variants.
    known = F.try_variant_get(F.col("_v"), "$", ORDER_FIELDS_DDL)
    split = parsed.select("*", known.alias("_f"))
    ts = F.col("_f.timestamp")
    fields = split.select(
        "msg_partition", "msg_offset", "msg_ts", "msg_value", "raw_json", "_v",
        F.col("_f.order_id").alias("_oid"), F.col("_f.zipcode").alias("_zc"),
        F.col("_f.item_id").alias("_it"),
        F.when(J.is_string(ts), J.as_string(ts)).alias("_ts_text"))
    arrays = fields.select(
        "*", F.when(F.col("_it").isNotNull() & ~F.is_variant_null(F.col("_it")),
                    J.kind(F.col("_it"))).alias("_it_kind"),
        F.try_variant_get(F.col("_it"), "$", ORDER_LINES_DDL).alias("_typed"))
    items_ok = F.col("_it_kind").isNull() | _order_lines_ok(F.col("_it_kind"), F.col("_typed"), F.col("_it"))
    checked = arrays.select(
        "msg_partition", "msg_offset", "msg_ts", "msg_value", "raw_json", "_v", "_zc", "_typed",
        J.is_integer(F.col("_oid")).alias("_oid_ok"),
        J.as_long(F.col("_oid")).alias("_order_id"),
        parse_wire_time(F.col("_ts_text")).alias("_order_ts"),
        items_ok.alias("_items_ok"))
    reason = (F.when(F.col("msg_value").isNull(), F.lit("null message value"))
              .when(F.col("raw_json").isNull(), F.lit("message value is not UTF-8"))
              .when(F.col("_v").isNull(), F.lit("message value is not valid JSON"))
              .when(~F.col("_oid_ok"),
                    F.when(J.kind(F.col("_v")).startswith("OBJECT"),
                           F.lit("order_id is not a JSON integer"))
                    .otherwise(F.lit("message is not a JSON object")))
              .when(F.col("_order_ts").isNull(), F.lit("timestamp is missing or not an ISO time"))
              .when(~F.col("_items_ok"), F.lit("item_id is not an array of integer lines")))
    judged = checked.select("*", reason.alias("reject_reason"))
    valid = F.col("reject_reason").isNull()
    items = F.when(valid, F.col("_typed"))
    return judged.select(
        "msg_partition", "msg_offset", "msg_ts", "msg_value", "raw_json",
        F.when(valid, F.col("_order_id")).alias("order_id"),
        F.when(valid, J.as_string(F.col("_zc"))).alias("zipcode"),
        items.alias("items"),
        F.when(valid, F.col("_order_ts")).alias("order_ts"),
        F.when(valid, F.coalesce(F.size(items), F.lit(0))).cast("int").alias("line_count"),
        "reject_reason",
        valid.alias("valid"))


def valid_orders(feed: DataFrame, with_value: bool = False, dealt: bool = False) -> DataFrame:
    """Valid records with their arrival time, typed fields and line count;
    ``with_value`` keeps the raw message bytes for byte comparisons."""
    cols = ["msg_partition", "msg_offset", "msg_ts", "order_id", "zipcode", "items", "order_ts",
            "line_count"]
    if with_value:
        cols.insert(3, "msg_value")
    return keep_where(decode_orders(feed, dealt), F.col("valid"), cols)


def rejected_orders(feed: DataFrame) -> DataFrame:
    """Records that cannot be decoded, as text and with a reason."""
    return keep_where(decode_orders(feed), F.col("reject_reason").isNotNull(), QUARANTINE_COLUMNS)


def order_decode(feed: DataFrame) -> DataFrame:
    """Valid order records with typed columns and the lines renamed items."""
    return valid_orders(feed).select(*DECODED_COLUMNS)


def explode_lines(orders: DataFrame) -> DataFrame:
    """One row per element of ``items``; ``line_no`` is the 1-based position.
    Empty or null arrays give no row."""
    keep = [c for c in orders.columns if c != "items"]
    return (orders.select(*keep, F.posexplode("items").alias("_pos", "_line"))
            .select(*keep, (F.col("_pos") + 1).cast("int").alias("line_no"),
                    F.col("_line.item_id").alias("item_id"),
                    F.col("_line.quantity").alias("quantity")))


def order_explode(feed: DataFrame) -> DataFrame:
    """One row per order line of every valid order message."""
    return explode_lines(order_decode(feed)).select(*LINE_COLUMNS)


def order_line_count(feed: DataFrame) -> DataFrame:
    """Number of lines of each valid order record (0 for empty or null arrays)."""
    return valid_orders(feed).select("msg_partition", "msg_offset", "order_id",
                                     F.col("line_count").alias("n_lines"))


def first_orders(orders: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """The first record by arrival of every order id among ``orders``."""
    cols = cols or ["msg_partition", "msg_offset", "msg_ts", "zipcode", "items", "order_ts", "line_count"]
    return first_by(orders, ["order_id"], list(ORDER_ARRIVAL), cols)


def duplicate_orders(feed: DataFrame) -> DataFrame:
    """Every valid record whose order id was already seen, with the first
    record of that id and whether its bytes equal the first's.

    Bytes are compared through a SHA-256 digest and their length, so only
    48 bytes per record travel through the shuffles instead of the message.
    """
    orders = valid_orders(feed, with_value=True).select(
        "order_id", *ORDER_ARRIVAL,
        F.sha2(F.col("msg_value"), 256).alias("_digest"), F.length("msg_value").alias("_len"))
    first = first_by(orders, ["order_id"], list(ORDER_ARRIVAL),
                     ["msg_partition", "msg_offset", "_digest", "_len"]).select(
        "order_id", F.col("msg_partition").alias("first_partition"),
        F.col("msg_offset").alias("first_offset"),
        F.col("_digest").alias("_first_digest"), F.col("_len").alias("_first_len"))
    joined = orders.join(first, "order_id")
    repeats = joined.where(
        (F.col("msg_partition") != F.col("first_partition"))
        | (F.col("msg_offset") != F.col("first_offset")))
    return repeats.select(
        "msg_partition", "msg_offset", "order_id", "first_partition", "first_offset",
        ((F.col("_digest") == F.col("_first_digest"))
         & (F.col("_len") == F.col("_first_len"))).alias("same_content"))


def repaired_orders(feed: DataFrame) -> DataFrame:
    """Records in the shape that the producers' manual shows, rewritten in wire format.

    That shape quotes ``order_id`` and names the line array ``items``, so
    ``decode_orders`` rejects it. Zipcode and time text are kept exactly; other
    fields are left out. Records with anything else wrong give no row.
    """
    text = J.utf8_text(F.col("msg_value"))
    fields = F.try_variant_get(J.parse(text), "$", "struct<order_id:variant,zipcode:variant,items:variant,timestamp:variant>")
    split = spread(feed).select("msg_partition", "msg_offset", fields.alias("_f")).select("msg_partition", "msg_offset", "_f.*")
    as_text = lambda c: F.when(J.is_string(F.col(c)), J.as_string(F.col(c)))
    read = split.select(
        "msg_partition", "msg_offset", as_text("order_id").alias("_oid"), as_text("zipcode").alias("zipcode"),
        (F.col("zipcode").isNull() | F.is_variant_null("zipcode") | J.is_string(F.col("zipcode"))).alias("_zip_ok"),
        as_text("timestamp").alias("timestamp"), "items", J.kind(F.col("items")).alias("_kind"),
        F.try_variant_get("items", "$", ORDER_LINES_DDL).alias("item_id"))
    judged = read.select(
        "msg_partition", "msg_offset", "zipcode", "item_id", "timestamp",
        F.when(F.col("_oid").rlike(DIGITS_PATTERN), F.col("_oid").try_cast("long")).alias("order_id"),
        (F.col("_zip_ok") & parse_wire_time(F.col("timestamp")).isNotNull()
         & _order_lines_ok(F.col("_kind"), F.col("item_id"), F.col("items"))).alias("_ok"))
    value = F.to_json(F.struct("order_id", "zipcode", "item_id", "timestamp"), {"ignoreNullFields": "false"})
    good = keep_where(judged, F.col("_ok") & F.col("order_id").isNotNull(),
                      ["msg_partition", "msg_offset", "order_id", "zipcode", "item_id", "timestamp"])
    return good.select("msg_partition", "msg_offset", "order_id", value.alias("value"))


def nest_orders(heads: DataFrame, lines: DataFrame) -> DataFrame:
    """Nested order documents from flat heads and lines.

    ``heads``: order_id, zipcode, order_ts. ``lines``: order_id, line_no,
    item_id, quantity. Lines are sorted by (line_no, item_id, quantity);
    a head without lines gets an empty array.
    """
    nested = (lines.groupBy("order_id")
              .agg(F.sort_array(F.collect_list(F.struct("line_no", "item_id", "quantity"))).alias("_lines"))
              .select("order_id", F.transform("_lines", lambda x: F.struct(
                  x["item_id"].alias("item_id"), x["quantity"].alias("quantity"))).alias("_items")))
    empty = F.array().cast(ORDER_LINES_DDL)
    return (heads.join(nested, "order_id", "left")
            .select("order_id", "zipcode", "order_ts",
                    F.coalesce(F.col("_items"), empty).alias("items")))


def encode_order_messages(orders: DataFrame) -> DataFrame:
    """Order documents as wire messages: a null key and compact JSON with
    order_id, zipcode, item_id (the lines) and a zone-less timestamp with six
    fraction digits. Decoding the value gives the document back."""
    value = F.to_json(F.struct(
        F.col("order_id").alias("order_id"),
        F.col("zipcode").alias("zipcode"),
        F.col("items").alias("item_id"),
        format_utc(F.col("order_ts"), ORDER_TIME_FORMAT).alias("timestamp")),
        {"ignoreNullFields": "false"})
    return orders.select("order_id", F.lit(None).cast("binary").alias("key"), value.alias("value"))
