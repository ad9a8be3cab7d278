"""Personal data found and masked, compared with plain regular expressions."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from lastmile.llm.disclosure import base_spans, masked

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def holds(kind, value):
    digits = re.sub("[^0-9]", "", value)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in value.split(".")),
            "card": 16 <= len(digits) <= 19 and luhn(digits), "phone": 8 <= len(digits) <= 15}[kind]


def plain_spans(text):
    return [(kind, m.start(), m.end()) for kind, pattern in PLAIN.items() for m in re.finditer(pattern, text) if holds(kind, m[0])]


def hide(text, spans):
    out, at = "", 0
    for start, end, kind in sorted((s, e, k) for k, s, e in spans):
        out += text[at:start] + (f"[{kind}]" if start >= at else "")
        at = max(at, end)
    return out + text[at:]


def test_spans_and_masks_equal_plain_patterns(spark, tmp_path):
    # Made-up addresses, numbers and broken forms of them.
    parts = ["é", " ", " ", "a.b@c-d.org", "x@y", "10.0.0.7", "1.2.3.4.5", "256.1.1.1", "4111 1111 1111 1111", "4111-1111-1111-1112",
             "+31 (20) 123 4567", "+1", "@", ".", "7", "😀", "no-reply@mail.example.com."]
    rng = random.Random(3)
    texts = ["", "a@b.cd", *["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(200)],
             "".join(rng.choices(parts, k=3000)), " and ".join(f"é u{i}@x{i}.com" for i in range(6000))]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/texts")
    found = spark.read.parquet(f"{tmp_path}/texts").withColumn("spans", base_spans(F.col("text")))
    for row in found.withColumn("hidden", masked(F.col("text"), F.col("spans"))).collect():
        expected = plain_spans(texts[row.doc_id])
        assert [(s.kind, s.start, s.end) for s in row.spans] == expected
        assert row.hidden == hide(texts[row.doc_id], expected)
