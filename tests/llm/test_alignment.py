"""Token alignment against a plain comparison of end offsets."""

from __future__ import annotations

import os
from collections import Counter

from hypothesis import given
from hypothesis import strategies as st

from lastmile.llm import alignment
from lastmile.llm.alignment import aligner, align_tokens, shared_ends

ends = st.sets(st.integers(0, 400), max_size=80).map(sorted)


@given(ends, ends)
def test_shared_ends_equal_an_intersection(a, b):
    in_a, in_b = shared_ends(a, b)
    assert [a[i] for i in in_a] == [b[i] for i in in_b] == sorted(set(a) & set(b))


def test_alignment_equals_a_plain_comparison(spark):
    folder = os.environ["TOKENIZER_DIR"]
    files = os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")
    texts = ["The cat sat on the mat.", "The cat sat.", "", None, " a  b\n\n\tc ", "naïve café — 東京 😀", "a▁b", "<|endoftext|> </s>", "word " * 30_000, "The cat sat."]
    rows = [(k, t, "x") for k, t in enumerate(texts)] + [(None, "no id", "x"), (0, "an id again", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, pairs string").repartition(3)
    both, want, counts = aligner(*files), [], Counter()
    for doc_id, text, _ in rows:
        a_ids = both.a.library.encode(f" {text or ''}", add_special_tokens=False).ids
        b_ids = both.b.library.encode(text or "")
        groups, links, a, b, a_end, b_end = [], [], [], [], 0, 0
        todo = iter(b_ids)
        for i in a_ids if text else []:
            a.append(i)
            a_end += len(both.a.pieces[i])
            while b_end < a_end and (j := next(todo, None)) is not None:
                b.append(j)
                b_end += len(both.b.pieces[j])
            if a_end == b_end:
                groups.append(f"{','.join(map(str, a))}|{','.join(map(str, b))}")
                links.append((i, b[-1]))
                a, b = [], []
        if text == "a▁b":  # comes back with a space instead
            groups, links, a_ids, b_ids = [], [], [], []
        want.append((doc_id, len(a_ids) if text else 0, len(b_ids) if text else 0, links, ";".join(groups)))
        counts.update(links)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    expected = [(i, a, b, len(x), len(x), sum(counts[p] == best[p[1]] for p in x), sum(counts[p] for p in x), g, a + b - len(x)) for i, a, b, x, g in want]
    got = [tuple(r) for r in align_tokens(docs, *files).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert align_tokens(docs.limit(0), *files).count() == 0


def test_no_stored_row_holds_a_whole_block(spark, monkeypatch):
    stored, write = [], alignment.written
    monkeypatch.setattr(alignment, "written", lambda df, label: stored.append(write(df, label)) or stored[-1])
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.range(400).selectExpr("id AS doc_id", "array_join(transform(sequence(1, 20), k -> hex(id * 7919 * k)), ' ') AS text").coalesce(1)
    found = align_tokens(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    assert found.count() == 400
    arrays = [f.name for f in stored[0].schema if f.dataType.typeName() == "array"]
    longest = stored[0].selectExpr(f"max(greatest({', '.join(f'coalesce(size({c}), 0)' for c in arrays)}))").first()[0]
    assert longest <= 1_024 < stored[0].selectExpr("sum(size(pairs)) FILTER (WHERE pairs IS NOT NULL)").first()[0]
