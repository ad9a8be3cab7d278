"""Corpus operators on small made-up rows with nulls, empty texts, copies and extra columns."""

from __future__ import annotations

import hashlib
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from lastmile.llm import buckets, disclosure, fingerprints, idcoder, idfiles, licences, minhash, pieces, toxicity, urls, vectors

WORDS = [f"w{k}" for k in range(40)]
LONG = " ".join(WORDS)
# Made-up personal data.
PRIVATE = "Mail a.b@c.example.org, call +1 (017) 555-7713; 10.0.0.255 not 10.0.0.256; card 4111 1111 1111 1111."
TEXTS = [LONG, LONG, " ".join([*WORDS[:-1], "other"]), None, "", "  \n", "é", "Released under the MIT License.", PRIVATE, "same words", "SAME  words",
         "This work is licensed under the GNU\nGeneral Public License, version 3."]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k * 1000, t, "x", 1) for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, key string, band int").repartition(3).persist()


def test_fingerprints_follow_the_winnowing_rule(docs):
    got = {r.doc_id // 1000: r for r in fingerprints.fingerprint_edits(docs).collect()}
    order = [t or "" for t in reversed(TEXTS)]
    for k, text in enumerate(order):
        n, row = len(text) // 2, got[len(TEXTS) - 1 - k]
        edited = text[:len(text) - n] + order[(k + 1) % len(order)][:n]
        assert row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
    assert got[0].fingerprint == got[1].fingerprint != got[8].fingerprint
    assert got[0].near_next == 0 or got[1].near_next == 1  # document 1 is followed by its copy, document 0
    assert got[3].fingerprint == got[4].fingerprint == "" and got[6].fingerprint
    kept = [int(x) >> 32 for x in got[0].fingerprint.split(",")]
    assert kept == sorted(kept) and max(b - a for a, b in zip(kept, kept[1:])) <= fingerprints.WINDOW


def test_personal_data_is_found_and_masked(docs):
    found = disclosure.find_personal_data(docs)
    got = {r.doc_id // 1000: r for r in found.select("*", disclosure.masked(found.text, found.spans).alias("hidden")).collect()}
    assert [(s.kind, s.value) for s in got[8].spans] == [
        ("email", "a.b@c.example.org"), ("ip", "10.0.0.255"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (017) 555-7713")]
    assert all(PRIVATE[s.start:s.end] == s.value for s in got[8].spans)
    assert got[8].hidden == "Mail [email], call [phone]; [ip] not 10.0.0.256; card [card]."
    assert all(not r.spans and r.hidden == r.text for k, r in got.items() if k != 8)


def test_near_duplicates_link_copies_and_leave_the_rest(docs, spark):
    got = {r.doc_id // 1000: r for r in minhash.near_duplicates(docs, words=2).collect()}
    assert [got[k].component_id for k in (0, 1, 2, 9, 10)] == [0, 0, 0, 9000, 9000]
    assert all(got[k].kept for k in (3, 4, 5, 6, 7, 8, 11)) and [got[k].n_shingles for k in (0, 3, 5, 6)] == [39, 0, 0, 1]
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    """Many texts around the threshold share buckets, which small cells and Arrow batches cut."""
    monkeypatch.setattr(minhash, "BLOCK", 8)
    rng = np.random.default_rng(11)
    texts = []
    for k in range(150):
        words = [f"{'ab'[k % 2]}{n}" for n in range(80)]
        for at in rng.choice(80, rng.integers(0, 8), replace=False):
            words[at] = f"x{rng.integers(10**6)}"
        texts.append(" ".join(words))
    sets = [set(zip(t.split(), t.split()[1:])) for t in texts]
    group = list(range(150))
    for a in range(150):
        for b in range(a):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 13)
    try:
        got = {r.doc_id: r.component_id for r in minhash.near_duplicates(table, words=2).collect()}
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)
    assert 2 < len(set(group)) < 150
    assert [got[k] for k in range(150)] == group


def test_near_duplicates_meet_though_an_earlier_band_only_looks_shared(spark):
    """The last two texts of each three are similar; a band before their first common one agrees in its values' low bytes alone."""
    texts = []
    for name in (127, 182, 691, 1801):
        words = [f"w{name}-{k}" for k in range(200)]
        texts += [" ".join("p" if k % 10 == 9 and k < 120 else w for k, w in enumerate(words)),
                  " ".join("x" if k % 10 == 5 and k < 110 else w for k, w in enumerate(words)), " ".join(words)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: r.component_id for r in minhash.near_duplicates(table, words=2).collect()}
    assert [got[k] for k in range(12)] == [0, 1, 1, 3, 4, 4, 6, 7, 7, 9, 10, 10]


def test_near_vectors_equal_a_comparison_of_all_pairs(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(12, 6))
    rows = [(k, (base[k % 12] + rng.normal(scale=0.15, size=6)).tolist(), int(k % 2)) for k in range(120)]
    rows += [(120, rows[0][1], 0), (121, None, 0), (122, [0.0] * 6, 0), (123, [float("nan")] * 6, 0), (124, rows[0][1], None), (125, [None, 1.0], 0)]
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")
    got = {r.vec_id: r.n_links for r in vectors.near_vectors(df).collect()}
    x = np.array([r[1] for r in rows[:121]], dtype=np.float32).astype(float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    label = np.array([r[2] for r in rows[:121]])
    links = ((x @ x.T >= 0.93) & (label[:, None] == label)).sum(axis=1) - 1
    assert [got[k] for k in range(126)] == [*links.tolist(), 0, 0, 0, 0, 0]


def test_cells_hold_all_partners():
    rng = np.random.default_rng(5)
    x = rng.normal(size=(400, 4))
    x /= np.linalg.norm(x, axis=1)[:, None]
    home, needed = vectors.cells_of(x, x[:9], np.sqrt(0.14))
    a, b = np.nonzero(x @ x.T >= 0.93)
    assert needed[b, home[a]].all() and not needed.all()


def test_boundaries_minimise_padding():
    from itertools import combinations

    lengths, counts = np.array([1, 3, 4, 9, 10, 20]), np.array([5, 1, 7, 2, 2, 1])
    cost = lambda bounds: sum(int(c) * min(b for b in bounds if b >= n) for n, c in zip(lengths, counts))
    best = min(cost([*c, 20]) for c in combinations([1, 3, 4, 9, 10], 2))
    assert cost(buckets.best_boundaries(lengths, counts, 3)) == best
    assert buckets.best_boundaries(lengths[:0], counts[:0], 3) == []


def test_batches_hold_every_token_once(spark):
    sizes = spark.createDataFrame([(k, n) for k, n in enumerate([0, 1, 5, 5, 9, 250])], "doc_id bigint, n_tokens bigint")
    rows = buckets.pack_by_length(sizes, max_length=100, buckets=3, batch_tokens=100).toPandas()
    assert rows.length.sum() == 270 and (rows.length <= rows.bucket_length).all()
    assert (rows.groupby("batch_id").bucket_length.sum() <= 100).all()


def test_id_blocks_come_back_and_damage_is_noticed():
    rng = np.random.default_rng(1)
    for ids in (np.array([], dtype=int), np.array([65535]), rng.integers(0, 50, 3000), np.tile(rng.integers(0, 60000, 500), 20)):
        data = idcoder.encode_block(ids)
        assert (idcoder.decode_block(data) == ids).all()
    with pytest.raises(ValueError):
        idcoder.decode_block(data[:-200] + bytes([data[-200] ^ 255]) + data[-199:])
    with pytest.raises(ValueError):
        idcoder.encode_block(np.array([70000]))


def test_id_files_number_all_tokens(docs, spark, tmp_path):
    encode = lambda: lambda text: np.array([len(w) for w in text.split()], dtype="<u4").tobytes()
    idfiles.write_id_files(docs, encode, 1, str(tmp_path / "ids"), partitions=3)
    got = idfiles.read_id_files(spark, str(tmp_path / "ids")).orderBy("doc_id").toPandas()
    sizes = [len((t or "").split()) + 1 for t in TEXTS]
    assert got.n_tokens.tolist() == sizes and got.start.tolist() == [sum(sizes[:k]) for k in range(len(sizes))]


def test_pieces_equal_the_library():
    encoder = pieces.PieceEncoder(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    for text in ("", " ", "a  b\n\n c.\n", "▁x\x00　é ﬁ 😀", "x" * 200, PRIVATE, LONG):
        assert encoder.encode(text) == encoder.library.encode(text)
    encoder.check()


def test_urls_follow_rules_then_models(spark):
    rows = [(k, f"https://site{k % 9}.example.com/en/{k}") for k in range(60)] + [(60 + k, f"http://casino-win.example.com/en/{k}") for k in range(9)]
    rows += [(80, None), (81, "no host"), (82, "http://A.B.net/x?y"), (83, "http://b.net?x"), (84, "http://www.example.net/en/1#a")]
    got = {r.page_id: r for r in urls.filter_urls(spark.createDataFrame(rows, "page_id bigint, url string"), {"net/": "block", "example.net/en/": "allow"}).collect()}
    assert {got[k].verdict for k in range(60)} == {"allow"} and {got[k].verdict for k in range(60, 69)} == {"block"}
    assert (got[80].host, got[81].host, got[82].host, got[82].path) == ("", "", "a.b.net", "/x")
    assert [got[k].rule for k in (82, 83, 84)] == ["net/", None, "example.net/en/"]


def test_unwanted_hosts_without_a_known_word_stand_out(spark):
    # Made-up hosts: ordinary ones are built from a few syllables, unwanted ones from other letters.
    rng = np.random.default_rng(5)
    ordinary = ["".join(rng.choice(["the", "re", "in", "on"], 3)) for _ in range(40)]
    unwanted = ["casino-cash.example.org", "big-casino.example.org", "jackpot-cash.example.org"]
    sites = [(f"www.{h}.example.org", part) for h in ordinary for part in ordinary[:10]] + [(h, part) for h in unwanted for part in ordinary[:2]]
    rows = [(k, f"https://{host}/{part}/{k}?page={k}") for k, (host, part) in enumerate(sites)]
    got = urls.filter_urls(spark.createDataFrame(rows, "page_id bigint, url string"), {}, ("casino",))
    blocked = [r.host for r in got.where("verdict = 'block'").collect()]
    assert all(blocked.count(h) == 2 for h in unwanted) and len(blocked) <= 6 + urls.MAX_LOSS * len(rows)


def test_toxicity_is_learned_from_labels(spark):
    rng = np.random.default_rng(2)
    # Made-up insults among made-up words.
    vocabulary = ["".join(rng.choice(list("aeioulmnrst"), 6)) for _ in range(300)]
    rows = []
    for k in range(300):
        words = list(rng.choice(vocabulary, 60))
        if k % 3 == 0:
            words[10], words[30] = "blockhead", "nincompoop"
        rows.append((k, " ".join(words), int(k % 3 == 0)))
    table = spark.createDataFrame([*rows, (300, None, None)], "doc_id bigint, text string, toxic int").repartition(2)
    model = toxicity.fit_toxicity(table.where("doc_id < 200 or toxic is null").select("doc_id", "text"), table.select("doc_id", "toxic"))
    got = {r.doc_id: r.score for r in toxicity.score_toxicity(table.select("doc_id", "text"), model).collect()}
    assert np.mean([(got[k] >= 0.3) == (k % 3 == 0) for k in range(200, 300)]) > 0.95 and got[300] < 0.3


def test_licences_are_told_by_their_sentences(docs):
    got = {r.doc_id // 1000: r.licences for r in licences.scan_licences(docs).collect()}
    assert got[7] == ["MIT"] and got[11] == ["GPL-3.0"] and not any(got[k] for k in range(7))


def test_pipeline_keeps_clean_documents(docs, spark, tmp_path):
    import corpus_pipeline

    table = docs.selectExpr("doc_id", "text", "'en' lang", "key source", "bigint(length(text)) n_chars")
    table.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(0, 0, 0)], "doc_id bigint, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = table
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.dtypes == table.dtypes
    texts = {r.doc_id // 1000: r.text for r in kept.collect()}
    assert set(texts) == set(range(12)) - {1, 2, 10} and texts[8].startswith("Mail [email]") and texts[3] is None
    twice = corpus_pipeline.hide_personal_data(spark, table.union(table).withColumn("spans", F.lit(1)), str(tmp_path))
    assert twice.count() == 24 and twice.columns == [*table.columns, "spans"]  # repeated ids don't multiply rows
    assert {r.doc_id // 1000 for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == set(texts)


def test_each_licence_rule_has_a_text(spark):
    rows = [(k, "Intro. " + ".\n".join(licences.SENTENCES[n].capitalize() for n in names) + ".") for k, (_, names) in enumerate(licences.RULES)]
    got = {r.doc_id: r.licences for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {k: [licence] for k, (licence, _) in enumerate(licences.RULES)}
    lines = ["All rights reserved.", "// SPDX-License-Identifier: GPL-3.0-or-later", "Copyright 2020 X. All rights reserved.\nRedistribution and use in source and "
             "binary forms, with or without modification, are permitted", "The rights are reserved."]
    got = licences.scan_licences(spark.createDataFrame(list(enumerate(lines)), "doc_id bigint, text string")).orderBy("doc_id").collect()
    assert [r.licences for r in got] == [["All rights reserved"], ["GPL-3.0-or-later"], ["BSD-2-Clause"], []]


@pytest.mark.parametrize("copies", [0, 1000])
def test_disclosing_names_are_hidden_whatever_their_copies(spark, copies):
    """A made-up first name stands only beside one address, the last name also in six texts without it."""
    texts = [f"w{k} Zoltan Varga a.b@example.org x{k}" for k in range(5)] + [f"y{k} Varga z{k}" for k in range(6)] + [f"text {k}" for k in range(200)]
    table = spark.createDataFrame(list(enumerate(texts + texts[:1] * copies)), "doc_id bigint, text string")
    found = disclosure.find_personal_data(table)
    got = {r.doc_id: r.hidden for r in found.select("doc_id", disclosure.masked(found.text, found.spans).alias("hidden")).collect()}
    assert got[0] == "w0  [term] [email] x0" and got[5] == "y0 [term] z0"
    assert all(got[k] == texts[k] for k in range(11, 211)) and (not copies or got[1210] == got[0])
