"""Operators over document texts, each against a plain version of its rule or an exact round trip."""

import base64
import os
import random
import re
from itertools import combinations

import numpy as np
import tiktoken
from pyspark.sql import functions as F

from ledgerline.llm import bpe, decontaminate, language, licenses, near_duplicates, similar_sets, toxicity

TEXTS = "doc_id bigint, text string, n_words string"  # the last column clashes with a result's name
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _words(rng, n, vocabulary=400):
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def test_encoding_equals_the_public_library_and_decodes(spark):
    ranks = bpe.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    public = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(0)
    signs = ["'", "s", "t", "re", "ll", " ", "  ", "\n", " ", "1", "é", "中", "!", "<|endoftext|>", "🙂", "a" * 50]
    texts = [None, "", " ", "'", "x" * 30_000] + ["".join(rng.choices(signs, k=rng.randrange(25))) for _ in range(2000)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    encode, decode = bpe.encoder(spark, ranks), bpe.decoder(spark, ranks)
    got = rows.select("doc_id", encode("text").alias("t")).select("doc_id", "t.*", decode("t.ids").alias("bytes")).collect()
    for r in got:
        text = texts[r.doc_id] or ""
        assert r.ids == public.encode_ordinary(text) and bytes(r.bytes) == text.encode()
        assert len(r.ends) == len(r.ids) and (not r.ends or r.ends[-1] == len(text.encode()))


def test_benchmark_passages_equal_a_plain_search(spark, monkeypatch):
    rng = random.Random(1)
    items = [(i, _words(rng, n, 60)) for i, n in enumerate((30, 12, 10, 4, 1, 0))] + [(9, None)]
    docs = [(i, _words(rng, 300, 60) + " " + (items[i % 5][1]).upper() + "! " + _words(rng, 20, 60), "x") for i in range(20)]
    docs += [(100, None, None), (101, "", ""), (101, "", ""), (102, ". , !", "")]

    def plain(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
        hit, found = set(), set()
        for item, passage in items:
            parts = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (passage or "").lower())
            size = min(10, len(parts))
            windows = {tuple(parts[i:i + size]) for i in range(len(parts) - size + 1)} if size else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(item)
        return len(words), len(hit), sorted(found)

    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    for pass_bytes in (1_000_000, 100):  # at once, and in several passes
        monkeypatch.setattr(decontaminate, "PASS_BYTES", pass_bytes)
        found = decontaminate.find_benchmark_passages(spark.createDataFrame(docs, TEXTS), benchmark, into="n_words")
        rows = found.select("text", "n_words.*", decontaminate.span_words(F.col("n_words.spans")).alias("hit")).collect()
        assert len(rows) == len(docs)
        for r in rows:
            assert (r.n_words, r.hit, r["items"]) == plain(r.text)


def test_near_duplicate_groups_equal_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similar_sets, "SMALL_TILE", 5)
    rng = random.Random(2)
    texts = {}
    for g in range(12):
        base = _words(rng, 60).split()
        for _ in range(rng.choice((1, 2, 25))):
            words = list(base)
            for _ in range(rng.randrange(7)):
                words[rng.randrange(60)] = f"new{rng.randrange(99)}"
            texts[len(texts)] = " ".join(words)
    texts |= {900: None, 901: "", 902: "  ", 903: "one", 904: "ONE", 905: texts[0]}

    def shingle_set(text):
        words = (text or "").lower().split()
        return {tuple(words[i:i + 2]) for i in range(max(1, len(words) - 1))} if words else set()

    sets = {i: shingle_set(t) for i, t in texts.items()}
    root = {i: i for i in texts}

    def find(i):
        return i if root[i] == i else find(root[i])

    for a, b in combinations(texts, 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            a, b = sorted((find(a), find(b)))
            root[b] = a
    rows = spark.createDataFrame([(i, t, "") for i, t in texts.items()], TEXTS)
    got = near_duplicates.near_duplicates(rows, shingle_words=2).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {
        (i, len(sets[i]), find(i), find(i) == i) for i in texts}
    assert near_duplicates.near_duplicates(rows.limit(0)).count() == 0


def test_values_of_a_band_come_from_different_functions():
    order = near_duplicates._ORDER
    assert sorted(order.ravel()) == list(range(order.size))
    assert all(len(set(band % (order.size // 2))) == near_duplicates.BAND_VALUES for band in order)


def test_language_of_held_out_texts(spark):
    rng = random.Random(3)
    syllables = {"aa": ["tha", "ing", "wo", "sh"], "bb": ["sch", "ung", "kei", "zu"], "cc": ["ció", "ña", "que", "ll"]}
    docs = [(i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(40)), lang)
            for i, lang in enumerate(sorted(syllables) * 30)]
    rows = spark.createDataFrame(docs, "doc_id bigint, text string, lang string")
    model = language.train_language_model(rows, usable=F.col("doc_id") < 60)
    odd = spark.createDataFrame([(900, None, None), (901, "", ""), (902, "12 !?", "aa")], rows.schema)
    told = {r.doc_id: r.language for r in language.identify_language(rows.union(odd), model).collect()}
    assert all(told[i].lang == lang and 0 <= told[i].score <= 1 for i, _, lang in docs)
    assert all((told[i].lang, told[i].ambiguous) == ("und", True) for i in (900, 901, 902))
    assert language.train_language_model(rows.limit(0)) is None
    assert {r.language.lang for r in language.identify_language(rows, None).collect()} == {"und"}


def test_codewords_stay_apart():
    for n in range(2, 12):
        codes = language.codewords(n)
        assert min(int((a != b).sum()) for a, b in combinations(codes, 2)) >= max(1, codes.shape[1] // 4)


def test_toxicity_of_held_out_texts(spark):
    # Made-up texts: "vile" and "foul" mark the toxic ones.
    rng = random.Random(4)
    docs = [(i, _words(rng, 50) + (rng.choice((" vile", " foul")) if i % 4 == 0 else "") + " " + _words(rng, 9))
            for i in range(600)]
    rows = spark.createDataFrame([*docs, (900, None), (901, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)] + [(None, 1), (5, None), (7777, 1)],
                                   "doc_id bigint, toxic int")
    model = toxicity.train_toxicity_model(rows, labels, usable=F.col("doc_id") < 400)
    score = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(rows, model).collect()}
    assert np.mean([(score[i] >= 0.7) == (i % 4 == 0) for i in range(400, 600)]) > 0.97
    assert score[900] == score[901] < 0.7
    assert model.features.size < 2000


def test_licences_by_family(spark):
    rng = random.Random(5)
    notices = {1: "Released under the MIT License.", 2: "Licensed under CC BY-NC 4.0.", 3: "licence to thrill"}
    docs = [(i, _words(rng, 30) + "\n" + notices.get(i, _words(rng, 5)) + "\n" + _words(rng, 30), "") for i in range(60)]
    rows = spark.createDataFrame([*docs, (900, None, None), (901, "", "")], TEXTS)
    got = {r.doc_id: (r.licenses, r.n_notices) for r in licenses.find_licenses(
        rows, licenses.train_license_model(rows)).collect()}
    assert got.pop(1) == (["MIT"], 1) and got.pop(2) == (["CC-BY-NC"], 1)
    assert set(map(str, got.values())) == {"([], 0)"} and len(got) == 60


def test_wrapped_licence_notices(spark):
    rng = random.Random(6)
    mit = ("Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated "
           "documentation files (the \"Software\"), to deal\nin the Software without restriction, including without "
           "limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell")
    bsd = ("Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that "
           "the following conditions\nare met:")
    gpl = ("This program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General "
           "Public License as published by\nthe Free Software Foundation, either version 3 of the License, or\n"
           "(at your option) any later version.")
    notices = {1: mit, 2: "/*\n * " + bsd.replace("\n", "\n * ") + "\n */", 3: "# " + gpl.replace("\n", "\r\n# "),
               4: "Released under the MIT License.\n" + bsd, 5: "Released under the MIT License.\n\n" + mit}
    docs = [(i, _words(rng, 30) + "\n\n" + notices.get(i, _words(rng, 5)) + "\n" * (1 + i % 2) + _words(rng, 30), "")
            for i in range(60)]
    rows = spark.createDataFrame(docs, TEXTS)
    found = licenses.find_licenses(rows, licenses.train_license_model(rows)).where("n_notices > 0").collect()
    assert {r.doc_id: (r.licenses, r.n_notices) for r in found} == {
        1: (["MIT"], 1), 2: (["BSD"], 1), 3: (["GPL-3.0"], 1), 4: (["BSD", "MIT"], 2), 5: (["MIT"], 2)}


def test_rank_file_is_read_as_stated(tmp_path):
    (tmp_path / "ranks").write_bytes(base64.b64encode(b"ab") + b" 7\n\n")
    assert bpe.load_ranks(str(tmp_path / "ranks")) == {b"ab": 7}
