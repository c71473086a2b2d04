"""The similarity join, token alignment and resampling against plain versions of their rules."""

import hashlib
import math
import os
import random
import re
from collections import Counter
from zlib import crc32

import pytest
import sentencepiece
import tiktoken

from ledgerline.llm import bpe, jobs, ngram_join, resampling, similar_sets, token_alignment

TEXTS = "doc_id bigint, text string, rank string"  # the last column clashes with a result's name
LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _words(rng, n, vocabulary=400):
    return [f"W{rng.randrange(vocabulary)}" for _ in range(n)]


def _edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10 ** 6)}"
    return words


def _classes(rows, size, percent):
    """Set sizes and smallest reachable ids by comparing all pairs."""
    sets = {}
    for i, text, _ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        k = min(size, len(words))
        sets[i] = {tuple(words[j:j + k]) for j in range(len(words) - k + 1)} if k else set()
    smallest = {i: i for i in sets}

    def top(i):
        while smallest[i] != i:
            i = smallest[i]
        return i

    for i in sets:
        for j in sets:
            if i < j and sets[i] and len(sets[i] & sets[j]) * 100 >= percent * len(sets[i] | sets[j]) and sets[j]:
                a, b = sorted((top(i), top(j)))
                smallest[b] = a
    return {i: (len(s), top(i)) for i, s in sets.items()}


@pytest.mark.parametrize("size, percent, block", [(3, 90, 2000), (5, 80, 3)])
def test_join_finds_every_link_of_an_all_pairs_comparison(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr(similar_sets, "BLOCK_MEMBERS", block)
    monkeypatch.setattr(similar_sets, "SMALL_TILE", min(block, 50))  # the smaller one cuts tiles into many blocks
    rng = random.Random(5)
    texts = [None, "", " \n", "one", "One", "two words", "two\twords", " ", "a b c", "a b c d"]
    for length in (9, 12, 20, 40, 80, 200):
        for _ in range(3):
            base = _words(rng, length)
            texts += [" ".join(_edited(rng, base, e)) for e in (0, 0, 1, 1, 2, 3, 5)]
    hot = _words(rng, 150)
    texts += [" ".join(_edited(rng, hot, rng.randrange(6))) for _ in range(120)]  # many copies, not all linked
    chain = _words(rng, 120)
    for _ in range(25):  # each is like the one before, the last is unlike the first
        chain = _edited(rng, chain, 1)
        texts.append(" ".join(chain))
    texts += [" ".join(_words(rng, 30_000, 5000)), "z" * 100_000]
    order = list(range(len(texts)))
    rng.shuffle(order)
    rows = [(i, t, "x") for i, t in zip(order, texts)]
    found = ngram_join.join_similar(spark.createDataFrame(rows + rows[:1] + [(None, "a b c", "")], TEXTS),
                                    shingle_words=size, min_percent=percent).collect()
    assert len(found) == len(rows) + 1
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _classes(rows, size, percent)


def _plain_alignment(text, encoding, pieces):
    if not text:
        return [], [], []
    a, b = encoding.encode_ordinary(" " + text), pieces.encode(text)
    a_bytes = [encoding.decode_single_token_bytes(i) for i in a]
    b_bytes = [bytes([int(pieces.id_to_piece(i)[3:5], 16)]) if pieces.is_byte(i)
               else pieces.id_to_piece(i).replace("▁", " ").encode() for i in b]
    if b"".join(a_bytes) != b"".join(b_bytes) or b"".join(a_bytes) != (" " + text).encode():
        return [], [], []
    groups, i, j = [], 0, 0
    while i < len(a):
        p, q, left, right = i, j, len(a_bytes[i]), len(b_bytes[j])
        while left != right:
            if left < right:
                p += 1
                left += len(a_bytes[p])
            else:
                q += 1
                right += len(b_bytes[q])
        groups.append((a[i:p + 1], b[j:q + 1]))
        i, j = p + 1, q + 1
    return a, b, groups


def test_alignment_equals_a_walk_along_both_token_lists(spark):
    folder = os.environ["TOKENIZER_DIR"]
    ranks = bpe.load_ranks(f"{folder}/{jobs.ALIGNED_RANK_FILE}")
    with open(f"{folder}/{jobs.ALIGNED_PIECE_FILE}", "rb") as model:
        proto = model.read()
    encoding = tiktoken.Encoding("test", pat_str=token_alignment.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    pieces = sentencepiece.SentencePieceProcessor(model_proto=proto)
    rng = random.Random(2)
    signs = ["the ", "ing", "don't", " ", "\n", "\n\n", "café", "中文", "\U0001f642", "</s>", "<|endoftext|>", "12.5", "\t"]
    texts = [None, "", " ", "a▁b", "same text", "same text", "lorem ipsum " * 12_000]
    texts += ["".join(rng.choices(signs, k=rng.randrange(1, 40))) for _ in range(300)]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id bigint, text string, aligned string")
    found = {r.doc_id: r for r in token_alignment.alignment_report(rows, ranks, proto).collect()}
    plain = [_plain_alignment(t, encoding, pieces) for t in texts]
    counts = Counter((x[-1], y[-1]) for _, _, groups in plain for x, y in groups)
    highest = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    assert len(found) == len(texts) and not plain[3][0]
    for i, (a, b, groups) in enumerate(plain):
        links = [(x[-1], y[-1]) for x, y in groups]
        text = ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert tuple(found[i])[1:] == (
            len(a), len(b), len(groups), len(links), sum(counts[x] == highest[x[1]] for x in links),
            sum(counts[x] for x in links), hashlib.sha256(text.encode()).hexdigest() if text else "")


def test_groups_cover_both_token_lists(spark):
    folder = os.environ["TOKENIZER_DIR"]
    ranks = bpe.load_ranks(f"{folder}/{jobs.ALIGNED_RANK_FILE}")
    with open(f"{folder}/{jobs.ALIGNED_PIECE_FILE}", "rb") as model:
        rows = token_alignment.align_tokens(spark.createDataFrame([(1, "Some text.", "x"), (2, None, None)], TEXTS),
                                            ranks, model.read(), into="rank")
    assert rows.columns == ["doc_id", "text", "rank"]
    full, none = (r["rank"] for r in rows.orderBy("doc_id").collect())
    assert sum(full.a_sizes) == len(full.a_ids) > 0 and sum(full.b_sizes) == len(full.b_ids) > 0
    assert none == ([], [], [], [])


def test_very_long_white_space_is_aligned(spark):
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/{jobs.ALIGNED_PIECE_FILE}", "rb") as model:
        both = token_alignment.Tokenizers(bpe.load_ranks(f"{folder}/{jobs.ALIGNED_RANK_FILE}"), model.read())
    for text in (" " * 99_998 + "x", " " * 1_500_000 + "x"):
        a, b, a_sizes, b_sizes = both.align(text)
        assert sum(a_sizes) == len(a) > 0 and sum(b_sizes) == len(b)


def _features(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return words, words + [f"{a} {b}" for a, b in zip(words, words[1:])]


def test_resampling_equals_scoring_every_feature_of_every_text(spark):
    rng = random.Random(3)
    lines = [" ".join(_words(rng, 12, 60)) for _ in range(20)] + ["", "...", "café 1-2"]
    texts = [None, "", "\n\n", "one", "word " * 40_000] + ["\n".join(rng.choices(lines, k=rng.randrange(1, 9)))
                                                         for _ in range(200)]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    target = [(None,), ("",), (lines[0] + "\n" + lines[1],)]
    found = resampling.resample(spark.createDataFrame(rows, TEXTS), spark.createDataFrame(target, "text string"),
                                buckets=500).collect()

    def bucket(feature):
        return crc32(feature.encode()) % 500

    corpus = Counter(bucket(f) for t in texts for f in _features(t)[1])
    wanted = Counter(bucket(f) for t, in target for f in _features(t)[1])
    s, t = corpus.total(), wanted.total()
    gains = [math.floor(1000 * math.log((wanted[i] + 1) * (s + 500) / ((corpus[i] + 1) * (t + 500)))) for i in range(500)]
    scores = {}
    for i, text, _ in rows:
        features = _features(text)[1]
        weight = sum(gains[bucket(f)] for f in features) // len(features) if features else 0
        share = (int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2 ** 32
        scores[i] = len(features), weight, weight + math.floor(-1000 * math.log(-math.log(share)))
    long_enough = sorted((i for i in scores if len(_features(texts[i])[0]) >= 20), key=lambda i: (-scores[i][2], i))
    ranks = {i: n + 1 for n, i in enumerate(long_enough[:len(long_enough) // 4])}
    assert {r.doc_id: tuple(r)[1:] for r in found} == {i: (*x, ranks.get(i)) for i, x in scores.items()}


def test_empty_tables_and_null_ids(spark):
    empty = spark.createDataFrame([], TEXTS)
    assert ngram_join.join_similar(empty).count() == 0
    assert resampling.resample(empty, empty).count() == 0
    only_null = spark.createDataFrame([(None, "some words " * 30, "")], TEXTS)
    row = resampling.resample(only_null, empty).first()
    assert row.n_features == 119 and row.score is None and row["rank"] is None
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/{jobs.ALIGNED_PIECE_FILE}", "rb") as model:
        report = token_alignment.alignment_report(empty, bpe.load_ranks(f"{folder}/{jobs.ALIGNED_RANK_FILE}"), model.read())
    assert report.count() == 0
