"""Tokenizing, token alignment and whitening against plain restatements, on small tables with odd rows."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from functools import partial

import numpy as np
import pytest
import sentencepiece
import tiktoken

from cadenza.llm import alignment, byte_bpe, jobs, vocabulary, whitening

DOCS = "doc_id bigint, text string, ids string, row int, links int, a string"
#: Made-up texts with white space, marks and scripts that vocabularies treat differently.
ODD_TEXTS = [
    None, "", " ", "a", "  two  spaces ", "\n\n\t x\r\n", "<|endoftext|> </s> <unk> <0x41>", "▁under", "don't we'll", "naïve café Ünïcödé",
    "日本語のテキスト, текст", "👩‍👩‍👧 🏳️‍🌈", "\x00\x01 null", "1234567890 ½ ²", "é é", "a" * 5000, " " * 700 + "x", "baaaa" * 900, "x" + "é" * 999, " wide　space",
]


def documents(spark, texts):
    return spark.createDataFrame([(i if i % 7 else None, t, "x", 1, 2, "y") for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    words = "the The river Fluss straße, naïve 12 3.5 they'll  don't\n\t— 東京 ok! xqzvkj Überraschung 🙂".split(" ")
    return ODD_TEXTS + [" ".join(rng.choices(words, k=rng.randint(1, 300))) for _ in range(40)]


# --- byte-level tokens


@pytest.fixture(scope="module")
def many_languages():
    return jobs.vocabulary_file("byte_bpe_multi_50k.tiktoken")


def test_tokens_are_those_of_the_library_and_decode_to_the_text(spark, texts, many_languages):
    library = vocabulary.byte_level_encoding(many_languages)
    tokenizer = byte_bpe.ByteLevelTokenizer(many_languages)
    coded = byte_bpe.encode_documents(documents(spark, texts), tokenizer)
    rows = coded.select("doc_id", "ids", byte_bpe.decoded(tokenizer).alias("bytes")).collect()
    assert len(rows) == len(texts)
    assert Counter((r["doc_id"], bytes(r["ids"]), bytes(r["bytes"])) for r in rows) == Counter(
        (i if i % 7 else None, np.array(library.encode_ordinary(t or ""), "<u4").tobytes(), (t or "").encode()) for i, t in enumerate(texts)
    )


def test_tokens_of_every_character(many_languages):
    library, tokenizer = vocabulary.byte_level_encoding(many_languages), byte_bpe.ByteLevelTokenizer(many_languages)
    samples = [f"a{c}b {c} 1{c}{c}\n" for c in map(chr, range(0x20000)) if not 0xD800 <= ord(c) < 0xE000]
    assert [ids.tolist() for ids in tokenizer.encode(samples)] == [library.encode_ordinary(s) for s in samples]


def test_every_token_has_a_slot_of_its_own(many_languages):
    for n in (1, 2, 3, 10, 997):
        keys = [str(i).encode() for i in range(n)]
        assert sorted(byte_bpe.PerfectHash(keys).slots(keys).tolist()) == list(range(n))


# --- alignment of two vocabularies


def test_alignment_against_comparing_all_tokens(spark, scratch, texts):
    ranks, model = jobs.byte_level_ranks(), jobs.vocabulary_file("piece_bpe_32k.model")
    a = tiktoken.Encoding("a", pat_str=vocabulary.SPLIT, mergeable_ranks=vocabulary.byte_level_encoding(ranks)._mergeable_ranks, special_tokens={})
    b = sentencepiece.SentencePieceProcessor(model_proto=model)

    def b_bytes(i):
        return bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()

    def spans(ids, bytes_of):
        at, found = 0, []
        for i in ids:
            found.append((i, at, at := at + len(bytes_of(i))))
        return found

    wanted, held = [], defaultdict(int)
    for text in texts:
        ids_a, ids_b = a.encode_ordinary(" " + (text or "")), b.encode(text or "")
        joined = a.decode_bytes(ids_a), b"".join(map(b_bytes, ids_b))
        if not text or joined != ((" " + text).encode(),) * 2:
            ids_a = ids_b = []
        spans_a, spans_b = spans(ids_a, a.decode_single_token_bytes), spans(ids_b, b_bytes)
        cuts = sorted({e for *_, e in spans_a} & {e for *_, e in spans_b})
        groups = [([i for i, s, e in spans_a if lo <= s and e <= hi], [i for i, s, e in spans_b if lo <= s and e <= hi]) for lo, hi in zip([0, *cuts], cuts)]
        links = Counter((x, y) for xs, ys in groups for x in xs for y in ys) if len(groups) else Counter()
        for pair in links:
            held[pair] += 1
        wanted.append((len(ids_a), len(ids_b), ";".join("|".join(",".join(map(str, side)) for side in g) for g in groups), links))
    highest = defaultdict(int)
    for (x, _), n in held.items():
        highest[x] = max(highest[x], n)
    assert sum(w[0] > 0 for w in wanted) > 45
    docs = documents(spark, texts)
    aligned = alignment.align_tokens(docs, partial(alignment.ByteLevelTokens, ranks), partial(alignment.PieceTokens, model))
    expected = Counter(
        (
            i if i % 7 else None, n_a, n_b, groups.count(";") + 1 if groups else 0, groups, sum(links.values()),
            sum(t for p, t in links.items() if held[p] == highest[p[0]]), sum(t * held[p] for p, t in links.items()),
        )
        for i, (n_a, n_b, groups, links) in enumerate(wanted)
    )
    assert Counter(tuple(r) for r in alignment.score_links(aligned, scratch).collect()) == expected


def test_rare_links_join_by_shuffle_with_the_same_result(spark, scratch, sf001, monkeypatch):
    usual = {r["doc_id"]: r for r in jobs.token_alignment(spark, sf001).collect()}
    monkeypatch.setattr(alignment, "BROADCAST_ROWS", 1000)
    assert {r["doc_id"]: r for r in jobs.token_alignment(spark, sf001).collect()} == usual


# --- whitening


@pytest.mark.parametrize("by_copies", [False, True])
def test_whitening_against_the_dense_solution(spark, scratch, by_copies):
    rng = np.random.default_rng(12)
    x = rng.integers(-50, 50, (300, 6)) @ rng.integers(-3, 4, (6, 6)) + 1_000_000
    x[:90] = x[0]
    x[:, 5] = x[:, 4]  # a dimension that adds no variance
    odd = [(None, x[3].tolist(), "z"), (5, x[5].tolist(), "z"), (900, [1, 2], "z")]
    rows = [(i, v, "z") for i, v in enumerate(x.tolist())] + odd
    table = spark.createDataFrame(rows, "vec_id bigint, x array<bigint>, part string")
    got = whitening.whiten(table, scratch, 4, by_copies).collect()
    assert len(got) == 302
    every = np.concatenate((x, x[3:4], x[5:6]))
    fit = every if by_copies else np.unique(every, axis=0)
    n, sums = len(fit), fit.sum(0)
    variances, axes = np.linalg.eigh(np.cov(fit.T.astype(float), bias=True))
    order = np.argsort(-variances)[:4]
    wanted = (x - sums / n) @ axes[:, order] / np.sqrt(variances[order])
    by_id = {r["vec_id"]: r for r in got}
    found = np.array([by_id[i]["whitened"] for i in range(300)])
    assert np.allclose(found * np.sign((found * wanted).sum(0)), wanted, atol=1e-8)
    assert np.allclose(by_id[0]["explained"], variances[order] / variances.sum())
    assert {r["n"] for r in got} == {n} and got[0]["identity_error"] < 1e-9
    assert all(int(by_id[i]["deviation"]) == sum((n * int(c) - int(s)) ** 2 for c, s in zip(x[i], sums)) for i in range(300))


def test_whitening_of_few_equal_and_huge_values(spark, scratch):
    def whitened(rows, folder):
        return whitening.whiten(spark.createDataFrame(rows, "vec_id bigint, x array<bigint>"), f"{scratch}/{folder}").collect()

    assert whitened([], "none") == []
    assert [(r["whitened"], int(r["deviation"])) for r in whitened([(1, [4, 5]), (2, [4, 5])], "same")] == [([], 0)] * 2
    far = whitened([(1, [10**16, 0]), (2, [-(10**16), 1])], "far")
    assert [int(r["deviation"]) for r in far] == [4 * 10**32 + 1] * 2
    assert [abs(r["whitened"][0]) for r in far] == pytest.approx([1, 1])


def test_vectors_that_take_no_part(spark):
    rows = [(1, [1.0, 2.0]), (2, None), (3, []), (4, [None, 1.0]), (5, [float("nan"), 1.0]), (6, [float("inf"), 1.0]), (7, [-3e30, 1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    assert [r["vec_id"] for r in whitening.finite(table).collect()] == [1]


def test_components_of_the_stored_vectors(spark, odd):
    found = jobs.whitened_vectors(spark, odd)
    assert found.filter("component between 1 and 16 and deviation >= 0 and identity_error < 1e-4").count() == found.count() > 0
