"""Byte pairs, periodic runs and vector clusters against plain versions, on small made-up rows and the test tables."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re

import pytest
from tokenizers import Tokenizer

from shelfmark.llm import byte_pairs, clustering, periodic_runs

PIECES = [" ", "  ", "\n", "\t", " ", "'s", "'ll", "'ready", "''", "don't", "a", "the", "Hello", "12", "3½", "é", "中文", "😀", "!?",
          "<|endoftext|>", "<|end", "ᲊ", "\r\n", "aaaaaaa", "abababab", "\x00", "\x85", "՘"]


@pytest.fixture(scope="module")
def vocabulary_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("piece_bytes", [7, 1 << 20])
def test_ids_equal_those_of_the_library(spark, data_root, vocabulary_file, piece_bytes):
    rng = random.Random(1)
    texts = ["".join(rng.choices(PIECES, k=rng.randrange(40))) for _ in range(500)] + [None, "", "x" * 5000, "ab " * 3000]
    if piece_bytes > 7:
        texts += [r["text"] for r in spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").collect()]
    vocabulary = byte_pairs.read_vocabulary(vocabulary_file)
    library = Tokenizer.from_file(vocabulary_file)
    docs = spark.createDataFrame([(i, t, [1]) for i, t in enumerate(texts)], "doc_id long, text string, ids array<int>")
    rows = byte_pairs.decode_ids(byte_pairs.encode_texts(docs, vocabulary, piece_bytes=piece_bytes), vocabulary).collect()
    assert {r["doc_id"]: r["ids"] for r in rows} == {
        i: library.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(texts)}
    assert {r["doc_id"]: r["text"] for r in rows} == {i: t or "" for i, t in enumerate(texts)}


def test_cut_tokens_decode_to_replacement_marks(spark, vocabulary_file):
    vocabulary = byte_pairs.read_vocabulary(vocabulary_file)
    library = Tokenizer.from_file(vocabulary_file)
    ids = library.encode("😀é", add_special_tokens=False).ids
    lists = [ids[:1], ids[1:], ids[1:2], [], None, ids]
    rows = spark.createDataFrame(list(enumerate(lists)), "doc_id long, ids array<int>")
    found = {r["doc_id"]: r["text"] for r in byte_pairs.decode_ids(rows, vocabulary).collect()}
    assert found == {i: library.decode(x or [], skip_special_tokens=False) for i, x in enumerate(lists)}


def runs_by_hand(words):
    """Every maximal stretch with the smallest period it has, by comparing all words at all lags."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        i = 0
        while i + period < len(words):
            j = i
            while j + period < len(words) and words[j] == words[j + period]:
                j += 1
            length = j - i + period
            if j > i and length >= max(6, 4 * period):
                found.setdefault((i, length), period)
            i = max(j, i + 1)
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_those_found_by_comparing_all_words(spark):
    rng, texts = random.Random(2), [None, "", " \n", "a a a a a", "a A a A a A a A", "b " * 1000, "one  two\tthree"]
    for _ in range(400):
        words = []
        for _ in range(rng.randrange(5)):
            kinds = rng.choice([2, 3, 50, 1000])
            part = [f"w{rng.randrange(kinds)}" for _ in range(rng.choice([1, 2, 5, 31, 32, 33, 64, 65, 100, 129]))]
            words += (part * 8)[:int(len(part) * rng.uniform(0.5, 7))]
        texts.append("".join(w + rng.choice([" ", "\n", "  "]) for w in words))
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)] * 2, "doc_id long, text string, runs string")
    rows = periodic_runs.collapse_runs(docs).collect()
    report = {r["doc_id"]: r for r in periodic_runs.run_report(docs).collect()}
    assert len(rows) == 2 * len(texts)
    for r in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[r["doc_id"]] or "")
        runs, told = runs_by_hand(words), report[r["doc_id"]]
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert [tuple(x) for x in r["runs"]] == runs
        assert r["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in dropped)
        best = max(runs, key=lambda x: (x[1] / x[2], -x[0], -x[2]), default=(None, None, None))
        assert (told["n_runs"], told["start"], told["length"], told["period"]) == (len(runs), *best)
        assert told["exponent_milli"] == (1000 * best[1] // best[2] if runs else None)
        assert told["runs_sha256"] == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()


def clusters_by_hand(vectors, clusters, rounds, scale, dims):
    """{id: (cluster, distance)} and the final centroids, in Python integers."""
    kept = {i: [math.floor(scale * x) for x in v] for i, v in vectors
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)}
    order = sorted(kept, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())
    centroids = [kept[i] for i in order[:clusters]]
    for again in range(rounds + 1):
        own = {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids)) for i, v in kept.items()}
        if again < rounds:
            for k in range(len(centroids)):
                members = [kept[i] for i, (_, c) in own.items() if c == k]
                if members:
                    centroids[k] = [sum(x) // len(members) for x in zip(*members)]
    return {i: (k, d) for i, (d, k) in own.items()}, centroids


@pytest.mark.parametrize("dims", [3, 64, 70])
def test_clusters_equal_those_of_plain_arithmetic(spark, dims):
    rng = random.Random(dims)
    vectors = [(i, [float(rng.randrange(-300, 300)) / 256 for _ in range(dims)]) for i in range(150)]
    vectors += [(200 + i, vectors[0][1]) for i in range(40)]  # ties
    vectors += [(300, None), (301, []), (302, [1.0] * (dims - 1)), (303, [None] + [1.0] * (dims - 1)),
                (304, [float("nan")] * dims), (305, [float("inf")] * dims)]
    table = spark.createDataFrame([(i, v, 9) for i, v in vectors], "vec_id long, embedding array<double>, cluster int")
    found = clustering.cluster_vectors(table, clusters=7, rounds=3, dims=dims).collect()
    expected, centroids = clusters_by_hand(vectors, 7, 3, 256, dims)
    assert {r["vec_id"]: (r["cluster"], r["distance"]) for r in found} == expected
    assert all(r["centroid"] == centroids[r["cluster"]] for r in found)
    assert {r["inertia"] for r in found} == {sum(d for _, d in expected.values())}
    assert all(r["cluster_inertia"] == sum(d for k, d in expected.values() if k == r["cluster"]) for r in found)


def test_clusters_of_few_and_of_equal_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    assert clustering.cluster_vectors(spark.createDataFrame([], schema)).count() == 0
    same = spark.createDataFrame([(i % 2, [0.5] * 64) for i in range(5)], schema)
    found = clustering.cluster_vectors(same).collect()
    assert len(found) == 5 and {(r["cluster"], r["distance"]) for r in found} == {(0, 0)}
