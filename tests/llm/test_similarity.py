"""Near duplicates, repeated lines and fingerprints against brute force on small made-up texts."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from shelfmark.llm import fingerprints, jaccard_join, line_dedup, wordhash

WORDS = [f"w{i}" for i in range(60)]


def words(text: str | None) -> list[str]:
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [w for w in re.split("[\x20\x09-\x0d]+", lowered) if w]


def shingles(text: str | None) -> set[tuple]:
    w = words(text)
    return {tuple(w[i:i + 5]) for i in range(max(len(w) - 4, min(len(w), 1)))}


def alike(a: set, b: set) -> bool:
    return bool(a or b) and 100 * len(a & b) >= 80 * len(a | b)


def near_copies(seed: int, n: int) -> list[str | None]:
    """Made-up texts: copies with a few words changed, short ones, odd ones and a very long one."""
    rng = random.Random(seed)
    bases = [[rng.choice(WORDS) for _ in range(rng.choice([3, 5, 9, 30, 120]))] for _ in range(6)]
    out: list[str | None] = [None, "", " \n\t", "É É", "x" * 3000, " ".join(rng.choice(WORDS) for _ in range(20_000))]
    for _ in range(n):
        w = list(rng.choice(bases))
        for _ in range(rng.randrange(4)):
            w[rng.randrange(len(w))] = rng.choice(WORDS)
        out.append(" ".join(w).upper() if rng.random() < 0.2 else "  ".join(w) + "\n")
    return out


def test_groups_equal_brute_force(spark):
    texts = near_copies(1, 150)
    docs = spark.createDataFrame([(i, t, i) for i, t in enumerate(texts)], "doc_id long, text string, n long")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard_join.jaccard_groups(docs).collect()}
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if alike(sets[i], sets[j]) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}


def test_shared_hashes_do_not_depend_on_block_order():
    import numpy as np
    import pyarrow as pa

    def block(entries, known):
        h, node, several = zip(*entries)
        return {"hashes": np.array(h, np.uint64).tobytes(), "nodes": np.array(node, np.uint64).tobytes(),
                "several": np.array(several, bool).tobytes(), "known": np.array(known, np.uint64).tobytes(),
                "times": np.ones(len(known), np.int64).tobytes()}

    # Node 1 has copies in two batches, each of which shares another of its hashes; its near copy 2 is in a third.
    for orders in itertools.product(itertools.permutations(range(3)), repeat=2):
        apart, together = 0, 0
        for h, order in enumerate(orders):
            blocks = [block([(h, 1, h == 0)], [1]), block([(h, 1, h == 1)], [1]), block([(h, 2, False)], [])]
            for r in jaccard_join._count_shared(pa.Table.from_pylist([blocks[i] for i in order])).to_pylist():
                if r["node"] == 1:
                    apart, together = apart + r["apart"], max(together, r["together"])
        assert apart + together >= 2


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")], [(1, "a b"), (1, "a b"), (3, "a b")]])
def test_groups_of_empty_and_repeated_rows(spark, rows):
    found = jaccard_join.jaccard_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(found) == len(rows)
    assert all(r["component_id"] == (r["doc_id"] if r["n_shingles"] == 0 else 1) for r in found)


def test_no_link_is_followed_in_two_rounds(spark, monkeypatch):
    followed, components = [], jaccard_join.connected_components

    def record(links):
        followed.append({(r["a"], r["b"]) for r in links.collect()})
        return components(links)

    monkeypatch.setattr(jaccard_join, "connected_components", record)
    docs = spark.createDataFrame(list(enumerate(near_copies(1, 150))), "doc_id long, text string")
    jaccard_join.jaccard_groups(docs).collect()
    assert len(followed) > 1 and followed[0]
    assert sum(map(len, followed)) == len(set().union(*followed))


def test_repeated_lines_equal_brute_force(spark):
    lines = [t and t.replace("\n", " ") for t in near_copies(2, 160)]
    rng = random.Random(3)
    texts = ["\n".join(rng.choice(lines) or "" for _ in range(rng.randrange(1, 6))) for _ in range(60)] + [None, "", "\n"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["text"], r["n_lines"], r["removed_lines"]) for r in line_dedup.remove_repeated_lines(docs).collect()}
    seen: list[set] = []
    for i, text in enumerate(texts):
        kept, removed = [], []
        split = text.split("\n") if text is not None else []
        for k, line in enumerate(split):
            own = set(words(line))
            repeated = bool(own) and any(alike(own, s) for s in seen)
            removed.append(k) if repeated else kept.append(line)
            seen.append(own)
        assert got[i] == (None if text is None else "\n".join(kept), len(split), removed)


def test_lines_of_frequent_words_meet_in_rounds(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "FEW_LINES", 1)
    monkeypatch.setattr(line_dedup, "FIRST_HEADS", 1)
    test_repeated_lines_equal_brute_force(spark)


def test_entries_of_lines_take_little_memory_beside_the_text():
    class Docs:
        def mapInArrow(self, function, schema):
            return function

    class Counts:
        value = np.full(line_dedup.COUNTERS, 3, np.float32)

    texts = ["\n".join(f"line {i} of text {k} has words" for i in range(40)) for k in range(4000)]
    batch = pa.record_batch({"id": pa.array(range(len(texts))), "text": pa.array(texts)})
    entries = line_dedup._entries(Docs(), Counts, 80, 8)
    tracemalloc.start()
    try:
        for _ in entries([batch]):
            pass
        assert tracemalloc.get_traced_memory()[1] < 10 * batch.nbytes
    finally:
        tracemalloc.stop()


def test_edited_fingerprints(spark):
    texts = near_copies(4, 80)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = fingerprints.edited_fingerprints(docs, share=1.0, part_rows=20).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(len(texts)))
    marks = {}
    for r in rows:
        own, after = texts[r["doc_id"]] or "", texts[(r["doc_id"] - 1) % len(texts)] or ""
        edited = own[:len(own) - len(own) // 3] + after[:len(own) // 3]
        assert (r["n_chars"], r["edited_sha256"]) == (len(own), hashlib.sha256(edited.encode()).hexdigest())
        for name, other in (("near_edited", edited), ("near_next", after)):  # every hash kept: the estimate is exact
            a, b = shingles(own), shingles(other)
            assert r[name] == pytest.approx(len(a & b) / len(a | b) if a | b else 1.0)
        assert marks.setdefault(own, r["fingerprint"]) == r["fingerprint"]


def test_fingerprints_merge(spark):
    import pyarrow as pa

    a, b = (" ".join(WORDS[i:i + 40]) for i in (0, 20))
    one, two, both = fingerprints.sketches(pa.array([a, b, a]), share=1.0)
    assert fingerprints.containment(both, fingerprints.merge(one, two)) == 1.0
    assert list(fingerprints.from_text(fingerprints.as_text([one])[0].as_py())) == list(one)


def test_sketches_never_differ_in_more_bits_than_sets_in_shingles():
    rng = np.random.default_rng(5)
    for size in (0, 1, 40, 3000):
        shared = rng.integers(0, 2**63, size, np.uint64)
        sets = [np.concatenate([shared, rng.integers(0, 2**63, own, np.uint64)]) for own in (0, 3, 25)]
        first = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
        bits = np.array(jaccard_join._parities(np.concatenate(sets), first)).view(np.uint64)
        for a, b in ((0, 1), (0, 2), (1, 2)):
            apart = sum(int(x).bit_count() for x in bits[:, a] ^ bits[:, b])
            assert apart <= len(np.setxor1d(sets[a], sets[b]))


def test_hashing_words_takes_little_memory_beside_the_text():
    raw, bounds = wordhash.text_bytes(pa.array([("x" * 999 + " ") * 1000]))
    wordhash.hash_words(raw, bounds)
    tracemalloc.start()
    try:
        wordhash.hash_words(raw, bounds)
        assert tracemalloc.get_traced_memory()[1] < 12 * len(raw)
    finally:
        tracemalloc.stop()
