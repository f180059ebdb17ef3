"""Near-duplicate pairs against a brute-force Jaccard over every pair of documents."""

from __future__ import annotations

import itertools
import os

import pytest
from shelfmark.plans import text
from shelfmark.plans.corpus import Corpus


def shingles(t: str | None, k: int = 5) -> set[str]:
    w = (t or "").lower().split()
    return {" ".join(w[i:i + k]) for i in range(len(w) - k + 1)}


def brute_force(rows: list[tuple[int, str | None]]) -> dict[tuple[int, int], float]:
    sets = {e: shingles(t) for e, t in rows}
    sets = {e: s for e, s in sets.items() if s}
    out = {}
    for a, b in itertools.combinations(sorted(sets), 2):
        sa, sb = sets[a], sets[b]
        if min(len(sa), len(sb)) < 0.5 * max(len(sa), len(sb)):
            continue
        out[(a, b)] = len(sa & sb) / len(sa | sb)
    return out


def test_pairs_match_brute_force(spark, data_root):
    source_dir = os.path.join(data_root, "sf0.01")
    rows = [(r[0], r[1]) for r in Corpus.of(spark, source_dir).routed_text().select("entry_id", "text").collect()]
    truth = brute_force(rows)
    got = {(r["entry_id_a"], r["entry_id_b"]): r["jaccard"] for r in text.near_duplicate_documents(spark, source_dir)
           .collect()}
    for pair, j in truth.items():
        if j >= 0.9:
            assert pair in got
    for pair, j in got.items():
        assert truth[pair] >= 0.5
        assert j == pytest.approx(truth[pair], abs=0.05)
