"""Exact copies, shards, sequences, mixing, languages, pages and conversations on small made-up rows."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from shelfmark.llm import exact_dedup, language_id, main_text, mixing, packing, quotations, sharding

TEXTS = ["Same text", "same TEXT", "É", "é", None, "", "other", "Same text", "word " * 700]


@pytest.fixture
def docs(spark):
    rows = [(i, t, "extra", i) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, size string, shard long")


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], "doc_id long, text string, lang string")


def test_cuckoo_index_follows_a_dictionary():
    rng, index, live = random.Random(5), exact_dedup.CuckooIndex(buckets=4), {}
    for i in range(20_000):
        digest = hashlib.sha256(str(rng.randrange(5000)).encode()).digest()
        if rng.random() < 0.3:
            assert index.remove(digest) == (live.pop(digest, None) is not None)
        else:
            index.add(digest, i)
            live[digest] = [digest, i, live.get(digest, [0, 0, 0])[2] + 1]
    assert sorted(index) == sorted(live.values()) and index.size == len(live)


def test_exact_copies(docs, empty):
    found = {r["doc_id"]: (r["keep_id"], r["group_size"], r["kept"]) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert found == {0: (7, 3, False), 1: (7, 3, False), 7: (7, 3, True), 2: (2, 1, True), 3: (3, 1, True),
                     4: (5, 2, False), 5: (5, 2, True), 6: (6, 1, True), 8: (8, 1, True)}
    assert exact_dedup.exact_duplicates(empty).count() == 0


def test_index_goes_on_from_an_earlier_one(docs):
    digests = exact_dedup.text_digests(docs.select(F.col("doc_id").alias("id"), "text"))
    first = exact_dedup.index_digests(digests.where("id < 6"))
    gone = digests.where("id = 2").select("text_sha256")
    both = {r["text_sha256"]: (r["keep_id"], r["group_size"]) for r in
            exact_dedup.index_digests(digests.where("id >= 6"), first, gone).collect()}
    same = hashlib.sha256(b"same text").hexdigest()
    assert both[same] == (7, 3) and len(both) == 5
    assert hashlib.sha256("É".encode()).hexdigest() not in both


@pytest.mark.parametrize("shards", [1, 4, 16])
def test_shards_are_even_and_gapless(docs, shards):
    rows = sharding.shard_documents(docs, shards).collect()
    assert len(rows) == len(TEXTS)
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r["shard"], []).append(r["slot"])
    sizes = [len(by_shard.get(s, [])) for s in range(shards)]
    assert max(sizes) - min(sizes) <= 1
    assert all(sorted(slots) == list(range(len(slots))) for slots in by_shard.values())


def test_one_frequent_text_fills_neighbouring_shards():
    plan = sharding.plan_cells([(7, part, 10) for part in range(10)], 4)
    assert sorted(sum(p[3] - p[2] for p in plan if p[4] == s) for s in range(4)) == [25] * 4


def test_sequences_hold_every_text(docs, empty):
    rows = packing.pack_documents(docs, lengths=(8, 32, 64)).orderBy("doc_id", "piece").collect()
    joined, used = {}, {}
    for r in rows:
        joined[r["doc_id"]] = joined.get(r["doc_id"], "") + r["text"]
        used.setdefault((r["sequence_id"], r["sequence_length"]), []).append((r["position"], r["n_tokens"] + 1))
    assert joined == {i: t or "" for i, t in enumerate(TEXTS)}
    for (_, length), parts in used.items():
        end = 0
        for position, n in sorted(parts):
            assert position == end
            end += n
        assert end <= length and (length == 8 or end > {32: 8, 64: 32}[length])
    assert packing.pack_documents(empty).count() == 0


def test_rates_reach_their_targets(spark):
    rng = random.Random(6)
    rows = [(i, rng.randrange(1, 500), [p := rng.betavariate(0.2, 0.2), 1 - p]) for i in range(400)]
    rated = mixing.fit_rates(spark.createDataFrame(rows, "doc_id long, tokens long, p array<double>"), {"a": 0.8, "b": 0.2})
    a, b, least = rated.agg(F.sum(F.expr("tokens * rate * p[0]")), F.sum(F.expr("tokens * rate * p[1]")), F.min("rate")).first()
    assert a / (a + b) == pytest.approx(0.8, abs=0.01) and least >= 0


def test_mixing_keeps_every_document_of_a_whole_domain(spark):
    rows = [(i, 10, [0.7, 0.3] if i % 2 else [0.1, 0.9]) for i in range(200)]
    posteriors = spark.createDataFrame(rows, "doc_id long, tokens long, p array<double>")
    rated = mixing.fit_rates(posteriors, {"a": 0.65, "b": 0.35}, whole="a").collect()
    assert min(r["rate"] for r in rated if r["doc_id"] % 2) >= 1
    assert max(r["rate"] for r in rated if r["doc_id"] % 2 == 0) < 0.5


def test_mixing_separates_labelled_words(spark, empty):
    rows = [(i, f"shared words {'fine' if i % 2 else 'awful'} text {i}", "x") for i in range(200)] + [(200, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rate string")
    domains = spark.createDataFrame([(i, "good" if i % 2 else "poor") for i in range(100)], "doc_id long, domain string")
    found = mixing.mix_documents(docs, domains, {"good": 0.9, "poor": 0.1}).where("doc_id between 100 and 199").collect()
    assert all((r["p"][0] > 0.5) == (r["doc_id"] % 2 == 1) for r in found)
    assert mixing.mix_documents(empty, domains).count() == 0


def test_languages(spark, empty):
    made_up = {"aa": "balo mira tado", "zz": "kwex ghurt vyszk"}
    rng = random.Random(7)
    rows = [(i, " ".join(rng.choices(made_up[k].split(), k=30)), k) for i in range(60) for k in [rng.choice(["aa", "zz"])]]
    models = language_id.train(spark.createDataFrame(rows, "id long, text string, lang string"))
    tests = [(1, "mira BALO, tado", "aa"), (2, "ghurt-vyszk kwex 12", "zz"), (3, None, "und"), (4, "12 + 3", "und"), (5, "", "und")]
    docs = spark.createDataFrame(tests, "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in language_id.identify_language(docs, models).collect()}
    assert {i: r["lang_pred"] for i, r in found.items()} == {i: x for i, _, x in tests}
    assert all(0 <= r["score"] <= 1 and r["rejected"] == (r["lang_pred"] == "und") for r in found.values())
    assert language_id.train(empty.withColumnRenamed("doc_id", "id")) is None
    assert {r["lang_pred"] for r in language_id.identify_language(docs, None).collect()} == {"und"}


def test_letter_probabilities_add_up(spark):
    import numpy as np

    rows = [(1, "ab abc bca cab", "x")]
    models = language_id.train(spark.createDataFrame(rows, "id long, text string, lang string"), order=3)
    after_ab = [models.letter_scores(np.array([ord("a"), ord("b"), ord(c)], np.uint64))[2, 0] for c in "abc"]
    end = models.letter_scores(np.array([ord("a"), ord("b"), 10], np.uint64))[2, 0]
    assert 0.8 < sum(2.0**x for x in [*after_ab, end]) <= 1.0


def test_main_text_of_marked_and_unmarked_pages(spark):
    menu = "<nav>Home</nav><div>all the news that this site has for you every day</div>"
    pages = [
        f"<html><head><title>t</title></head><body>{menu}<article><h1>One &amp; two</h1><p>a  <b>b</b>c<br>d<p>e</article>"
        "<div class='comments'>no</div></body>",
        f"<body>{menu}<p>its own text</p><script>var a='<p>';</script><ul><li>one<li>two</ul><form>q</form>",
        None, "", "plain &lt;text&gt;"]
    rows = [(i, "https://site.example/x", p) for i, p in enumerate(pages)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {
        0: "One & two\na bc d\ne", 1: "its own text\none\ntwo", 2: "", 3: "", 4: "plain <text>"}
    assert all(r["n_chars"] == len(r["text"]) for r in found)


def test_main_text_does_not_depend_on_host_size(spark):
    notice = "this notice stands on only two of the many pages here"
    quoted = "a passage that two articles hold and one open page repeats"
    pages = [f"<p>own text of page {i}</p>" + f"<p>{notice}</p>" * (i in (3, 17)) + f"<p>{quoted}</p>" * (i == 5) for i in range(20)]
    pages += [f"<article>{quoted}</article>"] * 2 + [None]
    docs = spark.createDataFrame([(i, "https://site.example/x", p) for i, p in enumerate(pages)], "page_id long, url string, html string")
    whole, parts = ({r["page_id"]: r["text"] for r in main_text.extract_main_text(docs, group_pages=n).collect()} for n in (500, 2))
    assert parts == whole and len(parts) == len(pages)
    assert parts[3] == "own text of page 3" and quoted in parts[5]


def test_conversations_from_quotes(spark):
    # Made-up mail: 3 quotes 2 and, one level deeper, 1; the message that 5 quotes is missing, not the one before it.
    rows = [(1, "Shall we meet?"), (2, "> shall  we meet?\nYes, at noon."), (3, "> > Shall we meet?\n> Yes, at noon.\n\nFine."),
            (4, "Other news"), (5, "> gone\n>> Other news\nReally?"), (6, None), (7, "> never said\nHm"), (8, "Shall we meet?"),
            (9, "> Shall we meet?\nAgain?"), (9, "> Shall we meet?\nAgain?")]
    found = quotations.link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    got = {r["message_id"]: (r["conversation_id"], r["parent_id"], r["depth"], r["text"]) for r in found}
    assert len(found) == 9
    assert got == {1: (1, None, 0, "Shall we meet?"), 2: (1, 1, 1, "Yes, at noon."), 3: (1, 2, 2, "Fine."),
                   4: (4, None, 0, "Other news"), 5: (4, 4, 1, "Really?"), 6: (6, None, 0, ""), 7: (7, None, 0, "Hm"),
                   8: (8, None, 0, "Shall we meet?"), 9: (8, 8, 1, "Again?")}


def test_conversations_from_partial_quotes(spark):
    # Made-up mail: replies that quote a paragraph, a line, words with other line breaks, or pieces with comments between.
    plan = "Hello all,\n\nthe meeting is on Monday at noon\nin the large room. Bring your papers.\n\nWho can take notes?"
    rows = [(1, plan), (2, "Lunch is at noon. Who pays?"), (3, "> Who can take notes?\nI can."),
            (4, "> is on Monday at\n> noon in the large\nFine."), (5, "> the meeting is on Monday at noon\nOk.\n> Bring your papers.\nAll?"),
            (6, "> Hello all,\n> [...]\n> Who can take notes?\nNot me."), (7, "The meeting is on Monday at noon, they say."),
            (8, "> the meeting is on Monday at noon\nWho says?"), (9, "> the meeting is on Monday at noon\n> in the large room.\nThanks."),
            (10, "> > in the large room. Bring your papers.\n> All?\nYes."), (11, "> noon\nWhat?"), (12, "> the meeting is on Tuesday\nNo.")]
    found = quotations.link_quotations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {r["message_id"]: r["parent_id"] for r in found} == {
        1: None, 2: None, 3: 1, 4: 1, 5: 1, 6: 1, 7: None, 8: 7, 9: 1, 10: 5, 11: None, 12: None}


def test_signs_are_no_letters(spark):
    models = language_id.train(spark.createDataFrame([(1, "words of a text", "en")], "id long, text string, lang string"))
    docs = spark.createDataFrame([(1, "½ ²"), (2, "Ⅷ 12_"), (3, "a text")], "doc_id long, text string")
    assert [r["lang_pred"] for r in language_id.identify_language(docs, models).orderBy("doc_id").collect()] == ["und", "und", "en"]


def test_words_score_alike_in_pieces(spark, monkeypatch):
    import pyarrow as pa

    models = language_id.train(spark.createDataFrame([(1, "words of a text", "en"), (2, "worte im text", "de")], "id long, text string, lang string"))
    texts = pa.array(["some words of texts", "worte der texte", None, "x" * 50])
    whole = models.identify(texts)
    monkeypatch.setattr(language_id, "SCORED_LETTERS", 3)
    for a, b in zip(whole, models.identify(texts)):
        assert a == pytest.approx(b)


def test_tokens_are_words(spark, empty):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "\na b\n"), (4, " one "), (5, " \t")], "doc_id long, text string")
    domains = spark.createDataFrame([], "doc_id long, domain string")
    found = mixing.mix_documents(docs, domains, {"good": 1.0}).orderBy("doc_id").collect()
    assert [r["tokens"] for r in found] == [0, 0, 2, 1, 0]


def test_unreachable_targets_leave_a_gap(spark):
    rows = spark.createDataFrame([(i, 10, [1.0, 0.0]) for i in range(50)], "doc_id long, tokens long, p array<double>")
    assert mixing.fit_rates(rows, {"a": 0.5, "b": 0.5}).first()["gap"] > 0.1
    assert mixing.fit_rates(rows, {"a": 1.0}).first()["gap"] <= 1e-3


def test_equal_texts_follow_each_other(spark):
    docs = spark.createDataFrame([(i, f"text {i % 7}") for i in range(210)], "doc_id long, text string")
    rows = sharding.shard_documents(docs, 4).collect()
    places = {}
    for r in rows:
        places.setdefault(r["text_crc32"], set()).add(r["shard"])
        assert r["size"] == 7
    assert sum(len(s) - 1 for s in places.values()) <= 4  # a group is divided only where a shard ends


def test_no_documents_have_no_fingerprints(empty):
    from shelfmark.llm import fingerprints

    assert fingerprints.edited_fingerprints(empty).count() == 0


def test_merged_fingerprints_equal_those_of_both_texts():
    import pyarrow as pa

    from shelfmark.llm import fingerprints

    rng = random.Random(9)
    for share in (0.25, 0.01):
        for _ in range(100):
            a, b = (" ".join(str(rng.randrange(10**6)) for _ in range(rng.randrange(5, 12))) for _ in "ab")
            values = [set(fingerprints.sketches(pa.array([t]), 1.0)[0].tolist()) for t in (a, b)]
            every = sorted(values[0] | values[1])
            expected = [h for h in every if h < share * 2**36] or every[:1]
            own = [fingerprints.sketches(pa.array([t]), share)[0] for t in (a, b)]
            assert fingerprints.merge(*own, share).tolist() == expected


@pytest.mark.parametrize("page, text", [
    ("<article><p class=it's>one</p><p>don't</p></article>", "one\ndon't"),
    ("<article><h2 id=\"cookies\">Cookies</h2><p class='ad-hoc'>two</p><p data-id=\"menu\">three</p></article>", "Cookies\ntwo\nthree"),
    ("<article><p>let <math><mi>x</mi><mo>=</mo><mn>2</mn></math></p></article>", "let x=2"),
    ("<article><p title=\"5\" tall\">four</p></article>", "four"),
    ("<article><p title=\"a > b\">five</p><div class=\"site-footer\">no</div><div class='ad'>no</div></article>", "five"),
    ("Page not found", "Page not found")])
def test_odd_markup(spark, page, text):
    pages = spark.createDataFrame([(1, "https://site.example/x", page)], "page_id long, url string, html string")
    assert main_text.extract_main_text(pages).first()["text"] == text


def test_many_removed_lines_take_linear_time(spark):
    import time

    from shelfmark.llm import line_dedup

    lines = [f"line number {i} of this text" for i in range(3)] + ["the same words again and again"] * 40_000
    docs = spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")
    start = time.time()
    found = line_dedup.remove_repeated_lines(docs, percent=100).first()
    assert found["text"] == "\n".join(lines[:4]) and len(found["removed_lines"]) == 39_999
    assert time.time() - start < 60
