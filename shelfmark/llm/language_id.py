"""Language identification with interpolated Kneser-Ney character models.

One model per language gives the probability of each letter of a word from the letters
before it; words start and end with a mark, and only letters count.  A text belongs to the
language whose model codes it in the fewest bits a letter.

Training counts come from Spark aggregations and are turned into one sorted array of
n-gram hashes with a column of log probabilities for each language, small enough to send
to every task.  Scoring looks up each distinct word of a batch once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.tables import read_table, store
from shelfmark.llm.wordhash import hash_words, mix, text_bytes, text_slices

_U = np.uint64
_NOT_LETTERS = regex.compile(r"[^\p{L}\n]+")
_MARK = 10
SCORED_LETTERS = 1 << 16  # letters scored at once, to bound working memory


def _distinct_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code points of the batch's distinct words, and the (row, word, times) triples that use them.

    Each word is its letters in lower case and one closing mark; words without a letter are the mark alone.
    """
    raw, bounds = text_bytes(texts)
    hashes, begin, first = hash_words(raw, bounds)
    row = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(first))
    _, sample, word = np.unique(hashes, return_index=True, return_inverse=True)
    pair, times = np.unique(row * _U(len(sample)) + word.astype(np.uint64), return_counts=True)
    data = raw.tobytes()
    ends = np.minimum(np.append(begin[1:], len(raw)), bounds[1:][row.astype(np.int64)]) if len(begin) else begin
    spelled = "\n".join("".join(data[begin[i]:ends[i]].decode("utf-8", "replace").split()) for i in sample)
    spelled = _NOT_LETTERS.sub("", spelled.lower()) + "\n" if len(sample) else ""
    points = np.frombuffer(spelled.encode("utf-32-le"), np.uint32).astype(np.uint64)
    size = max(len(sample), 1)
    return points, (pair // _U(size)).astype(np.int64), (pair % _U(size)).astype(np.int64), times


def _contexts(points: np.ndarray, order: int) -> list[np.ndarray]:
    """Hashes of the n-grams of 1 to ``order`` characters that end at each position.

    An n-gram never reaches back beyond the mark that closes the word before; shorter histories
    are filled up with that mark.
    """
    def letter(p):
        return mix(p + _U(1))

    out, h, past = [], np.zeros(len(points), np.uint64), points
    open_ = np.ones(len(points), bool)
    for n in range(order):
        h = mix(h * _U(0x9E3779B97F4A7C15) ^ letter(past)) if n else letter(past)
        out.append(h)
        before = np.concatenate([np.full(n + 1, _MARK, np.uint64), points[:-n - 1]])[:len(points)]
        open_ = open_ & (before != _MARK)
        past = np.where(open_, before, _U(_MARK))
    return out


def _previous(hashes: np.ndarray) -> np.ndarray:
    """Each position's value of the position before it."""
    return np.concatenate([np.zeros(1, np.uint64), hashes[:-1]])


@dataclass
class LanguageModels:
    """Sorted n-gram hashes with one log2 probability (or back-off weight) per language."""

    languages: list[str]
    order: int
    grams: list[np.ndarray]      # by n-gram length, ascending
    scores: list[np.ndarray]     # log2 P(last | history) for each gram and language; NaN: unseen in that language
    backoff: list[np.ndarray]    # log2 weight that a history gives to shorter ones
    limits: np.ndarray           # bits a letter beyond which a text is none of the language
    floor: float                 # log2 probability of a letter no model has seen

    def _find(self, n: int, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(self.grams[n], hashes), len(self.grams[n]) - 1)
        return at, self.grams[n][at] == hashes

    def letter_scores(self, points: np.ndarray) -> np.ndarray:
        """log2 probability of each character in each language: the longest known n-gram decides."""
        own = _contexts(points, self.order)
        before = [_previous(c) for c in own]
        starts = np.concatenate([[True], points[:-1] == _MARK])
        mark = _contexts(np.array([_MARK], np.uint64), self.order)
        total = np.full((len(points), len(self.languages)), self.floor)
        for n in range(self.order):
            if n:
                history = np.where(starts, mark[n - 1], before[n - 1])
                at, known = self._find(n - 1, history)
                weight = np.where(known[:, None], self.backoff[n - 1][at], 0.0)
                total += np.nan_to_num(weight)
            at, known = self._find(n, own[n])
            score = self.scores[n][at]
            total = np.where(known[:, None] & ~np.isnan(score), score, total)
        return total

    def word_scores(self, points: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """log2 probability of each word in each language; ``ends``: where each word's closing mark is passed."""
        out, at = np.zeros((len(ends), len(self.languages))), 0
        while at < len(ends):
            start = ends[at - 1] if at else 0
            to = max(int(np.searchsorted(ends, start + SCORED_LETTERS, side="right")), at + 1)
            letters = self.letter_scores(points[start:ends[to - 1]])
            out[at:to] = np.add.reduceat(letters, np.append(0, ends[at:to - 1] - start), axis=0)
            at = to
        return out

    def identify(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each text, bits a letter in each language, their share of belief, and its letters."""
        points, row, word, times = _distinct_words(texts)
        k, rows = len(self.languages), len(texts)
        ends = points == _MARK
        of = np.cumsum(ends) - ends
        n_words = int(ends.sum())
        length = np.bincount(of, minlength=n_words)
        letters = np.bincount(row, (length[word] - 1) * times, rows) if len(row) else np.zeros(rows)
        use = length[word] > 1 if len(row) else np.zeros(0, bool)
        scores = self.word_scores(points, np.flatnonzero(ends) + 1)
        bits, coded = np.zeros((rows, k)), np.maximum(np.bincount(row[use], (length[word] * times)[use], rows), 1)
        for j in range(k):
            bits[:, j] = -np.bincount(row[use], scores[word[use], j] * times[use], rows) / coded
        belief = np.exp2(-(bits - bits.min(axis=1, keepdims=True)) * np.minimum(coded, 50)[:, None])
        return bits, belief / belief.sum(axis=1, keepdims=True), letters


def _gram_counts(docs: DataFrame, order: int) -> DataFrame:
    """(lang, n, gram, history, shorter, times): character n-gram counts of all texts of a language."""
    def count(batches):
        for b in text_slices(batches):
            langs = np.array(b.column("lang").to_pylist(), object)
            for lang in sorted(set(langs)):
                points, _, word, times = _distinct_words(b.column("text").filter(pa.array(langs == lang)))
                ends = points == _MARK
                if not ends.any():
                    continue
                of = np.cumsum(ends) - ends
                used = np.bincount(word, times, int(ends.sum()))
                used[np.bincount(of) == 1] = 0
                weight = used[of]
                own = _contexts(points, order)
                starts = np.concatenate([[True], ends[:-1]])
                mark = _contexts(np.array([_MARK], np.uint64), order)
                # The n-gram without its first character ends at the same place and is one shorter.
                for n in range(order):
                    history = (np.where(starts, mark[n - 1], _previous(own[n - 1]))
                               if n else np.zeros(len(points), np.uint64))
                    grams, at, inverse = np.unique(own[n], return_index=True, return_inverse=True)
                    t = np.bincount(inverse, weight, len(grams)).astype(np.int64)
                    keep = t > 0
                    shorter = own[n - 1][at] if n else np.zeros(len(grams), np.uint64)
                    yield pa.RecordBatch.from_pydict({
                        "lang": pa.array([lang] * int(keep.sum()), pa.string()),
                        "n": np.full(int(keep.sum()), n), "gram": grams[keep].view(np.int64),
                        "history": history[at][keep].view(np.int64), "shorter": shorter[keep].view(np.int64),
                        "times": t[keep]})

    schema = "lang string, n long, gram long, history long, shorter long, times long"
    return (docs.mapInArrow(count, schema).groupBy("lang", "n", "gram", "history", "shorter")
            .agg(F.sum("times").alias("times")))


def _kneser_ney(counts: DataFrame, order: int, discount: float) -> tuple[list[str], list, list, list]:
    """Interpolated probabilities and back-off weights from n-gram counts.

    Below the full length an n-gram counts as often as there are different characters before it.
    """
    table = counts.toPandas()
    languages = sorted(table["lang"].unique())
    grams, scores, backoff = [], [], []
    lower: dict[str, tuple[np.ndarray, np.ndarray]] = {}
    made = {}
    for n in range(order):
        for lang in languages:
            own = table[(table["lang"] == lang) & (table["n"] == n)]
            if n < order - 1:
                longer = table[(table["lang"] == lang) & (table["n"] == n + 1)]
                before = longer.groupby("shorter")["gram"].nunique()
                c = np.maximum(own["gram"].map(before).fillna(0).to_numpy(float), 1.0)
            else:
                c = own["times"].to_numpy(float)
            gram, history = own["gram"].to_numpy(), own["history"].to_numpy()
            ids, group = np.unique(history, return_inverse=True)
            total, kinds = np.bincount(group, c), np.bincount(group)
            rest = discount * kinds / total
            if n:
                known, p = lower[lang]
                base = p[np.searchsorted(known, own["shorter"].to_numpy())]
            else:
                base = np.full(len(c), 1.0 / (len(c) + 1))
            p = (c - discount) / total[group] + rest[group] * base
            sort = np.argsort(gram)
            lower[lang] = gram[sort], p[sort]
            made[n, lang] = gram.view(np.uint64), np.log2(p), ids.view(np.uint64), np.log2(rest)
    for n in range(order):
        every = np.unique(np.concatenate([made[n, x][0] for x in languages]))
        s, w = np.full((len(every), len(languages)), np.nan), np.zeros((len(every), len(languages)))
        for j, lang in enumerate(languages):
            gram, p, _, _ = made[n, lang]
            s[np.searchsorted(every, gram), j] = p
            if n + 1 < order:
                _, _, ids, rest = made[n + 1, lang]
                at = np.minimum(np.searchsorted(every, ids), len(every) - 1)
                hit = every[at] == ids
                w[at[hit], j] = rest[hit]
        grams.append(every)
        scores.append(s)
        backoff.append(w)
    return languages, grams, scores, backoff


def train(labelled: DataFrame, order: int = 4, discount: float = 0.75, texts_per_language: int = 2000,
          slack: float = 1.5) -> LanguageModels | None:
    """Models of the languages in ``labelled`` (columns id, text, lang); None without any labelled letter.

    At most about ``texts_per_language`` texts of each language are read, chosen by a hash of their
    id, so that the models stay small whatever the corpus.  The rejection limit of a language is
    ``slack`` times the bits a letter below which 99 of 100 of its training texts of some length lie,
    and one bit more, so that short texts in unusual words are kept.
    """
    labelled = labelled.where("lang is not null and text is not null")
    sizes = labelled.groupBy("lang").count().collect()
    if not sizes:
        return None
    chance = F.lit(0.0)
    for r in sizes:
        chance = F.when(F.col("lang") == r["lang"], F.lit(min(1.0, texts_per_language / r["count"]))).otherwise(chance)
    sample = store(labelled.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < chance * (1 << 30)).select("text", "lang"))
    counts = _gram_counts(sample, order)
    languages, grams, scores, backoff = _kneser_ney(counts, order, discount)
    if not languages:
        return None
    floor = float(min(np.nanmin(s) for s in scores[0]) - 4) if len(scores[0]) else -20.0
    models = LanguageModels(languages, order, grams, scores, backoff, np.full(len(languages), np.inf), floor)

    def measure(batches):
        for b in text_slices(batches):
            bits, _, letters = models.identify(b.column("text"))
            at = np.array([languages.index(x) if x in languages else 0 for x in b.column("lang").to_pylist()], int)
            yield pa.RecordBatch.from_pydict({"lang": b.column("lang"), "bits": bits[np.arange(len(at)), at],
                                              "letters": letters})

    usual = dict(sample.mapInArrow(measure, "lang string, bits double, letters double").where("letters >= 100")
                 .groupBy("lang").agg(F.percentile_approx("bits", 0.99)).collect())
    models.limits = np.array([usual.get(x, np.inf) * slack + 1 for x in languages])
    return models


def identify_language(docs: DataFrame, models: LanguageModels | None, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score, bits_per_letter, rejected) for every document, from its text alone.

    A text that is null or has no letter is ``und`` with score 0 and rejected.  Every other text
    gets the language that codes it in the fewest bits a letter (the first by name on ties);
    ``score`` is the share of belief in it, and ``rejected`` says that even this model finds
    the text unlike its language.
    """
    schema = "id long, lang_pred string, score double, bits_per_letter double, rejected boolean"
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sent = docs.sparkSession.sparkContext.broadcast(models)

    def predict(batches):
        own = sent.value
        for b in text_slices(batches):
            if own is None:
                names, score, bits = ["und"] * b.num_rows, np.zeros(b.num_rows), np.zeros(b.num_rows)
                rejected = np.ones(b.num_rows, bool)
            else:
                every, belief, letters = own.identify(b.column("text"))
                best = every.argmin(axis=1)
                at, some = np.arange(len(best)), letters > 0
                names = np.where(some, np.array(own.languages, object)[best], "und")
                score, bits = np.where(some, belief[at, best], 0.0), every[at, best]
                rejected = ~some | (bits > own.limits[best])
            yield pa.RecordBatch.from_arrays(
                [b.column("id"), pa.array(names, pa.string()), pa.array(score), pa.array(bits), pa.array(rejected)],
                ["id", "lang_pred", "score", "bits_per_letter", "rejected"])

    return docs.mapInArrow(predict, schema).withColumnRenamed("id", id_col)


def _held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document; models learn from the two thirds of labelled ones not held out."""
    docs = read_table(spark, source_dir, "documents")
    models = train(docs.where(~_held_out()).select(F.col("doc_id").alias("id"), "text", "lang"))
    return identify_language(docs, models).select("doc_id", _held_out().alias("held_out"), "lang_pred", "score",
                                                  "bits_per_letter", "rejected")
