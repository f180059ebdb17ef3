"""Mixing documents to target shares of domains that are known for some of them only.

A classifier learns the domains from a table of labels and gives every document its probability
of each.  Nonnegative rates are then fitted so that the domains' expected token totals match
their targets: least squares over all documents by projected gradient steps.  Each step is one
aggregation over a narrow table; only one number per domain reaches the driver.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.tables import read_table, store

TARGETS = {"good": 0.85, "poor": 0.10, "toxic": 0.05}
FEATURES = 1 << 14
STEPS_PER_TABLE = 8
STALLED = 1e-3  # a step that closes less than this share of the gap is the last


def label_domains(labels: DataFrame) -> DataFrame:
    """(doc_id, domain) from quality and toxicity labels: toxic, else poor, else good; unlabelled rows go."""
    domain = (F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good"))
    return labels.select("doc_id", domain.alias("domain")).where("domain is not null").groupBy("doc_id").agg(F.min("domain").alias("domain"))


def _features(docs: DataFrame) -> DataFrame:
    """The words that a text has, without punctuation and however often: a few telling ones count in long texts too."""
    text = F.lower(F.btrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\f\r")))
    tokens = F.when(text == "", 0).otherwise(F.size(F.split(text, r"\s+"))).cast("long")
    found = docs.withColumn("words", F.split(text, r"[\s\p{P}]+")).withColumn("tokens", tokens)
    return (HashingTF(numFeatures=FEATURES, binary=True, inputCol="words", outputCol="features").transform(found)
            .drop("words", "text"))


def domain_posteriors(docs: DataFrame, domains: DataFrame, names: list[str], train_rows: int = 20_000) -> DataFrame:
    """(doc_id, tokens, p): each text's length in words and its probability of each domain in ``names``.

    About ``train_rows`` labelled documents at most are read to fit the classifier, chosen by a hash
    of their id; all documents are scored.  Without any labelled document all domains are equally likely.
    """
    known = domains.where(F.col("domain").isin(names))
    n = known.count()
    share = min(1.0, train_rows / max(n, 1))
    sample = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30))).select(
        "doc_id", (F.array_position(F.array(*map(F.lit, names)), F.col("domain")) - 1).cast("double").alias("label"))
    train = store(_features(docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")).select("label", "features"))
    scored = _features(docs.select("doc_id", "text"))
    classes = train.agg(F.max("label")).first()[0]
    if classes is None:
        return scored.select("doc_id", "tokens", F.array(*[F.lit(1.0 / len(names))] * len(names)).alias("p"))
    model = LogisticRegression(family="multinomial", regParam=3e-3, elasticNetParam=1.0, maxIter=30).fit(train)
    p = vector_to_array("probability")
    missing = len(names) - 1 - int(classes)  # the last names may have no labelled row
    p = F.concat(p, F.array(*[F.lit(0.0)] * missing)) if missing else p
    return model.transform(scored).select("doc_id", "tokens", F.slice(p, 1, len(names)).alias("p"))


def fit_rates(posteriors: DataFrame, targets: dict[str, float], close: float = 1e-3, whole: str | None = None) -> DataFrame:
    """``posteriors`` with a nonnegative ``rate`` for each document, and ``gap``: how far the mix stays from its targets.

    The domain that is scarcest against its target keeps all its tokens, and the others follow.  A
    step moves each rate against the relative surplus of the document's domains and projects it
    to zero where it would turn negative.  Steps end when totals match within ``close`` of the size, or when a step brings
    them no nearer: some targets are out of reach, such as that of a domain no document is in.  ``gap`` is the largest
    difference between a total and its target, as a share of the size; without any token it is 0.
    Documents that are most likely in the domain ``whole`` are projected to a rate of 1 instead, so
    none of them is thinned out; only the others then make up for a surplus.
    """
    names, total = list(targets), sum(targets.values())
    columns = [F.col("p")[k] for k in range(len(names))]
    table = posteriors.withColumn("rate", F.lit(1.0))
    least = F.lit(0.0) if whole is None else F.when(columns[names.index(whole)] >= F.array_max("p"), 1.0).otherwise(0.0)

    def totals(rate) -> list[float]:
        return [x or 0.0 for x in table.agg(*[F.sum(F.col("tokens") * p * rate) for p in columns]).first()]

    full = totals(F.col("rate"))
    wanted = [targets[x] / total for x in names]
    size = min((f / w for f, w in zip(full, wanted) if w > 0 and f > 0), default=0.0)
    rate = F.col("rate")
    have, gap, step = full, float("inf"), 0
    while True:
        before, gap = gap, max((abs(h - size * w) for h, w in zip(have, wanted)), default=0.0) / max(size, 1)
        if gap <= close or gap > before * (1 - STALLED):
            break
        step += 1
        surplus = [(h - size * w) / f if f else 0.0 for h, w, f in zip(have, wanted, full)]
        move = sum((p * s for p, s in zip(columns, surplus)), F.lit(0.0))
        rate = F.greatest(least, rate - move)
        if step % STEPS_PER_TABLE == 0:
            table = store(table.withColumn("rate", rate))
            rate = F.col("rate")
        have = totals(rate)
    return table.withColumn("rate", rate).withColumn("gap", F.lit(float(gap)))


def mix_documents(docs: DataFrame, domains: DataFrame, targets: dict[str, float] = TARGETS,
                  train_rows: int = 20_000, whole: str | None = None) -> DataFrame:
    """One row per document: doc_id, ``tokens``, ``p`` by domain in the order of ``targets``, ``rate``, ``gap`` and ``kept``.

    ``domains``: (doc_id, domain) of the labelled documents.  ``rate`` is the weight a
    sampler gives the document; ``kept`` is one draw without repeats, by a hash of the id, in which
    every document with a rate of at least 1 stays; with ``whole``, that is every document most likely
    in this domain.  A null text counts as empty;
    rows that repeat an id are rated each for themselves.
    """
    posteriors = store(domain_posteriors(docs, domains, list(targets), train_rows))
    rated = fit_rates(posteriors, targets, whole=whole)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 30)) / float(1 << 30)
    return rated.withColumn("kept", draw < F.col("rate"))


def document_rates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rate of every document for the default mix of good, poor and toxic text."""
    found = mix_documents(read_table(spark, source_dir, "documents"), label_domains(read_table(spark, source_dir, "labels")))
    return found.select("doc_id", "tokens", *[F.col("p")[k].alias(f"p_{x}") for k, x in enumerate(TARGETS)], "rate", "gap", "kept")
