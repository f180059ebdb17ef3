"""Conversations rebuilt from the quotations in messages.

A reply quotes earlier messages behind ``>`` marks, one for each level.  The lines of one level,
with case and white space evened out, hash to the same value as the message they come from.  A
reply belongs to the latest earlier message with that hash; the nearest level that is found
counts, so a missing message does not break its conversation.  Following these links gives each
message its conversation and its place there, and the quotes are left out of the texts.

Replies often quote only a part.  A level that is no whole message is cut into passages: unbroken
runs of quoted lines, without blank lines and omission marks.  Each is looked up by its words at
every place of the earlier texts, wherever their lines break, and the latest message that holds
all of them is the parent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmark.llm.tables import store
from shelfmark.operators.common import bounded_broadcast

MARKS = r"^(\s*>)+"
BLOCKS = 10_000
FIRST_WORDS = 4
BROADCAST_ROWS = 2_000_000
# Between passages: a change of level, an omission, or a line without letters and digits.
BREAK = r"(?m)\f|\.{3,}|\u2026|^[^\p{L}\p{N}\n]*$"
SENTENCE_END = r"[.!?]+\s+|\n"
NO_WORD = r"[^\p{L}\p{M}\p{N}]+"


def _passage_key(text: Column) -> Column:
    return F.sha2(F.lower(F.trim(F.regexp_replace(text, r"\s+", " "))), 256)


def _levels(messages: DataFrame) -> DataFrame:
    """(id, own, quoted): each message's own text, and the text of each quote level from the nearest on.

    In quoted text a form feed begins each unbroken run of lines.
    """
    def line(x: Column) -> Column:
        marks = F.regexp_extract(x, MARKS, 0)
        return F.struct(F.length(F.regexp_replace(marks, r"\s", "")).alias("level"),
                        F.when(marks == "", x).otherwise(F.regexp_replace(x, MARKS + " ?", "")).alias("text"))

    def begin(x: Column, i: Column) -> Column:
        new = (x.level > 0) & (i > 0) & (F.get("lines", i - 1).level != x.level)
        return F.struct(x.level.alias("level"), F.when(new, F.concat(F.lit("\f"), x.text)).otherwise(x.text).alias("text"))

    def level(n) -> Column:
        return F.array_join(F.transform(F.filter("lines", lambda x: x.level == n), lambda x: x.text), "\n")

    deepest = F.array_max(F.transform("lines", lambda x: x.level))
    return (messages.withColumn("lines", F.transform(F.split(F.coalesce("text", F.lit("")), "\r?\n"), line))
            .withColumn("lines", F.transform("lines", begin))
            .select("id", F.trim(F.regexp_replace(level(0), r"^\s+|\s+$", "")).alias("own"),
                    F.when(deepest > 0, F.transform(F.sequence(F.lit(1), deepest), level)).alias("quoted")))


def _latest_before(quotes: DataFrame, originals: DataFrame) -> DataFrame:
    """``quotes`` (key, id, level, missing) with ``parent``: the largest smaller id among ``originals`` (key, id) of the key.

    Ids are divided into blocks.  A window looks back within a block, and one row for each key and
    block carries the latest original on, so that a passage that very many messages quote is spread
    over many tasks.
    """
    low, high = originals.agg(F.min("id"), F.max("id")).first()
    width = max(1, ((high or 0) - (low or 0)) // BLOCKS + 1)
    quoted = originals.join(quotes.select("key").distinct(), "key", "left_semi")
    block = F.floor(F.col("id") / width).alias("block")
    rows = (quotes.select("key", "id", "level", "missing", block).withColumn("original", F.lit(None).cast("long"))
            .unionByName(quoted.select("key", "id", block, F.col("id").alias("original")), allowMissingColumns=True))
    before = Window.partitionBy("key").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (rows.groupBy("key", "block").agg(F.max("original").alias("latest"))
               .withColumn("carried", F.max("latest").over(before)).drop("latest"))
    back = Window.partitionBy("key", "block").orderBy("id").rangeBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("near", F.max("original").over(back)).where("level is not null").join(carried, ["key", "block"])
            .select("id", "level", "missing", F.coalesce("near", "carried").alias("parent")).where("parent is not null"))


def _words(text: Column) -> Column:
    return F.trim(F.regexp_replace(F.lower(text), NO_WORD, " "))


def _sentences(text: Column) -> Column:
    return F.filter(F.transform(F.split(text, SENTENCE_END), _words), lambda x: x != "")


def _passages(quotes: DataFrame) -> DataFrame:
    """(id, level, key, n, first): passages of ``quotes`` (id, level, passage), their words and a hash of the first ones.

    A run of fewer than ``FIRST_WORDS`` words is cut into its lines and sentences; ``first`` is null for these.
    """
    def parts(run: Column) -> Column:
        return F.when(F.size(F.split(_words(run), " ")) >= FIRST_WORDS, F.array(_words(run))).otherwise(_sentences(run))

    words = F.split("words", " ")
    return (quotes.select("id", "level", F.explode(F.array_distinct(F.flatten(F.transform(F.split("passage", BREAK), parts)))).alias("words"))
            .select("id", "level", F.sha2("words", 256).alias("key"), F.size(words).alias("n"),
                    F.when(F.size(words) >= FIRST_WORDS, F.xxhash64(F.slice(words, 1, FIRST_WORDS))).alias("first")))


def _holders(passages: DataFrame, parts: DataFrame) -> DataFrame:
    """(key, id): the messages whose own text holds a passage.

    Short passages must be a whole line or sentence there, since a few words occur anywhere by chance.
    Others may stand at any place: where their first words occur, as many words as they have are compared.
    """
    short = (parts.select("id", F.explode(_sentences(F.col("own"))).alias("words"))
             .where(F.size(F.split("words", " ")) < FIRST_WORDS).select(F.sha2("words", 256).alias("key"), "id"))
    wanted = store(passages.where("first is not null").select("first", "n").distinct())
    texts = parts.select("id", F.split(_words(F.col("own")), " ").alias("words")).where(F.size("words") >= FIRST_WORDS)
    starts = F.transform(F.sequence(F.lit(1), F.size("words") - (FIRST_WORDS - 1)),
                         lambda i: F.xxhash64(F.slice("words", i, FIRST_WORDS)))
    places = (texts.select("id", F.size("words").alias("size"), F.posexplode(starts).alias("at", "first"))
              .join(bounded_broadcast(wanted, BROADCAST_ROWS), "first").where("at + n <= size")
              .groupBy("id").agg(F.collect_list(F.struct("at", "n")).alias("places")))
    long = (texts.join(places, "id")
            .select(F.explode(F.transform("places", lambda p: F.sha2(F.array_join(F.slice("words", p.at + 1, p.n), " "), 256))).alias("key"), "id"))
    return short.unionByName(long).join(passages.select("key").distinct(), "key", "left_semi").distinct()


def _latest_holding(quotes: DataFrame, parts: DataFrame) -> DataFrame:
    """Parents of ``quotes`` (id, level, passage) by the passages in them, as `_latest_before` gives them.

    ``missing`` counts the quoted words that the parent was not asked to hold: none if one message has
    all passages.  Where no message has all that are found, each passage alone can name a parent.
    """
    passages = store(_passages(quotes))
    holders = store(_holders(passages, parts))
    times = holders.groupBy("key").agg(F.count(F.lit(1)).alias("times"))
    total = passages.groupBy("id", "level").agg(F.sum("n").alias("total"))
    found = store(passages.join(times, "key").join(total, ["id", "level"]))
    alone = found.select("key", "id", "level", (F.col("total") - F.col("n")).alias("missing"))
    sets = store(found.groupBy("id", "level", "total").agg(F.sum("n").alias("n"), F.sort_array(F.collect_list(F.struct("times", "key"))).alias("all"))
                 .where(F.size("all") > 1).withColumn("all", F.col("all.key"))
                 .select(F.sha2(F.array_join("all", " "), 256).alias("key"), "id", "level", (F.col("total") - F.col("n")).alias("missing"), "all"))
    # Each different set starts from the holders of its rarest passage.
    each = sets.groupBy("key").agg(F.first("all").alias("all")).select(F.col("key").alias("set"), "all", F.col("all")[0].alias("key"))
    together = (each.join(holders, "key").select("set", "id", F.size("all").alias("size"), F.explode("all").alias("key"))
                .join(holders, ["key", "id"], "left_semi").groupBy("set", "id", "size").count().where("count = size")
                .select(F.col("set").alias("key"), "id"))
    return _latest_before(alone.unionByName(sets.drop("all")), store(holders.unionByName(together)))


def link_quotations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text") -> DataFrame:
    """One row per message: id, ``conversation_id``, ``parent_id``, ``depth``, ``quote_level`` and ``text``.

    Ids grow with time.  ``conversation_id`` is the id of the message that began it, and ``depth``
    counts the replies since; ordered by both and the id, the rows read as conversations.
    ``quote_level`` says which quote level named the parent: the latest earlier message that the level
    quotes whole, or else the latest that holds its passages.  A message whose quotes match nothing
    earlier, that quotes nothing, or that is null (its text is then empty) begins a conversation.
    Rows that repeat an id are taken as one message with the smallest text.
    """
    messages = (messages.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
                .groupBy("id").agg(F.min("text").alias("text")))
    parts = store(_levels(messages))
    originals = parts.where("own != ''").select(_passage_key(F.col("own")).alias("key"), "id")
    quotes = (parts.select("id", F.posexplode("quoted").alias("at", "passage")).where("trim(passage) != ''")
              .select("id", (F.col("at") + 1).alias("level"), "passage"))
    whole = quotes.select(_passage_key(F.col("passage")).alias("key"), "id", "level", F.lit(0).cast("long").alias("missing"))
    links = store(_latest_before(whole, originals))
    # Levels nearer than the first that is a whole message may quote a part of one.
    nearest = links.groupBy("id").agg(F.min("level").alias("whole"))
    partial = store(quotes.join(nearest, "id", "left").where("whole is null or level < whole").select("id", "level", "passage"))
    if not partial.isEmpty():
        links = links.unionByName(_latest_holding(partial, parts))
    nearest = (links.groupBy("id").agg(F.min(F.struct("level", "missing", (-F.col("parent")).alias("before"))).alias("link"))
               .select("id", "link.level", (-F.col("link.before")).alias("parent")))
    found = store(parts.join(nearest, "id", "left").select("id", "own", "level", "parent"))
    # Each pass doubles the number of replies that a message has followed back; those at their beginning rest.
    trail = store(found.select("id", F.coalesce("parent", "id").alias("top"), F.col("parent").isNotNull().cast("long").alias("depth"),
                               F.col("parent").isNotNull().alias("open")))
    while not trail.where("open").isEmpty():
        onward = trail.select(F.col("id").alias("top"), F.col("top").alias("above"), F.col("depth").alias("more"), F.col("open").alias("further"))
        moved = (trail.where("open").join(onward, "top")
                 .select("id", F.col("above").alias("top"), (F.col("depth") + F.col("more")).alias("depth"), F.col("further").alias("open")))
        trail = store(trail.where("not open").unionByName(moved))
    return (found.join(trail, "id")
            .select(F.col("id").alias(id_col), F.col("top").alias("conversation_id"), F.col("parent").alias("parent_id"),
                    "depth", F.col("level").alias("quote_level"), F.col("own").alias("text")))
