"""Mixes sources to target weights by a low-discrepancy schedule of equal blocks.

Each source's documents are shuffled and laid end to end, and the words are cut into
blocks of equal length. The schedule has one slot for each block that the mix takes. Slot
i has the point i * g mod n, where g is close to n / golden ratio and prime to n, so the
points fill 0..n-1 evenly and hit each just once; cumulative block counts map a point to
its source. Slots are ranked per source, and the rank says which block goes there.
"""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textrating.llm.common import ROW_HASH, ROW_ID, SPACES, keyed, let, stored

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_REPEATS = 2
BLOCK_WORDS = 512

#: The places between a word and the white space before the next word.
WORD_ENDS = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D]++[^\x20\x09-\x0D])"

#: What tells documents apart; ``_row_copy`` numbers the rows that repeat both id and text.
KEY = [ROW_ID, ROW_HASH, "_row_copy"]


def _copy_number() -> Column:
    return F.row_number().over(Window.partitionBy(ROW_ID, ROW_HASH).orderBy("source"))


def word_count(text: Column) -> Column:
    return F.size(F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACES), "")).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, most: int = MOST_REPEATS) -> DataFrame:
    """Words to take from each source: by weight, at most ``most`` times its size.

    What a source can't give goes to the others by weight. Sources in order of their names
    (null last) take the weights in turn.
    """
    everything = Window.partitionBy()
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    named = sources.withColumn("source_no", F.row_number().over(everything.orderBy(F.col("source").asc_nulls_last())) - 1)
    weighed = named.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), F.col("source_no") % len(weights) + 1))
    first_full = everything.orderBy(most * F.col("source_size") / F.col("weight"), "source_no")
    before, after = first_full.rowsBetween(Window.unboundedPreceding, -1), first_full.rowsBetween(0, Window.unboundedFollowing)
    level = (share * F.sum("source_size").over(everything) - F.coalesce(F.sum(most * F.col("source_size")).over(before), F.lit(0))) \
        / F.sum("weight").over(after)
    return weighed.withColumn("level", level).withColumn(
        "full", most * F.col("source_size") <= F.col("level") * F.col("weight")).withColumn(
        "target", F.when(F.col("full"), most * F.col("source_size").cast("double")).otherwise(
            F.col("weight") * F.max(F.when(~F.col("full"), F.col("level"))).over(everything))
    ).select("source_no", "source", "source_size", "target")


def _before(rows: DataFrame, group: str, part: str, order: list, amount: Column) -> DataFrame:
    """Adds ``before``: the sum of ``amount`` over earlier rows of the group, by part and order.

    Each part is summed by a task of its own, so a large group is spread over many tasks.
    """
    parts = rows.groupBy(group, part).agg(F.sum(amount).alias("_part")).select(
        group, part, F.coalesce(F.sum("_part").over(
            Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_base"))
    within = Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("_within", F.coalesce(F.sum(amount).over(within), F.lit(0))).join(parts, [group, part]).withColumn(
        "before", F.col("_base") + F.col("_within")).drop("_base", "_within")


def _schedule(sources: DataFrame, block: int) -> DataFrame:
    """A row for each slot: source, pass over the source, block, and the words taken from it."""
    per_pass = F.ceil(F.col("source_size") / block)
    whole = F.floor(F.col("words") / F.col("source_size"))
    planned = sources.where("source_size > 0").withColumn("words", F.round("target").cast("long")).withColumns({
        "per_pass": per_pass, "slots": whole * per_pass + F.ceil((F.col("words") - whole * F.col("source_size")) / block)})
    planned = planned.withColumn("first", F.sum("slots").over(Window.partitionBy().orderBy("source_no")) - F.col("slots"))
    n = planned.agg(F.sum("slots")).first()[0] or 0
    step = next((g for g in range(max(1, round(n * 0.6180339887498949)), n + 1) if gcd(g, n) == 1), 1)
    inverse = pow(step, -1, n) if n > 1 else 0
    long, tasks = 4096, int(sources.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    points = planned.where("slots > 0").withColumn("chunk", F.explode(F.sequence(F.lit(0), F.floor((F.col("slots") - 1) / long)))) \
        .repartition(tasks, "source_no", "chunk").withColumn("k", F.explode(F.sequence(
            F.col("chunk") * long, F.least(F.col("chunk") * long + long, F.col("slots")) - 1)))
    slots = points.withColumn("slot", ((F.col("first") + F.col("k")).cast("decimal(38,0)") * F.lit(inverse).cast("decimal(19,0)") % F.lit(max(n, 1))).cast("long"))
    # Spark takes exploded rows for as few as they were; stored, they are never broadcast by mistake.
    slots = stored(slots.select("source_no", "source_size", "words", "per_pass", "slot"), "slots")
    ranked = _before(slots.withColumn("part", F.floor(F.col("slot") / 65536)), "source_no", "part", ["slot"], F.lit(1))
    start = F.floor(F.col("before") / F.col("per_pass")) * F.col("source_size") + F.col("before") % F.col("per_pass") * block
    return ranked.select("source_no", "slot", (F.col("before") % F.col("per_pass")).alias("block"),
                         F.least(F.lit(block), F.col("words") - start).alias("most"))


def mix_sources(docs: DataFrame, weights: tuple = WEIGHTS, share: float = SHARE, most: int = MOST_REPEATS,
                block: int = BLOCK_WORDS, seed: int = 0) -> tuple[DataFrame, DataFrame]:
    """The mix as (documents, pieces).

    ``documents`` has the key of each row, its ``size`` in words and its source's size and
    target. ``pieces`` lists what the mix holds: in ``slot`` order, ``n_words`` words of a
    document from word ``first_word`` on. Null or empty texts have no words and no pieces,
    a null source is a source, and rows that repeat id and text are documents of their own. The shuffle depends on ids, texts and ``seed`` alone, so reruns agree.
    """
    counted = keyed(docs).select(ROW_ID, ROW_HASH, "source", word_count(F.col("text")).alias("size"))
    sizes = stored(counted.withColumn("_row_copy", _copy_number()), "sizes")
    sources = stored(source_targets(sizes, weights, share, most), "sources")
    owned = sizes.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source"))).select(
        *KEY, "size", "source_no", "source_size", "target")
    mixed = F.xxhash64(F.lit(seed), ROW_ID, ROW_HASH)
    laid = _before(owned.where("size > 0").withColumns({"mixed": mixed, "part": F.shiftrightunsigned(mixed, 52)}),
                   "source_no", "part", ["mixed", *KEY], F.col("size"))
    cut = laid.withColumn("block", F.explode(F.sequence(
        F.floor(F.col("before") / block), F.floor((F.col("before") + F.col("size") - 1) / block))))
    start = F.greatest(F.col("before"), F.col("block") * block)
    held = cut.select("source_no", "block", *KEY, (start - F.col("before")).alias("first_word"),
                      (start - F.col("block") * block).alias("at"),
                      (F.least(F.col("before") + F.col("size"), F.col("block") * block + block) - start).alias("n"))
    pieces = held.join(_schedule(sources, block), ["source_no", "block"]).withColumn(
        "n_words", F.least(F.col("n"), F.col("most") - F.col("at"))).where("n_words > 0")
    return owned, pieces.select("slot", "at", *KEY, "first_word", "n_words")


def words_taken(docs: DataFrame, **options) -> DataFrame:
    """Per document: key, words, its source's words and target, words that the mix takes, and its first slot."""
    owned, pieces = mix_sources(docs.select("doc_id", "text", "source"), **options)
    taken = pieces.groupBy(*KEY).agg(F.sum("n_words").alias("taken"), F.min("slot").alias("first_slot"))
    return owned.join(taken, KEY, "left").select(
        *KEY, "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_slot")


def mixed_corpus(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: a row for each piece, with its own part of the text.

    ``slot`` and ``slot_word`` give the order of the pieces; ``first_word`` and ``n_words`` say
    which words of the document they hold. White space stays before the word that follows it,
    so a document's pieces joined in order give back its text. Other columns are the document's.
    """
    _, pieces = mix_sources(docs.select("doc_id", "text", "source"), **options)
    place = ["slot", "slot_word", "first_word", "n_words"]
    taken = pieces.withColumnRenamed("at", "slot_word").groupBy(*KEY).agg(F.collect_list(F.struct(*place)).alias("_row_pieces"))
    kept = docs.drop(*place)

    def cut(parts: Column) -> Column:
        return F.transform("_row_pieces", lambda x: F.struct(*[x[name].alias(name) for name in place], F.array_join(
            F.slice(parts, (x["first_word"] + 1).cast("int"), x["n_words"].cast("int")), "").alias("text")))

    found = keyed(kept).withColumn("_row_copy", _copy_number()).join(taken, KEY)
    rows = found.withColumn("_row_piece", F.explode(let(F.split("text", WORD_ENDS), cut)))
    return rows.select(*[F.col("_row_piece.text") if name == "text" else F.col(name) for name in kept.columns],
                       *[F.col(f"_row_piece.{name}") for name in place])


def mixing_report(docs: DataFrame) -> DataFrame:
    """Per document its size, its source's size and target, and the words that the mix takes."""
    return words_taken(docs).select(
        F.nullif(ROW_ID, F.lit(-(2**63))).alias("doc_id"), "size", "source_size", "target", "taken")
