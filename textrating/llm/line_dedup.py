"""Removes later copies of line runs that occur more than once in a corpus.

Every line becomes a number, and the suffixes of each document's line sequence are grouped
by prefix doubling, the way a suffix array is built: suffixes that agree on their first k
lines share a name, and the names of two neighbouring k-line pieces give the name for 2k
lines. A name is the first place where its lines occur, so the suffixes with one name form
an interval of the suffix array. Suffixes without a partner leave; doubling goes on until
none is left.

That tells every longest common prefix up to a factor of two. Halving steps then settle its
length: each suffix tries to lengthen its prefix by half as many lines as before. Only
suffixes whose interval has different lines in front take part, as all others lie inside a
longer run. What remains are the maximal runs that an earlier place has too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textrating.llm.common import ROW_HASH, ROW_ID, SPACES, keyed, let, stored

KEY = [ROW_ID, ROW_HASH]


def _filled(lines: Column) -> Column:
    """Numbers of the lines that hold a word."""
    return F.filter(F.sequence(F.lit(0), F.size(lines) - 1),
                    lambda i: F.length(F.translate(F.get(lines, i), " \t\x0b\x0c\r", "")) > 0)


def _line_rows(docs: DataFrame, min_words: int) -> DataFrame:
    """A row for each line with a word: document, place, 128 bits of hash, and whether it is long."""
    lines = F.split(F.coalesce(F.col("text"), F.lit("")), "\n")
    filled = F.filter(lines, lambda x: F.length(F.translate(x, " \t\x0b\x0c\r", "")) > 0)
    rows = docs.select(*KEY, F.posexplode(filled).alias("place", "line"))
    return rows.select(
        *KEY, "place", F.xxhash64("line").alias("a"), F.xxhash64(F.lit("line"), F.col("line")).alias("b"),
        (F.size(F.split(F.trim("line"), SPACES)) >= min_words).alias("long"))


def _own() -> Column:
    return F.struct(*KEY, "place")


def _first_places(rows: DataFrame, by: list[str], name: str) -> DataFrame:
    """The first place of every ``by`` that occurs more than once.

    The result is stored: a join of two plain shuffles lets Spark split a line that stands
    in a large share of all documents over many tasks.
    """
    return stored(rows.groupBy(*by).agg(F.min(_own()).alias(name), F.count("*").alias("n")).where("n > 1").drop("n"), "first-places")


def _repeated_lines(docs: DataFrame, min_words: int) -> DataFrame:
    """Lines that occur more than once, each with the first such place as ``name``."""
    rows = stored(_line_rows(docs, min_words), "lines")
    return stored(rows.join(_first_places(rows, ["a", "b"], "name"), ["a", "b"]).drop("a", "b"), "repeated-lines")


def _doubled(names: DataFrame, length: int) -> DataFrame:
    """Adds ``before``, which tells the lines in front apart, and ``longer``, the name for twice the length."""
    in_order = Window.partitionBy(*KEY).orderBy("place")
    alone = F.struct(*KEY, (-1 - F.col("place")).alias("place"))  # equals no name
    pairs = stored(names.withColumns({
        "next": F.when(F.lead("place", length).over(in_order) == F.col("place") + length, F.lead("name", length).over(in_order)),
        "before": F.when(F.lag("place").over(in_order) == F.col("place") - 1, F.lag("name").over(in_order)).otherwise(alone),
    }), "run-pairs")
    longer = _first_places(pairs.where("next is not null"), ["name", "next"], "longer")
    return stored(pairs.join(longer, ["name", "next"], "left").drop("next"), "doubled-runs")


def _ending(doubled: DataFrame, length: int) -> DataFrame:
    """Suffixes whose common prefix with an earlier place ends before twice the length.

    Where all of an interval's suffixes have the same line in front, they are left out.
    """
    rows = doubled.where(F.col("longer").isNull() | (F.col("longer") == _own()))
    varied = rows.groupBy("name").agg(F.min("before").alias("x"), F.max("before").alias("y")).where("x <> y").select("name")
    return rows.join(stored(varied, "interval-names"), "name", "left_semi").select(*KEY, "place", "name", F.lit(length).alias("n_lines"))


def _lengthened(rows: DataFrame, names: DataFrame, step: int) -> DataFrame:
    """Lengthens common prefixes by ``step`` lines where an earlier place has those lines too.

    The first place of a longer run stays in its shorter one as well, since other suffixes
    may share no more than that with it.
    """
    ahead = names.select(*KEY, F.col("place").alias("at"), F.col("name").alias("next"))
    tried = stored(rows.withColumn("at", F.col("place") + F.col("n_lines")).join(ahead, [*KEY, "at"], "left").drop("at"), "tried-runs")
    by = ["name", "n_lines", "next"]
    found = tried.join(_first_places(tried.where("next is not null"), by, "longer"), by, "left")
    short, long = F.struct("name", "n_lines"), F.struct(F.col("longer").alias("name"), (F.col("n_lines") + step).alias("n_lines"))
    states = F.when(F.col("longer").isNull(), F.array(short)).when(F.col("longer") == _own(), F.array(short, long)).otherwise(F.array(long))
    return stored(found.select(*KEY, "place", F.explode(states).alias("state")).select(*KEY, "place", "state.*"), "lengthened-runs")


def _maximal_runs(lines: DataFrame, min_lines: int) -> DataFrame:
    """Maximal runs of at least ``min_lines`` lines that an earlier place (``name``) has too."""
    # Repeated rows are one document. The first window needs no further shuffle after this one.
    levels = [lines.repartition(*KEY).groupBy(*KEY, "place").agg(F.min("name").alias("name"))]
    ending: list[DataFrame | None] = []
    while True:
        length = 1 << len(ending)
        doubled = _doubled(levels[-1], length)
        ending.append(_ending(doubled, length) if 2 * length > min_lines else None)
        names = doubled.where("longer is not null").select(*KEY, "place", F.col("longer").alias("name"))
        if names.isEmpty():
            break
        levels.append(names)
    runs = ending.pop()
    if runs is None:  # no run is as long as asked for
        return levels[0].withColumn("n_lines", F.lit(0)).where("false")
    while ending:
        shorter = ending.pop()
        runs = _lengthened(runs, levels[len(ending)], 1 << len(ending))
        runs = runs if shorter is None else runs.unionByName(shorter)
    before = Window.partitionBy(*KEY).orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    end = F.col("place") + F.col("n_lines")
    return runs.where((F.col("name") < _own()) & (F.col("n_lines") >= min_lines)).withColumn("reached", F.max(end).over(before)).where(
        F.col("reached").isNull() | (end > F.col("reached"))).drop("reached")


def find_repeated_runs(docs: DataFrame, min_lines: int = 2) -> DataFrame:
    """Every maximal run of lines that also starts at an earlier place.

    Returns doc_id, line (number among the document's lines with a word, from 0), n_lines,
    and first_doc_id and first_line, the first place where the whole run occurs. Maximal
    means that no longer such run contains it. Earlier means a smaller doc_id (null first)
    or an earlier line. Copies may overlap. Rows that repeat id and text are one document.
    """
    def shown(row_id: Column) -> Column:
        return F.when(row_id != -(2**63), row_id)

    runs = _maximal_runs(_repeated_lines(keyed(docs).select(*KEY, "text"), 1), min_lines)
    return runs.select(shown(F.col(ROW_ID)).alias("doc_id"), F.col("place").alias("line"), "n_lines",
                       shown(F.col(f"name.{ROW_ID}")).alias("first_doc_id"), F.col("name.place").alias("first_line"))


def repeated_places(docs: DataFrame, min_lines: int = 2, min_words: int = 10) -> DataFrame:
    """Places (document, number of the line) that later copies of repeated runs cover."""
    lines = _repeated_lines(docs, min_words)
    runs = _maximal_runs(lines, min_lines)
    return lines.where((F.col("name") < _own()) & F.col("long")).select(*KEY, "place").union(
        runs.select(*KEY, F.explode(F.sequence("place", F.col("place") + F.col("n_lines") - 1)).alias("place")))


def _rewritten(docs: DataFrame, min_lines: int, min_words: int) -> DataFrame:
    """Documents with ``_row_new``: the text without repeated lines, its lines with a word, and how many went."""
    documents = keyed(docs)
    removed = repeated_places(documents.select(*KEY, "text"), min_lines, min_words).groupBy(*KEY).agg(
        F.collect_set("place").alias("_row_removed"))

    def rebuilt(lines: Column) -> Column:
        def kept(filled: Column) -> Column:
            gone = F.transform(F.col("_row_removed"), lambda place: F.get(filled, place))
            left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
            return F.when(F.size(filled) == F.size("_row_removed"), F.lit("")).otherwise(
                F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n"))

        return F.struct(
            F.when(F.col("_row_removed").isNull(), F.col("text")).otherwise(let(_filled(lines), kept)).alias("text"),
            F.size(_filled(lines)).cast("long").alias("n_lines"), F.coalesce(F.size("_row_removed"), F.lit(0)).cast("long").alias("n_removed"))

    return documents.join(removed, KEY, "left").withColumn("_row_new", let(F.split(F.coalesce("text", F.lit("")), "\n"), rebuilt)).drop(*KEY, "_row_removed")


def drop_repeated_lines(docs: DataFrame, min_lines: int = 2, min_words: int = 10) -> DataFrame:
    """Documents without the later copies of repeated line runs.

    A run counts if it has ``min_lines`` lines, or one line of ``min_words`` words. The
    first copy, by ``doc_id`` (null first) and place in the text, stays. Lines without a
    word never count, and stay unless nothing else is left; then the text is empty. A null
    text stays null. Rows that repeat both id and text count as one document. Adds
    ``n_lines`` (lines with a word) and ``n_removed``; other columns pass through.
    """
    return _rewritten(docs, min_lines, min_words).withColumns({x: F.col(f"_row_new.{x}") for x in ("text", "n_lines", "n_removed")}).drop("_row_new")


def without_repeated_lines(docs: DataFrame, min_lines: int = 2, min_words: int = 10) -> DataFrame:
    """As ``drop_repeated_lines``, with the columns of ``docs`` alone; only ``text`` changes."""
    return _rewritten(docs, min_lines, min_words).withColumn("text", F.col("_row_new.text")).select(*docs.columns)
