"""Finds personal data by fixed patterns, then by contexts learnt from what those found.

The fixed patterns give seed entities. The words next to seeds become lexical patterns,
and each pattern is scored against all other places where its word occurs in the corpus,
so that a common word gains nothing from standing next to a few seeds. Patterns and
candidates form a graph; scores pass from entities to patterns and back for a few rounds.
Candidates that good patterns support become entities too, and the words next to those make
new patterns in the next round. Candidates are words that hold a digit, numbers written in
groups, and words shaped like an address, as in name(at)host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from textrating.llm.common import ROW_HASH, ROW_ID, keyed, let, stored, words

KEY = [ROW_ID, ROW_HASH]

#: Kinds in the order in which spans with one start are listed. Possessive repeats and
#: look-behinds keep the search linear on long runs; the matches are those of the plain
#: patterns.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
#: What may turn out to be personal data by its context: two to eight groups of digits, an address, or a word with a digit.
_GROUP = r"\(?[0-9][0-9()./-]*+(?![^\x20\x09-\x0D,;:!?])"
_AT = r"(?:@|[(\[{][Aa][Tt][)\]}])"
TOKEN = (r"(?<![^\x20\x09-\x0D])(?:" + _GROUP + r"(?:\x20" + _GROUP + r"){1,7}+"
         r"|(?:(?!" + _AT + r")[^\x20\x09-\x0D])++" + _AT + r"[^\x20\x09-\x0D]++"
         r"|[^0-9\x20\x09-\x0D]*+[0-9][^\x20\x09-\x0D]*+)")
KINDS = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}

CONTEXT_CHARS = 80
MIN_SEEDS = 3
MIN_PATTERN_SCORE = 0.5
MIN_ENTITY_SCORE = 0.5
MIN_LENGTH = 6
ROUNDS = 3


def _luhn(digits: Column) -> Column:
    """Whether a string of digits has a valid check digit."""
    last_first = F.split(F.reverse(digits), "")
    doubled = F.transform(last_first, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
        d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def _valid(kind: Column, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    n = F.length(digits)
    parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
    small = F.forall(parts, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))
    return (F.when(kind == "ip", small)
            .when(kind == "card", F.when(n.between(12, 19), _luhn(digits)).otherwise(False))
            .when(kind == "phone", n.between(9, 15)).otherwise(True))


def _matches(kind: str, text: Column, pattern: str) -> Column:
    """Matches of one kind with the text between them, in order."""
    def joined(gaps: Column) -> Column:
        found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
        return let(found, lambda values: F.transform(values, lambda value, i: F.struct(
            F.lit(kind).alias("kind"), i.alias("i"), value.alias("value"), F.length(F.get(gaps, i)).alias("gap"),
            F.right(F.get(gaps, i), F.lit(CONTEXT_CHARS)).alias("left"),
            F.left(F.get(gaps, i + 1), F.lit(CONTEXT_CHARS)).alias("right"))))

    return let(F.split(text, pattern, -1), joined)


def find_matches(docs: DataFrame) -> DataFrame:
    """Every match of the fixed patterns and every candidate, with its place and neighbours."""
    from pyspark.sql import Window

    none = F.array().cast("array<struct<kind:string,i:int,value:string,gap:int,left:string,right:string>>")
    text = F.col("text")
    marks = {"email": text.contains("@"), "ip": text.rlike(r"[0-9]\.[0-9]"), "phone": text.rlike(r"\+[0-9]"),
             "card": text.rlike(r"[0-9][ -]?[0-9][ -]?[0-9]"), "token": F.lit(True)}
    found = [F.when(marks[kind], _matches(kind, text, pattern)).otherwise(none)
             for kind, pattern in (KINDS | {"token": TOKEN}).items()]
    rows = docs.where(text.rlike("[0-9]|" + _AT)).select(*KEY, F.explode(F.concat(*found)).alias("m")).select(*KEY, "m.*")
    until = Window.partitionBy(*KEY, "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.length("value")).over(until)
    return rows.withColumn("end", end).withColumn("start", F.col("end") - F.length("value")).where(
        _valid(F.col("kind"), F.col("value"))).select(
        *KEY, "kind", "value", "start", "end",
        F.lower(F.element_at(F.concat(F.array(F.lit("")), words(F.col("left"))), -1)).alias("before"),
        F.lower(F.get(F.concat(words(F.col("right")), F.array(F.lit(""))), F.lit(0))).alias("after"))


def _discovered(docs: DataFrame, matches: DataFrame) -> DataFrame:
    """Tokens outside all seeds that high-confidence patterns support, with the pattern's kind."""
    seeds, tokens = matches.where("kind <> 'token'"), matches.where("kind = 'token'")
    outside = tokens.where(F.length("value") >= MIN_LENGTH).alias("t").join(
        seeds.select(*KEY, F.col("start").alias("s"), F.col("end").alias("e")).alias("x"),
        [*[F.col(f"t.{k}") == F.col(f"x.{k}") for k in KEY], F.col("s") < F.col("end"), F.col("start") < F.col("e")], "left_anti")

    def edges(rows: DataFrame) -> DataFrame:
        sides = F.explode(F.array(*[F.struct(F.lit(side).alias("side"), F.col(side).alias("word")) for side in ("before", "after")]))
        return rows.withColumn("p", sides).select("kind", "value", "p.side", "p.word").where("word <> ''")

    # Only words beside enough different values can ever become patterns.
    near = stored(edges(seeds).union(edges(outside.drop("kind").withColumn("kind", F.lit("")).select(seeds.columns))).groupBy(
        "kind", "side", "word", "value").agg(F.count("*").alias("times")), "contexts")
    common = stored(near.groupBy("side", "word").agg(F.count_distinct("value").alias("values")).where(F.col("values") >= MIN_SEEDS), "common-contexts")
    uses = stored(docs.select(F.explode(words(F.lower("text"))).alias("word")).join(
        common.select("word").distinct(), "word", "left_semi").groupBy("word").agg(F.count("*").alias("uses")), "context-uses")
    graph = stored(near.join(common.drop("values"), ["side", "word"]).join(uses, "word"), "pattern-graph")
    known, unknown = graph.where("kind <> ''").withColumn("belief", F.lit(1.0)), graph.where("kind = ''").drop("kind")
    believed = known
    for _ in range(ROUNDS):
        patterns = believed.groupBy("kind", "side", "word").agg(
            F.sum(F.col("times") * F.col("belief")).alias("hits"), F.count_distinct("value").alias("values"), F.first("uses").alias("uses"))
        good = patterns.withColumn("score", F.col("hits") / F.greatest("uses", "hits")).where(
            (F.col("values") >= MIN_SEEDS) & (F.col("score") >= MIN_PATTERN_SCORE)).select("kind", "side", "word", "score")
        doubt = F.exp(F.sum(F.log(F.greatest(1 - F.col("score"), F.lit(1e-9)))))
        entities = stored(unknown.join(good, ["side", "word"]).groupBy("kind", "value").agg((1 - doubt).alias("belief")).where(
            F.col("belief") >= MIN_ENTITY_SCORE), "entities")
        believed = known.unionByName(unknown.join(entities, "value"))
    best = entities.groupBy("value").agg(F.max_by("kind", F.struct("belief", "kind")).alias("kind"))
    return outside.drop("kind").join(best, "value").select(*KEY, "kind", "start", "end", F.lit(False).alias("base"))


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data: row key, kind, start, end (code points, end exclusive), base.

    ``base`` marks spans of the fixed patterns. A null or empty text has none. Rows that
    repeat id and text count as one document.
    """
    documents = keyed(docs).select(*KEY, F.coalesce("text", F.lit("")).alias("text"))
    matches = stored(find_matches(documents).dropDuplicates([*KEY, "kind", "start"]), "matches")
    base = matches.where("kind <> 'token'").select(*KEY, "kind", "start", "end", F.lit(True).alias("base"))
    return base.union(_discovered(documents, matches))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document the number of base spans by kind, their digest, and all spans as text."""
    order = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kind"))
    shown = F.concat_ws(":", "kind", F.col("start").cast("string"), F.col("end").cast("string"))
    spans = find_personal_data(docs).groupBy(*KEY).agg(
        *[F.count_if(F.col("base") & (F.col("kind") == k)).alias(f"n_{k}") for k in KINDS],
        F.array_sort(F.collect_list(F.struct("start", order.alias("order"), "base", shown.alias("shown")))).alias("all"))

    def listed(some: Column) -> Column:
        return F.array_join(F.transform(some, lambda x: x["shown"]), ",")

    every = F.coalesce("all", F.array().cast("array<struct<start:bigint,order:bigint,base:boolean,shown:string>>"))
    return keyed(docs.select("doc_id", "text")).drop("text").join(spans, KEY, "left").select(
        "doc_id", *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in KINDS],
        F.sha2(listed(F.filter(every, lambda x: x["base"])).cast("binary"), 256).alias("base_sha256"),
        listed(every).alias("spans"))
