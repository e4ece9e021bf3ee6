"""Groups near copies by SimHash fingerprints of word shingles."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textrating.llm.common import ROW_HASH, ROW_ID, keyed, stored
from textrating.llm.components import connected_components
from textrating.llm.vantage_trees import near_links

SHINGLE_WORDS = 3
MOST_BITS = 3
SEED = 42
PIECE = 1 << 16


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if it is set in over half of the hashes of the text's word shingles.

    Words lie between ASCII white space, A-Z count as lower case, shingles are joined by one
    space and repeats count. A text with fewer words is one shingle; no words give zero.
    """
    tokens = text.lower().split()
    if not tokens:
        return 0
    shingles = zip(*[tokens[k:] for k in range(size)]) if len(tokens) >= size else [tokens]
    digest = partial(xxhash.xxh64_intdigest, seed=SEED)
    hashes = np.fromiter(map(digest, map(b" ".join, shingles)), np.uint64, max(1, len(tokens) - size + 1))
    counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), PIECE):
        part = hashes[start:start + PIECE]
        counts += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(counts * 2 > len(hashes), bitorder="little")
    return int(bits.view(np.uint64)[0])


def fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """Row key and fingerprint (as a signed long) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(x.as_buffer().to_pybytes() if x.is_valid else b"", size) for x in batch.column(2)], np.uint64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(prints.view(np.int64))], [ROW_ID, ROW_HASH, "print"])

    texts = keyed(docs).select(ROW_ID, ROW_HASH, F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, f"{ROW_ID} long, {ROW_HASH} long, print long")


def near_copy_groups(docs: DataFrame, size: int = SHINGLE_WORDS, most: int = MOST_BITS) -> DataFrame:
    """Row key, fingerprint and the smallest document id reachable over links of few bits.

    Documents with one fingerprint count as one node, so exact copies never make pairs. A
    null or empty text has fingerprint zero and links like any other.
    """
    prints = stored(fingerprints(docs.select("doc_id", "text"), size), "fingerprints")
    nodes = stored(prints.groupBy("print").agg(F.min(ROW_ID).alias("first")), "distinct-fingerprints")
    roots = connected_components(near_links(nodes.select("print"), most)).withColumnRenamed("node", "print")
    owned = nodes.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    groups = owned.join(owned.groupBy("root").agg(F.min("first").alias("component")), "root").select("print", "component")
    return prints.join(stored(groups, "groups"), "print")


def drop_near_copies(docs: DataFrame, size: int = SHINGLE_WORDS, most: int = MOST_BITS) -> DataFrame:
    """Documents without near copies: of each group only the one with the smallest id stays.

    Where several rows of a group have that id, one of them stays. Columns pass through.
    """
    groups = near_copy_groups(docs, size, most).groupBy("component")
    first = groups.agg(F.min(F.struct(ROW_ID, ROW_HASH)).alias("first")).select("first.*")
    return keyed(docs).join(first, [ROW_ID, ROW_HASH], "left_semi").dropDuplicates([ROW_ID, ROW_HASH]).drop(ROW_ID, ROW_HASH)


def near_copies_report(docs: DataFrame) -> DataFrame:
    """Per document its fingerprint in hex and the smallest id of its group."""
    null_id = F.lit(-(2**63))
    return near_copy_groups(docs).select(
        F.nullif(ROW_ID, null_id).alias("doc_id"), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"),
        F.nullif("component", null_id).alias("component_id"))
