"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each set when it is set in over half of the hashes of the text's
word shingles.  Texts are linked when their fingerprints differ in few bits; a document's
component is everything it reaches over links.

Links are found with an inverted index over byte positions.  When at most ``max_bits`` bits
differ, at least ``8 - max_bits`` of the eight bytes agree in place.  Single bytes occur in
too many fingerprints, so each posting list is keyed by that many positions together.  Two
fingerprints meeting in a list have their agreeing bytes tallied and their differing bits
counted inside the join; the tally also leaves a pair only to the first list it shares, so
every link appears once.  Equal fingerprints are joined to one before, so copies make no pairs.

A null text counts as empty and has fingerprint zero.  Every row gets a result, also
repeated ones.  A row without a ``doc_id`` has the component of equal fingerprints, if any.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from riskframe.llm.batches import pieces
from riskframe.llm.components import connected_components
from riskframe.session import ship_to_workers, work_path

SEED = 42
BYTES = 8


def fingerprint(text: str | None, words: int) -> int:
    """SimHash of the text's shingles of so many words, as a signed 64-bit number."""
    found = (text or "").encode().lower().split()  # lowers A-Z and splits at ASCII white space only
    if not found:
        return 0
    joined = b" ".join(found)
    if len(found) <= words:
        hashes, n = xxh64_digest(joined, SEED), 1
    else:
        ends = list(accumulate(map(len, found), lambda end, size: end + 1 + size))
        starts = [0, *(end + 1 for end in ends[:-words])]
        hashes = b"".join([xxh64_digest(joined[a:b], SEED) for a, b in zip(starts, ends[words - 1:])])
        n = len(starts)
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(n, BYTES), axis=1)
    votes = bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > n).tobytes(), "big", signed=True)


def fingerprint_documents(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id`` and ``print`` (a signed long) of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            prints = [fingerprint(t, words) for t in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints, pa.int64())], ["doc_id", "print"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, print long")


def signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def agreeing_bytes(difference: Column) -> Column:
    return sum(((F.shiftright(difference, 8 * p).bitwiseAND(F.lit(255))) == 0).cast("int") for p in range(BYTES))


def linked_prints(prints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs of the nodes of ``prints`` (``node``, ``print``, all different) that are linked."""
    least = BYTES - max_bits
    lists = list(combinations(range(BYTES), least))
    masks = [signed(sum(255 << 8 * p for p in at)) for at in lists]
    # bytes above a list's last position, set so that they never count as agreeing
    above = [signed(sum(255 << 8 * p for p in range(max(at) + 1, BYTES))) for at in lists]
    index = prints.select("node", "print", F.posexplode(F.transform(
        F.array(*map(F.lit, masks)), lambda mask: F.col("print").bitwiseAND(mask))).alias("list", "bytes"))
    # the lists have many entries for every node, which size estimates overlook: never broadcast them
    left, right = index.alias("l"), index.hint("merge").alias("r")
    difference = F.col("l.print").bitwiseXOR(F.col("r.print"))
    first_shared = agreeing_bytes(difference.bitwiseOR(F.get(F.array(*map(F.lit, above)), F.col("l.list")))) == least
    return left.join(right, (F.col("l.list") == F.col("r.list")) & (F.col("l.bytes") == F.col("r.bytes"))
                     & (F.col("l.print") < F.col("r.print")) & (F.bit_count(difference) <= max_bits) & first_shared
                     ).select(F.col("l.node").alias("node"), F.col("r.node").alias("to"))


def near_duplicates(docs: DataFrame, words: int = 4, max_bits: int = 4) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` (the smallest doc_id
    reachable over links, itself included) of every document."""
    if not 0 <= max_bits < BYTES:
        raise ValueError("max_bits must be from 0 to 7")
    spark = docs.sparkSession
    path = work_path(spark, "simhash")
    fingerprint_documents(docs, words).write.parquet(path)
    printed = spark.read.parquet(path)
    nodes = printed.groupBy("print").agg(F.min("doc_id").alias("node"))
    components = connected_components(linked_prints(nodes.where("node is not null"), max_bits))
    groups = nodes.join(components, "node", "left").select("print", F.coalesce("component", "node").alias("component_id"))
    return printed.join(groups.hint("merge"), "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


ship_to_workers(sys.modules[__name__])
