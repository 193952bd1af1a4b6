"""Document fingerprints that tell which paragraphs two versions of a text do not share.

A text is cut into paragraphs, long ones into sentences, and each piece is hashed.  The
fingerprint is an invertible Bloom lookup table of these digests: every digest is added to
three cells, which hold a count, a sum of digests and a sum of check values.  Subtracting
two tables cancels what both texts share.  Peeling then recovers the remaining digests one
by one from cells that hold a single one.  If it gets stuck, both tables are rebuilt four
times larger and peeled again, until all are recovered.  They name the pieces that only one of
the texts has.  The likeness of two texts is the number of shared pieces over the number of
all pieces.

A null text counts as empty.  Two empty texts have likeness 1.  A piece that occurs twice
in a text counts twice.
"""

from __future__ import annotations

import base64
import hashlib
import re
import sys
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from riskframe.llm.batches import pieces
from riskframe.session import ship_to_workers

#: A paragraph, or a sentence of it, or 200 bytes of an unpunctuated one.
PIECE = re.compile(rb"[^\n.!?]{0,200}[\n.!?]+|[^\n.!?]{1,200}")
CELLS = 12
GROWTH = 4
HASHES = 3
ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], np.uint64)
CHECK = np.uint64(0xD6E8FEB86659FD93)


def digests(text: str) -> np.ndarray:
    """One 64-bit digest for each piece; the k-th repetition of a piece gets its own."""
    found = PIECE.findall(text.encode())
    if len(set(found)) == len(found):
        return np.fromiter((xxh64_intdigest(p) for p in found), np.uint64, len(found))
    seen: Counter = Counter()
    out = []
    for p in found:
        out.append(xxh64_intdigest(p, seen[p]))
        seen[p] += 1
    return np.array(out, np.uint64)


class Tables:
    """Lookup tables of ``n`` texts side by side, each with ``cells`` cells."""

    def __init__(self, n: int, cells: int):
        self.n, self.cells = n, cells
        self.count = np.zeros(n * cells, np.int64)
        self.keys = np.zeros(n * cells, np.uint64)
        self.checks = np.zeros(n * cells, np.uint64)

    def add(self, owner: np.ndarray, keys: np.ndarray, sign: np.ndarray) -> None:
        """Add each digest (or take it away, where ``sign`` is -1) to its owner's table."""
        width = np.uint64(self.cells // HASHES)
        times = sign.astype(np.uint64)  # -1 wraps round, as the sums do
        check = (keys ^ (keys >> np.uint64(29))) * CHECK
        for h in range(HASHES):
            cell = ((keys * ODD[h]) >> np.uint64(32)) % width
            at = owner * self.cells + h * int(width) + cell.astype(np.int64)
            np.add.at(self.count, at, sign)
            np.add.at(self.keys, at, keys * times)
            np.add.at(self.checks, at, check * times)

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Owner, digest and sign of every recovered piece, and whether each table was emptied."""
        recovered = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        while True:
            at = np.flatnonzero(np.abs(self.count) == 1)
            sign = self.count[at]
            keys = self.keys[at] * sign.astype(np.uint64)
            single = (keys ^ (keys >> np.uint64(29))) * CHECK == self.checks[at] * sign.astype(np.uint64)
            owner, keys, sign = at[single] // self.cells, keys[single], sign[single]
            if not len(owner):
                break
            order = np.lexsort((keys, owner))
            owner, keys, sign = owner[order], keys[order], sign[order]
            first = np.ones(len(owner), bool)
            first[1:] = (owner[1:] != owner[:-1]) | (keys[1:] != keys[:-1])
            owner, keys, sign = owner[first], keys[first], sign[first]
            self.add(owner, keys, -sign)
            recovered.append((owner, keys, sign))
        left = (self.count != 0) | (self.keys != 0) | (self.checks != 0)
        return *map(np.concatenate, zip(*recovered)), ~left.reshape(self.n, self.cells).any(axis=1)


def flat(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    owner = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    return owner, np.concatenate(texts) if texts else np.zeros(0, np.uint64)


def fingerprints(texts: list[np.ndarray]) -> list[str]:
    """The table of each text at its first size, as text."""
    table = Tables(len(texts), CELLS)
    owner, keys = flat(texts)
    table.add(owner, keys, np.ones(len(keys), np.int64))
    raw = np.hstack([table.count.astype(np.uint32).view(np.uint8).reshape(-1, CELLS * 4),
                     table.keys.view(np.uint8).reshape(-1, CELLS * 8),
                     (table.checks >> np.uint64(32)).astype(np.uint32).view(np.uint8).reshape(-1, CELLS * 4)])
    return [base64.b64encode(row.tobytes()).decode() for row in raw]


def differences(left: list[np.ndarray], right: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The digests that only one text of a pair has: number of the pair, digest, and 1 for left or -1 for right."""
    found = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
    open_, cells = np.arange(len(left)), CELLS
    while len(open_):
        table = Tables(len(open_), cells)
        for side, sign in ((left, 1), (right, -1)):
            owner, keys = flat([side[i] for i in open_])
            table.add(owner, keys, np.full(len(keys), sign, np.int64))
        owner, keys, signs, emptied = table.peel()
        whole = emptied[owner]
        found.append((open_[owner[whole]], keys[whole], signs[whole]))
        open_, cells = open_[~emptied], cells * GROWTH
    pair, keys, signs = map(np.concatenate, zip(*found))
    return pair, keys, signs


def likeness(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Share of pieces that two texts have in common, for each pair of digest lists."""
    differing = np.bincount(differences(left, right)[0], minlength=len(left))
    total = np.array([len(a) + len(b) for a, b in zip(left, right)], np.int64)
    return np.where(total == 0, 1.0, (total - differing) / np.maximum(total + differing, 1))


def differing_pieces(versions: DataFrame) -> DataFrame:
    """The pieces that only one of two versions has, for a table of ``doc_id``, ``before`` and ``after``.

    Each piece is a row with its digest, whether it was ``added`` or taken away, and its
    UTF-8 bytes, since a long piece without punctuation may end within a character.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            ids = batch["doc_id"].to_pylist()
            before, after = ([t or "" for t in batch[c].to_pylist()] for c in ("before", "after"))
            left, right = [digests(t) for t in before], [digests(t) for t in after]
            pair, keys, signs = differences(left, right)
            order = np.lexsort((signs, pair))
            named: dict[int, bytes] = {}
            at, texts = None, []
            for i, key, sign in zip(pair[order].tolist(), keys[order].tolist(), signs[order].tolist()):
                if at != (i, sign):
                    at, (text, own) = (i, sign), (before[i], left[i]) if sign > 0 else (after[i], right[i])
                    named = dict(zip(own.tolist(), PIECE.findall(text.encode())))
                texts.append(named[key])
            yield pa.RecordBatch.from_arrays([
                pa.array([ids[i] for i in pair[order]], pa.int64()), pa.array(keys[order].view(np.int64)),
                pa.array(signs[order] < 0), pa.array(texts, pa.binary()),
            ], ["doc_id", "digest", "added", "piece"])

    return versions.select("doc_id", "before", "after").mapInArrow(run, "doc_id long, digest long, added boolean, piece binary")


def with_following(docs: DataFrame, partitions: int) -> DataFrame:
    """Deal documents to partitions in descending order of doc_id.

    The row that follows a partition's last one is dealt to it as well, marked ``borrowed``
    and sorted last, so each partition can be read as a stream of neighbours.  The document
    after the last one is the first.
    """
    number = F.coalesce(F.col("doc_id").cast("double"), F.lit(float("nan")))  # in a slice of its own
    ids = docs.select(F.col("doc_id").cast("double").alias("id"))
    cuts = ids.approxQuantile("id", [i / partitions for i in range(1, partitions)], 0.1 / partitions) if partitions > 1 else []
    splits = [-float("inf"), *sorted({0.0, *cuts}), float("inf")]
    slices = Bucketizer(splits=splits, inputCol="id", outputCol="slice", handleInvalid="keep")

    def sliced(df: DataFrame) -> DataFrame:
        return slices.transform(df.withColumn("id", number)).withColumn("slice", F.col("slice").cast("int")).drop("id")

    tops = sliced(docs.select("doc_id")).groupBy("slice").agg(F.max("doc_id").alias("top")).orderBy(F.desc("slice")).collect()
    lenders = [F.when(F.col("doc_id").eqNullSafe(F.lit(tops[(i + 1) % len(tops)]["top"])), F.lit(row["slice"]))
               for i, row in enumerate(tops)]
    own = sliced(docs)
    to = F.array(F.struct(F.col("slice").alias("to"), F.lit(False).alias("borrowed")))
    if lenders:
        lent = F.filter(F.array(*lenders), lambda s: s.isNotNull())
        to = F.concat(to, F.transform(lent, lambda s: F.struct(s.alias("to"), F.lit(True).alias("borrowed"))))
    return (own.select("doc_id", "text", F.explode(to).alias("place")).select("doc_id", "text", "place.*")
            .repartitionById(len(splits), F.col("to"))
            .sortWithinPartitions("borrowed", F.desc("doc_id"), "text").drop("to"))


SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
          "near_edited double, near_next double")


def compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprint each text, its edited version and compare with the next text of the stream."""
    held: tuple | None = None
    for batch in pieces(batches):
        rows = list(zip(batch["doc_id"].to_pylist(), (t or "" for t in batch["text"].to_pylist()),
                        batch["borrowed"].to_pylist()))
        rows = [(i, t, b, digests(t)) for i, t, b in rows]
        if held:
            rows.insert(0, held)
        held = rows[-1]
        pairs = [(a, b) for a, b in zip(rows, rows[1:]) if not a[2]]
        if pairs:
            yield compared(pairs)


def compared(pairs: list[tuple]) -> pa.RecordBatch:
    own = [a[3] for a, _ in pairs]
    edited_texts = []
    for (_, text, _, _), (_, following, _, _) in pairs:
        changed = len(text) // 3
        edited_texts.append(text[:len(text) - changed] + following[:changed])
    edited = [digests(t) for t in edited_texts]
    return pa.RecordBatch.from_arrays([
        pa.array([a[0] for a, _ in pairs], pa.int64()),
        pa.array([len(a[1]) for a, _ in pairs], pa.int64()),
        pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited_texts], pa.string()),
        pa.array(fingerprints(own), pa.string()),
        pa.array(fingerprints(edited), pa.string()),
        pa.array(likeness(own, edited), pa.float64()),
        pa.array(likeness(own, [b[3] for _, b in pairs]), pa.float64()),
    ], ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def fingerprint_versions(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited version of it, with their likeness.

    The edited version replaces the last third of the characters by the start of the next
    document in descending order of ``doc_id`` (after the last: the first).  Rows without a
    doc_id come first in the order; columns other than ``doc_id`` and ``text`` are ignored.
    """
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return with_following(docs.select("doc_id", "text"), partitions).mapInArrow(compare_neighbours, SCHEMA)


ship_to_workers(sys.modules[__name__])
