"""Quality rules whose verdicts are drawn from a document's whole host.

Every document is measured by a set of text rules.  For each host the share of documents
that fail a rule is shrunk towards the corpus: a beta prior is fitted to the hosts' failure
rates, so a host with few documents is judged mostly by what is usual and a large host by
its own record.  A host whose shrunk rate is above the rule's limit is rejected with all its
documents.  On other hosts a document goes only if it fails a base rule or is made mostly of
symbols itself.

A null text has no words and fails the base rule.  Documents without a host are judged by
their own text alone.  Repeated rows count as often as they occur.
"""

from __future__ import annotations

import sys
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.batches import pieces
from riskframe.session import ship_to_workers, work_path

SPACE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Rules on the measures, and the highest shrunk share of failing documents a host may have.
HOST_RULES = {
    "too_short": ("n_words < 50", 0.6),
    "repetitive": ("100 * n_repeat_words > 50 * n_words", 0.5),
    "symbols": ("10 * n_symbols > n_words", 0.5),
    "long_words": ("word_chars > 12 * n_words", 0.5),
    "repeated_lines": ("10 * n_dup_lines > n_words", 0.5),
}
BASE_RULES = ("too_short", "repetitive")
#: Rules that also decide on single documents.
DOCUMENT_RULES = ("symbols",)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a three-word window found twice or more."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    times = Counter(windows)
    covered, end = 0, 0
    for at, window in enumerate(windows):
        if times[window] > 1:
            covered += at + 3 - max(at, end)
            end = at + 3
    return covered


def measures(text: str | None) -> tuple[int, int, int, int, int]:
    if not text:
        return 0, 0, 0, 0, 0
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return (len(words),
            len(text) - (len(raw) - len(raw.translate(None, SPACE))),
            len(raw) - len(raw.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)),
            repeated_words(words))


def measure_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``host`` and the word measures of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            found = [measures(t) for t in batch["text"].to_pylist()]
            columns = [pa.array(c, pa.int64()) for c in zip(*found)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["host"], *columns], ["doc_id", "host", *MEASURES])

    return docs.mapInArrow(run, "doc_id long, host string, " + ", ".join(f"{m} long" for m in MEASURES))


def shrunk_rates(failures: DataFrame) -> DataFrame:
    """Failure rates of hosts by rule, shrunk with a beta prior fitted by moments.

    ``failures`` has ``host``, ``rule``, ``n`` and ``failed``.  The prior's mean is the
    corpus rate; its strength comes from how much more the hosts' rates differ than chance
    explains.  Hosts that differ no more than chance get the corpus rate.
    """
    rate = F.col("failed") / F.col("n")
    corpus = failures.groupBy("rule").agg(
        F.sum("n").alias("all_n"), (F.sum("failed") / F.sum("n")).alias("mean"), F.count("*").alias("hosts"),
        F.sum(F.col("n") * F.col("n")).alias("n2"), F.sum(F.col("n") * rate * rate).alias("r2"))
    spread = F.col("r2") / F.col("all_n") - F.col("mean") * F.col("mean")
    chance = F.col("mean") * (1 - F.col("mean"))
    # variance between hosts, free of the binomial noise within them
    own = (F.col("all_n") * spread - (F.col("hosts") - 1) * chance) / (
        F.col("all_n") - F.col("hosts") + 1 - (F.col("n2") / F.col("all_n") - 1))
    strength = F.when(own > 0, F.greatest(chance / F.when(own > 0, own) - 1, F.lit(1e-6)))
    prior = corpus.select("rule", "mean", strength.alias("strength"))
    return failures.join(prior, "rule").select(
        "host", "rule", "n", "failed",
        F.when(F.col("strength").isNull(), F.col("mean")).otherwise(
            (F.col("failed") + F.col("mean") * F.col("strength")) / (F.col("n") + F.col("strength"))).alias("rate"))


def host_failures(measured: DataFrame) -> DataFrame:
    """Documents and failures of each host and rule, summed before the shuffle."""
    counts = [F.count_if(F.expr(rule)).alias(name) for name, (rule, _) in HOST_RULES.items()]
    by_host = measured.where("host is not null").groupBy("host").agg(F.count("*").alias("n"), *counts)
    return by_host.unpivot(["host", "n"], list(HOST_RULES), "rule", "failed")


def apply_host_rules(docs: DataFrame, host: str = "source") -> DataFrame:
    """One row per document: its measures, ``base_failed``, ``host_rejected`` and ``kept``."""
    path = work_path(docs.sparkSession, "text-measures")
    measure_texts(docs.select("doc_id", F.col(f"`{host}`").cast("string").alias("host"), "text")).write.parquet(path)
    measured = docs.sparkSession.read.parquet(path)
    limits = F.create_map(*[F.lit(x) for name, (_, most) in HOST_RULES.items() for x in (name, most)])
    rejected = (shrunk_rates(host_failures(measured)).where(F.col("rate") > limits[F.col("rule")])
                .select("host").distinct().withColumn("host_rejected", F.lit(True)))
    failed = {name: F.expr(rule) for name, (rule, _) in HOST_RULES.items()}
    base, own = F.lit(False), F.lit(False)
    for name in BASE_RULES:
        base = base | failed[name]
    for name in DOCUMENT_RULES:
        own = own | failed[name]
    return (measured.join(rejected, "host", "left")
            .withColumn("host_rejected", F.coalesce("host_rejected", F.lit(False)))
            .withColumn("base_failed", base)
            .withColumn("kept", ~(F.col("base_failed") | F.col("host_rejected") | own))
            .select("doc_id", *MEASURES, "base_failed", "kept", "host", "host_rejected"))


ship_to_workers(sys.modules[__name__])
