"""Delete runs of lines that have occurred before in the corpus.

Lines are numbered by their hash, and the corpus becomes one long sequence of line ids.
Prefix doubling sorts its suffixes: ranks by the first line are combined in pairs to ranks
by two lines, then four, and so on.  Each round is a distributed sort; a rank is a place in
it.  Suffixes whose longest common prefix has at least n lines form an interval of the
sorted array, and two overlapping ranks name the interval of any n.

A run is deleted when it has at least ``min_words`` words and the same lines occur earlier,
by ``doc_id`` and line.  Every such run is covered by the shortest blocks of enough words
that start or end at its lines, so it is enough to look up one interval for each of those.
Lines that occur once cannot be part of a run and are left out from the start.

A null text stays null.  A text whose lines are all deleted becomes empty; its row stays.
Rows equal in ``doc_id`` and text are one document and treated alike.  Documents without an
id come before all others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import work_path

#: What makes a document: its id and a hash of its text.
DOC = ["id", "text_hash"]
#: Smallest long number, in place of a missing id.
NO_ID = -(1 << 63)
WORD = r"[^\x20\x09-\x0D]+"


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines that occur more than once: document, ``at`` (their number), ``line`` (their hash),
    ``words`` and ``stretch`` (neighbouring ones share it)."""
    text = docs.select(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), F.xxhash64("text").alias("text_hash"),
                       F.posexplode(F.split("text", "\n")).alias("at", "content"))
    lines = text.select(*DOC, "at", F.xxhash64("content").alias("line"), F.regexp_count("content", F.lit(WORD)).cast("long").alias("words"))
    often = lines.groupBy("line").agg(F.count("*").alias("times")).where("times > 1").select("line")
    kept = lines.join(often, "line").select(*DOC, "at", "line", "words").distinct()
    in_doc = Window.partitionBy(*DOC).orderBy("at")
    return kept.withColumn("stretch", F.col("at") - F.row_number().over(in_doc))


def shortest_blocks(lines: DataFrame, min_words: int) -> DataFrame:
    """For every line the shortest blocks of enough words that start and that end with it."""
    whole = Window.partitionBy(*DOC, "stretch")
    summed = (lines.withColumn("after", F.sum("words").over(whole.orderBy("at")))
              .withColumn("before", F.col("after") - F.col("words"))
              .withColumns({"all": F.max("after").over(whole), "first": F.min("at").over(whole), "last": F.max("at").over(whole)}))
    beyond = F.min("at").over(whole.orderBy("before").rangeBetween(min_words, Window.unboundedFollowing))
    short_of = F.max("at").over(whole.orderBy("after").rangeBetween(Window.unboundedPreceding, -min_words))
    ended = F.coalesce(beyond - 1, F.when(F.col("all") - F.col("before") >= min_words, F.col("last")))
    begun = F.coalesce(short_of + 1, F.when(F.col("after") >= min_words, F.col("first")))
    found = summed.withColumns({"ended": ended, "begun": begun})
    blocks = found.select(*DOC, F.explode(F.array(F.struct(F.col("at").alias("start"), F.col("ended").alias("end")),
                                                  F.struct(F.col("begun").alias("start"), F.col("at").alias("end")))).alias("b"))
    return blocks.select(*DOC, "b.*").where("start is not null and end is not null").distinct()


def sort_suffixes(lines: DataFrame, rounds: int) -> DataFrame:
    """Ranks of all suffixes by their first 1, 2, 4, ... lines, in ``rank_0``, ``rank_1``, ..."""
    ranked = lines.select(*DOC, "stretch", "at", F.col("line").alias("rank_0"))
    for level in range(rounds):
        here = f"rank_{level}"
        ahead = F.lead(here, 2 ** level).over(Window.partitionBy(*DOC, "stretch").orderBy("at"))
        paired = ranked.withColumn("ahead", ahead)
        # places in a distributed sort: they differ by partition and grow with the order; the
        # checkpoint fixes them, as another run of the sort could cut its partitions elsewhere
        order = (paired.groupBy(here, "ahead").agg(F.lit(1).alias("one")).orderBy(here, F.asc_nulls_first("ahead"))
                 .select(F.col(here).alias("rank_here"), F.col("ahead").alias("rank_ahead"),
                         F.monotonically_increasing_id().alias(f"rank_{level + 1}")).checkpoint())
        ranked = (paired.join(order, (F.col(here) == F.col("rank_here")) & F.col("ahead").eqNullSafe(F.col("rank_ahead")))
                  .drop("ahead", "rank_here", "rank_ahead").checkpoint())
    return ranked


def copied_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """Runs of lines to delete: document and ``runs``, an array of first and last line numbers."""
    spark = docs.sparkSession
    path = work_path(spark, "repeated-lines")
    repeated_lines(docs).write.parquet(path)
    lines = spark.read.parquet(path)
    blocks = shortest_blocks(lines, min_words).checkpoint()
    longest = blocks.agg(F.max(F.col("end") - F.col("start") + 1)).first()[0] or 1
    ranked = sort_suffixes(lines, longest.bit_length() - 1)
    ranks = F.array(*[f"rank_{level}" for level in range(longest.bit_length())])
    places = ranked.select(*DOC, F.col("at"), ranks.alias("ranks"))
    # a block is named by the ranks of its first and its last 2**level lines
    size = F.col("end") - F.col("start") + 1
    named = (blocks.withColumn("size", size).withColumn("level", F.floor(F.log2("size") + 1e-9).cast("int"))
             .withColumn("second", (F.col("end") + 1 - F.expr("shiftleft(1, level)")).cast("int")))
    starts = places.withColumnsRenamed({"at": "start", "ranks": "start_ranks"})
    seconds = places.withColumnsRenamed({"at": "second", "ranks": "second_ranks"})
    named = named.join(starts, [*DOC, "start"]).join(seconds, [*DOC, "second"]).select(
        *DOC, "start", "end", "size", F.get("start_ranks", F.col("level")).alias("head"), F.get("second_ranks", F.col("level")).alias("tail"))
    interval = ["size", "head", "tail"]
    place = F.struct("id", "text_hash", "start")
    earliest = named.groupBy(*interval).agg(F.min(place).alias("earliest"), F.count("*").alias("times")).where("times > 1")
    copies = named.join(earliest, interval).where(place > F.col("earliest"))
    # overlapping and touching blocks make one run
    sofar = Window.partitionBy(*DOC).orderBy("start", "end")
    gap = F.coalesce(F.col("start") > F.max("end").over(sofar.rowsBetween(Window.unboundedPreceding, -1)) + 1, F.lit(False))
    runs = (copies.select(*DOC, "start", "end").withColumn("gap", gap.cast("int"))
            .withColumn("run", F.sum("gap").over(sofar.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*DOC, "run").agg(F.min("start").alias("start"), F.max("end").alias("end")))
    return runs.groupBy(*DOC).agg(F.collect_list(F.struct("start", "end")).alias("runs"))


def delete_copied_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` with later copies of line runs taken out of ``text``, and ``deleted_lines``."""
    spark = docs.sparkSession
    path = work_path(spark, "copied-runs")
    copied_runs(docs, min_words).write.parquet(path)
    runs = spark.read.parquet(path).hint("merge")  # grows with the corpus, so it is never broadcast
    rows = docs.select(F.struct("*").alias("row"), F.coalesce("doc_id", F.lit(NO_ID)).alias("row_id"), F.xxhash64("text").alias("row_hash"))
    joined = rows.join(runs, (F.col("row_id") == F.col("id")) & (F.col("row_hash") == F.col("text_hash")), "left")
    text = F.col("row.text")
    kept = F.filter(F.split(text, "\n"), lambda _, at: ~F.exists("runs", lambda r: at.between(r["start"], r["end"])))
    cleaned = F.when(F.col("runs").isNull(), text).otherwise(F.array_join(kept, "\n"))
    deleted = F.coalesce(F.aggregate("runs", F.lit(0), lambda n, r: n + r["end"] - r["start"] + 1), F.lit(0))
    columns = [cleaned.alias("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns if c.lower() != "deleted_lines"]
    return joined.select(*columns, deleted.alias("deleted_lines"))
