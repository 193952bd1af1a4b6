"""Parcel-scan drop folders: CSV files of five positional fields, loaded by Spark.

A drop file is UTF-8 (with or without BOM), CRLF, one header line, then lines
``order_id,time,info,stationName,type``; fields holding a comma or a double
quote are quoted with inner quotes doubled.  Files are named
``<prefix>_<yyyyMMdd>_<drop>_<sender>.csv``; the eight-digit date is the load
date.  Only names ending in the suffix (``.csv``) are read, not recursively,
so stray ``.csv.bak`` copies are skipped.

Lines end in CRLF and fields hold no line breaks, so files are read line by
line and large files split across tasks.  A line's place in its file is
(``file_block_start`` of its split, position within the split), which orders
"the later line wins" without reading a file in one task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.session import shared_dir

SCAN_FIELDS = ("order_id", "time", "info", "stationName", "type")
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
CORRUPT = "_corrupt_record"
# Five fields bound by position, a sixth to detect six-field lines, and the parser's malformed-line column.
READ_SCHEMA = ("order_id string, time string, info string, stationName string, type string, "
               f"extra string, {CORRUPT} string")
SCAN_COLUMNS = ("order_id", "time", "info", "stationName", "type", "file_name", "load_date")


def csv_reader(spark: SparkSession, suffix: str = ".csv", quoted: bool = True):
    """The configured CSV reader for drop files (batch).

    ``quoted=False`` reads the bulk-load dialect without field enclosure: a
    double quote is then ordinary text.
    """
    reader = (spark.read.schema(READ_SCHEMA).option("header", True).option("encoding", "UTF-8")
              .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", CORRUPT)
              .option("pathGlobFilter", f"*{suffix}"))
    return reader.option("escape", '"') if quoted else reader.option("quote", "").option("escape", "")


def parse_time(c: Column | str) -> Column:
    """Zone-less ``yyyy-MM-dd HH:mm:ss`` as TIMESTAMP_NTZ; NULL when it does not parse."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.try_to_timestamp(col, F.lit(TIME_FORMAT)).isNotNull(),
                  F.to_timestamp_ntz(col, F.lit(TIME_FORMAT)))


def load_date_of(file_name: Column) -> Column:
    """The eight-digit yyyyMMdd date in a drop file name."""
    return F.to_date(F.regexp_extract(file_name, r"(\d{8})", 1), "yyyyMMdd")


def annotate(raw: DataFrame) -> DataFrame:
    """Adds file_name, load_date, the per-file line order and the six-field flag.

    A line with exactly five fields is reported by the parser as malformed
    against the six-column read schema; a line with a sixth field (even an
    empty one) is not, or fills ``extra``.
    """
    return raw.select(
        *SCAN_FIELDS, "extra", CORRUPT,
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("line_seq"),
    ).select("*", load_date_of(F.col("file_name")).alias("load_date"),
             (F.col("extra").isNotNull() | F.col(CORRUPT).isNull()).alias("six_fields"))


def read_drop_lines(spark: SparkSession, folder: str | list[str], suffix: str = ".csv",
                    quoted: bool = True) -> DataFrame:
    """Every data line of every drop file in the folder(s), fields as written text (empty = NULL)."""
    return annotate(csv_reader(spark, suffix, quoted).csv(folder))


def read_drop_lines_whole(spark: SparkSession, folder: str | list[str], suffix: str = ".csv") -> DataFrame:
    """:func:`read_drop_lines`, persisted with every column parsed.

    The parser's malformed-line flag (which tells five-field lines from
    six-field ones) is only set when the whole line is parsed; a query that
    needs few columns would otherwise read a pruned parse.  Persisting the
    full projection pins the complete parse for every later use.
    """
    return read_drop_lines(spark, folder, suffix).persist()


def is_bad(lines: DataFrame) -> Column:
    """A line with a sixth field, or a time that does not parse."""
    return F.col("six_fields") | parse_time("time").isNull()


def parsed(lines: DataFrame) -> DataFrame:
    """The table columns: the five fields with the time parsed, plus file name and load date."""
    return lines.select("order_id", parse_time("time").alias("time"), "info", "stationName", "type",
                        "file_name", "load_date")


def write_partitioned(df: DataFrame, table_path: str, mode: str = "append") -> None:
    """Write into a load_date-partitioned Parquet table.

    ``mode='overwrite'`` replaces only the load dates present in ``df``
    (dynamic partition overwrite), so a rerun of one day never touches the others.
    """
    writer = df.write.mode(mode).partitionBy("load_date")
    if mode == "overwrite":
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(table_path)


def read_scan_table(spark: SparkSession, table_path: str) -> DataFrame:
    t = spark.read.parquet(table_path)
    return t.select(*SCAN_COLUMNS)


def append_folder(spark: SparkSession, folder: str, table_path: str) -> DataFrame:
    """Append every line of every drop file to the partitioned table; return the table."""
    write_partitioned(parsed(read_drop_lines(spark, folder)), table_path, "append")
    return read_scan_table(spark, table_path)


def reload_day(spark: SparkSession, day_folder: str | list[str], table_path: str) -> DataFrame:
    """Load one day's folder (or several), replacing those days' partitions and only them."""
    write_partitioned(parsed(read_drop_lines(spark, day_folder)), table_path, "overwrite")
    return read_scan_table(spark, table_path)


# --- upsert -----------------------------------------------------------------------

UPSERT_KEY = ("order_id", "time")
UPSERT_COLUMNS = ("order_id", "time", "info", "stationName", "type", "file_name")
ROW_SCHEMA = "order_id string, time timestamp_ntz, info string, stationName string, type string, file_name string"
REJECT_SCHEMA = ("order_id string, time string, info string, stationName string, type string, file_name string, "
                 "load_date date, is_line boolean")
#: Parts of an upsert table whose key has no time.
KEY_PARTS = 64
#: Tasks that share the rows of a part; each writes a file.
PART_SHARES = 8


def latest_per_key(rows: DataFrame, order: Column, key: tuple[str, ...] = UPSERT_KEY,
                   dealt_by: tuple[str, ...] = ()) -> DataFrame:
    """One row per key: the values of the row with the greatest ``order``.

    ``dealt_by`` names columns that follow from the key and by which the rows are partitioned
    already; then they are not shuffled again.

    A grouped ``max_by``: partial aggregation before the shuffle, so a hot key
    costs one small state per task rather than a sorted partition.
    """
    values = [c for c in UPSERT_COLUMNS if c not in key]
    best = rows.groupBy(*dealt_by, *key).agg(F.max_by(F.struct(*values), order).alias("_v"))
    return best.select(*[F.col(c) if c in key else F.col(f"_v.{c}") for c in UPSERT_COLUMNS])


def read_parts(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table partitioned by ``part``; empty before its first load."""
    schema = f"{schema}, part string"
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def replace_parts(spark: SparkSession, path: str, schema: str, touched: DataFrame,
                  merge: Callable[[DataFrame], DataFrame]) -> None:
    """Replace the table's parts that ``touched`` lists by ``merge`` of their present rows.

    A dynamic partition overwrite puts the merged rows in place only when all are written, so
    the parts can be read meanwhile; it leaves all others alone.
    """
    parts = [r[0] for r in touched.distinct().collect()]  # days, or at most KEY_PARTS
    (merge(read_parts(spark, path, schema).where(F.col("part").isin(parts))).write.partitionBy("part").mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").parquet(path))


def read_upserted(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows of an upsert table."""
    return read_parts(spark, f"{table_path.rstrip('/')}/rows", ROW_SCHEMA).select(*UPSERT_COLUMNS)


def current_rejects(spark: SparkSession, table_path: str) -> DataFrame:
    """Lines whose time did not parse when their file was last loaded."""
    return read_parts(spark, f"{table_path.rstrip('/')}/rejects", REJECT_SCHEMA).where("is_line").drop("is_line", "part")


def upsert_lines(spark: SparkSession, lines: DataFrame, table_path: str, key: tuple[str, ...] = UPSERT_KEY) -> DataFrame:
    """Merge a batch of drop lines into the upsert table and return its rows.

    The table is partitioned by scan date when the time is part of the key, else by a hash of
    the key; only the parts that the batch touches are read and written.

    Without the time in the key, the row with the latest time wins.  Otherwise, and
    at equal times, the later line wins within the batch (greater file name, then later line);
    against the table, the batch wins unless the table's row comes from a later file.  Lines
    whose time does not parse are kept apart, by load date; loading a file again replaces its
    rejects.  Loading again changes nothing.
    """
    lines = lines.withColumn("parsed", parse_time("time")).persist()
    part = F.to_date("time").cast("string") if "time" in key else F.pmod(F.xxhash64(*key), F.lit(KEY_PARTS)).cast("string")
    batch = lines.where("parsed is not null").select(
        "order_id", F.col("parsed").alias("time"), "info", "stationName", "type", "file_name",
        F.lit(1).alias("_src"), "block_start", "line_seq")
    order = F.struct(*(() if "time" in key else ("time",)), "file_name", "_src", "block_start", "line_seq")

    def merge_rows(present: DataFrame) -> DataFrame:
        rows = batch.unionByName(present.drop("part").withColumn("_src", F.lit(0)), allowMissingColumns=True)
        # one shuffle brings the rows of a key together and those of a part into few files
        share = F.pmod(F.shiftright(F.xxhash64(*key), 32), F.lit(PART_SHARES))
        dealt = rows.withColumns({"part": part, "share": share}).repartition("part", "share")
        return latest_per_key(dealt, order, key, dealt_by=("part", "share")).withColumn("part", part)

    replace_parts(spark, f"{table_path.rstrip('/')}/rows", ROW_SCHEMA, batch.select(part), merge_rows)

    day = F.coalesce(F.col("load_date").cast("string"), F.lit("none")).alias("part")
    rejects = lines.where("parsed is null").select(*SCAN_FIELDS, "file_name", "load_date", F.lit(True).alias("is_line"), day)
    # a row for each file says that it was loaded; so a part whose last reject is mended gets written, too
    files = lines.select("file_name", "load_date", F.lit(False).alias("is_line"), day).distinct()

    def merge_rejects(present: DataFrame) -> DataFrame:
        return present.join(files.select("file_name"), "file_name", "left_anti").unionByName(
            rejects).unionByName(files, allowMissingColumns=True).hint("rebalance", "part")

    replace_parts(spark, f"{table_path.rstrip('/')}/rejects", REJECT_SCHEMA, files.select("part"), merge_rejects)
    lines.unpersist()
    return read_upserted(spark, table_path)


def upsert_folder(spark: SparkSession, folder: str, table_path: str, key: tuple[str, ...] = UPSERT_KEY) -> DataFrame:
    """Upsert every drop file of a folder into the table with the given key."""
    return upsert_lines(spark, read_drop_lines(spark, folder), table_path, key)


def latest_scan_per_parcel(upserted: DataFrame) -> DataFrame:
    """Each parcel's latest scan and its number of distinct scans."""
    payload = F.struct("time", "info", "stationName", "type")
    agg = upserted.groupBy("order_id").agg(F.max_by(payload, F.col("time")).alias("_v"),
                                           F.count(F.lit(1)).cast("bigint").alias("scans"))
    return agg.select("order_id", "_v.time", "_v.info", "_v.stationName", "_v.type", "scans")


# --- isolated file loads and reports ----------------------------------------------------

def isolated_load(spark: SparkSession, folder: str, table_path: str, reject_path: str) -> DataFrame:
    """Load each file all-or-nothing.

    A file holding a bad line (a sixth field, or an unparseable time) is
    rejected whole: its lines go to ``reject_path`` with the reason, the other
    files are appended to the partitioned table.  Returns the appended rows.
    The parse is persisted first so the bad-line test sees every column.
    """
    lines = read_drop_lines_whole(spark, folder)
    flagged = lines.select("*", is_bad(lines).alias("_bad"))
    bad_files = flagged.where("_bad").select("file_name").distinct()
    accepted = flagged.join(bad_files, "file_name", "left_anti")
    rejected = flagged.join(bad_files, "file_name", "left_semi").select(
        *SCAN_FIELDS, "extra", "file_name", "load_date",
        F.when(F.col("six_fields"), F.lit("extra field")).when(F.col("_bad"), F.lit("bad time"))
        .alias("reason"))
    rejected.write.mode("append").parquet(reject_path)
    out = parsed(accepted).select(*SCAN_COLUMNS)
    write_partitioned(out, table_path, "append")
    lines.unpersist()
    return read_scan_table(spark, table_path)


def list_files(spark: SparkSession, folder: str, suffix: str = ".csv") -> DataFrame:
    """Names of the files in a folder ending in the suffix (empty files included)."""
    files = (spark.read.format("binaryFile").option("pathGlobFilter", f"*{suffix}").load(folder)
             .select(F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name")))
    return files


def load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per drop file: data lines, malformed lines, and whether an isolated load accepts it."""
    shared_dir(spark)  # where the counts are kept
    lines = read_drop_lines_whole(spark, folder)
    counts = lines.select("file_name", is_bad(lines).alias("_bad")).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("_bad").alias("bad_lines")).checkpoint()
    lines.unpersist()
    out = list_files(spark, folder).join(counts, "file_name", "left")
    lines_c = F.coalesce("lines", F.lit(0)).cast("bigint")
    bad_c = F.coalesce("bad_lines", F.lit(0)).cast("bigint")
    return out.select("file_name", lines_c.alias("lines"), bad_c.alias("bad_lines"), (bad_c == 0).alias("loaded"))


# --- missing-value policies ----------------------------------------------------------------

def apply_null_policy(lines: DataFrame, policy: str = "null") -> DataFrame:
    """The five fields as text with missing values as SQL NULL ('null'), the empty
    string ('empty') or the four-letter text NULL ('text')."""
    token = {"null": None, "empty": "", "text": "NULL"}[policy]
    fields = [F.col(c) if token is None else F.coalesce(F.col(c), F.lit(token)).alias(c) for c in SCAN_FIELDS]
    return lines.select(*fields, "file_name")


def default_if_empty(lines: DataFrame, columns=("stationName", "type"), value: str = "-1") -> DataFrame:
    """Empty station name and scan type become the default text; other fields unchanged."""
    return lines.select(*[F.coalesce(F.col(c), F.lit(value)).alias(c) if c in columns else F.col(c)
                          for c in SCAN_FIELDS], "file_name")
