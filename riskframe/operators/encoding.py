"""Categorical encoding: two-valued text to 0/1 codes, the rest to one-hot indicators.

Both encoders are fit/apply pairs.  Fitting is an aggregate whose result (a
few values per column) is collected; applying is one ``select`` of literal
comparisons, so the encoded table is a narrow transformation of its input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _text_cols(df: DataFrame, cols=None) -> list[str]:
    names = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    return names if cols is None else [c for c in names if c in set(cols)]


@dataclass(frozen=True)
class BinaryCode:
    """``zero`` encodes as 0; ``one`` as 1.  ``one`` is None when NULL is the second value."""

    column: str
    zero: str | None
    one: str | None
    null_is_one: bool


def fit_binary_codes(df: DataFrame, cols=None) -> dict[str, BinaryCode]:
    """Text columns with at most two distinct values, NULL counting as a value.

    Two non-null values: the smaller (binary string order) is 0.  One value
    plus NULL: the value is 0 and NULL is 1.  Two passes of one aggregate each.
    """
    cols = _text_cols(df, cols)
    if not cols:
        return {}
    first = df.agg(*[F.min(c).alias(f"lo{i}") for i, c in enumerate(cols)],
                   *[F.max(c).alias(f"hi{i}") for i, c in enumerate(cols)],
                   *[F.count_if(F.col(c).isNull()).alias(f"nn{i}") for i, c in enumerate(cols)]).first()
    checks = []
    for i, c in enumerate(cols):
        lo, hi = first[f"lo{i}"], first[f"hi{i}"]
        if lo is None:
            checks.append(F.lit(0).alias(f"x{i}"))
        else:
            checks.append(F.count_if(~F.col(c).isin(lo, hi)).alias(f"x{i}"))
    extra = df.agg(*checks).first()
    codes = {}
    for i, c in enumerate(cols):
        lo, hi, nulls = first[f"lo{i}"], first[f"hi{i}"], first[f"nn{i}"]
        if extra[f"x{i}"] > 0:
            continue
        values = 0 if lo is None else (1 if lo == hi else 2)
        if values + (1 if nulls > 0 else 0) > 2:
            continue
        if values == 2:
            codes[c] = BinaryCode(c, lo, hi, False)
        else:
            codes[c] = BinaryCode(c, lo, None, nulls > 0 and lo is not None)
    return codes


def _code_expr(code: BinaryCode):
    c = F.col(code.column)
    if code.one is not None:
        return F.when(c == F.lit(code.zero), F.lit(0)).when(c == F.lit(code.one), F.lit(1))
    if code.null_is_one:
        return F.when(c.isNull(), F.lit(1)).otherwise(F.lit(0))
    return F.when(c.isNull() | (c == F.lit(code.zero)), F.lit(0)) if code.zero is not None else F.lit(0)


def encode_binary(df: DataFrame, codes: dict[str, BinaryCode]) -> DataFrame:
    """Replace each fitted column by its int code, keeping column order."""
    return df.select(*[_code_expr(codes[c]).cast("int").alias(c) if c in codes else F.col(c) for c in df.columns])


def binary_codes_long(df: DataFrame, codes: dict[str, BinaryCode], key: str) -> DataFrame:
    """(key, column_name, code) for every row and fitted column."""
    if not codes:
        return df.sparkSession.createDataFrame([], f"{key} bigint, column_name string, code int")
    items = [F.struct(F.lit(c).alias("column_name"), _code_expr(code).cast("int").alias("code"))
             for c, code in codes.items()]
    return df.select(F.col(key), F.explode(F.array(*items)).alias("e")).select(key, "e.column_name", "e.code")


def fit_one_hot(df: DataFrame, cols=None) -> dict[str, list[str]]:
    """Sorted distinct non-null values of each text column.

    The values become output columns, so they are brought to the driver, all of them.
    """
    cols = _text_cols(df, cols)
    if not cols:
        return {}
    wide = df.select(*[F.col(c) for c in cols])
    pairs = (wide.unpivot([], cols, "column_name", "value").where(F.col("value").isNotNull())
             .distinct())
    levels = {c: [] for c in cols}
    for r in pairs.collect():
        levels[r["column_name"]].append(r["value"])
    return {c: sorted(v) for c, v in levels.items()}


def indicator_names(levels: dict[str, list[str]], existing=()) -> dict[str, list[tuple[str | None, str]]]:
    """Output names ``{col}_{value}`` and ``{col}_nan``; a name that would clash
    (case-insensitively) with another column gets a numeric suffix."""
    taken = {e.lower() for e in existing}
    out = {}
    for c, values in levels.items():
        names = []
        for v in list(values) + [None]:
            base = f"{c}_{'nan' if v is None else v}"
            name, k = base, 1
            while name.lower() in taken:
                name, k = f"{base}_{k}", k + 1
            taken.add(name.lower())
            names.append((v, name))
        out[c] = names
    return out


def _indicator(c: str, v: str | None):
    col = F.col(c)
    return (col.isNull() if v is None else F.coalesce(col == F.lit(v), F.lit(False))).cast("int")


def one_hot(df: DataFrame, levels: dict[str, list[str]]) -> DataFrame:
    """Drop each encoded column and append its indicator columns (always with ``_nan``)."""
    kept = [c for c in df.columns if c not in levels]
    names = indicator_names(levels, existing=kept)
    extra = [_indicator(c, v).alias(name) for c in levels for v, name in names[c]]
    return df.select(*[F.col(c) for c in kept], *extra)


def one_hot_long(df: DataFrame, levels: dict[str, list[str]], key: str) -> DataFrame:
    """(key, source_column, indicator, value) for every row and indicator."""
    # indicators are values here, not column names, so names that differ in case only may stand
    items = [F.struct(F.lit(c).alias("source_column"), F.lit(f"{c}_{'nan' if v is None else v}").alias("indicator"),
                      _indicator(c, v).alias("value")) for c in levels for v in [*levels[c], None]]
    if not items:
        return df.sparkSession.createDataFrame([], f"{key} bigint, source_column string, indicator string, value int")
    return (df.select(F.col(key), F.explode(F.array(*items)).alias("e"))
            .select(key, "e.source_column", "e.indicator", "e.value"))


def encode_table(df: DataFrame) -> tuple[DataFrame, dict, dict]:
    """Binary-encode the two-valued text columns, one-hot encode the others.

    One pass finds the values of all text columns, from which both encoders follow.
    """
    cols = _text_cols(df)
    values = {c: set() for c in cols}
    if cols:
        for r in df.select(*[F.col(c) for c in cols]).unpivot([], cols, "column_name", "value").distinct().collect():
            values[r["column_name"]].add(r["value"])
    codes, levels = {}, {}
    for c, found in values.items():
        known = sorted(found - {None})
        if len(found) > 2:
            levels[c] = known
        elif len(known) == 2:
            codes[c] = BinaryCode(c, *known, False)
        else:
            codes[c] = BinaryCode(c, known[0] if known else None, None, len(found) == 2)
    return one_hot(encode_binary(df, codes), levels), codes, levels
