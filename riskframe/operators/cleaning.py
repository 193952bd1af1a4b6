"""Cleaning: sentinels and impossible values become NULL, with an optional fill.

Each cleaner is one ``select`` over the input, so it fuses with the scan and
with whatever follows.  Column order and types never change.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, FractionalType, IntegralType, NumericType, StringType

from riskframe.functions.expressions import is_floating, nan_to_null

# Exact placeholder values that stand for "missing", per table and column.
APPLICATION_SENTINELS = {
    "CODE_GENDER": "XNA",
    "ORGANIZATION_TYPE": "XNA",
    "NAME_FAMILY_STATUS": "Unknown",
    "DAYS_EMPLOYED": 365243,
    "DAYS_LAST_PHONE_CHANGE": 0,
}
PREVIOUS_APPLICATION_SENTINELS = {
    c: 365243
    for c in ("DAYS_FIRST_DRAWING", "DAYS_FIRST_DUE", "DAYS_LAST_DUE_1ST_VERSION", "DAYS_LAST_DUE",
              "DAYS_TERMINATION")
}
# Bureau day columns holding broken dates below this bound.
BUREAU_DATE_FLOOR = -40000
BUREAU_DATE_COLUMNS = ("DAYS_CREDIT_ENDDATE", "DAYS_CREDIT_UPDATE", "DAYS_ENDDATE_FACT")
# Bureau amounts and counts that are always filled, whatever the fill switch says.
BUREAU_ALWAYS_FILLED = ("AMT_CREDIT_SUM", "AMT_CREDIT_SUM_DEBT", "AMT_CREDIT_SUM_OVERDUE", "CNT_CREDIT_PROLONG")
# Card drawing amounts that cannot be negative.
CARD_DRAWING_COLUMNS = ("AMT_DRAWINGS_ATM_CURRENT", "AMT_DRAWINGS_CURRENT")


def _replace(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Replace the named columns in place, keeping order, names and types."""
    types = {f.name: f.dataType for f in df.schema.fields}
    return df.select(*[exprs[c].cast(types[c]).alias(c) if c in exprs else F.col(c) for c in df.columns])


def nan_expressions(df: DataFrame) -> dict[str, Column]:
    return {f.name: nan_to_null(f.name) for f in df.schema.fields if is_floating(f.dataType)}


def _current(exprs: dict[str, Column], name: str) -> Column:
    return exprs.get(name, F.col(name))


def sentinel_to_null(df: DataFrame, sentinels: dict[str, object]) -> DataFrame:
    """An exact, case-sensitive match of the sentinel becomes NULL (NaN too)."""
    exprs = nan_expressions(df)
    for c, v in sentinels.items():
        exprs[c] = F.nullif(_current(exprs, c), F.lit(v))
    return _replace(df, exprs)


def below_to_null(df: DataFrame, bounds: dict[str, float]) -> DataFrame:
    """A value strictly below its bound becomes NULL (NaN too)."""
    exprs = nan_expressions(df)
    for c, bound in bounds.items():
        cur = _current(exprs, c)
        exprs[c] = F.when(cur >= F.lit(bound), cur)
    return _replace(df, exprs)


def _fill_value(data_type, value) -> Column | None:
    if isinstance(data_type, StringType):
        return F.lit(str(value))
    if isinstance(data_type, NumericType):
        if isinstance(data_type, IntegralType) and float(value) != int(float(value)):
            return None
        if isinstance(data_type, (FractionalType, DecimalType)):
            return F.lit(float(value)).cast(data_type)
        return F.lit(int(float(value))).cast(data_type)
    return None


def fill_missing(df: DataFrame, value=0, columns=None) -> DataFrame:
    """Constant fill of NULL (and NaN) in all or the named columns.

    Numbers get the value in the column's own type, text gets its string form.
    A fractional value widens integer columns to double rather than truncating.
    """
    wanted = set(df.columns if columns is None else columns)
    out = []
    for f in df.schema.fields:
        if f.name not in wanted:
            out.append(F.col(f.name))
            continue
        src = nan_to_null(f.name) if is_floating(f.dataType) else F.col(f.name)
        lit = _fill_value(f.dataType, value)
        if lit is None and isinstance(f.dataType, IntegralType):
            out.append(F.coalesce(src.cast("double"), F.lit(float(value))).alias(f.name))
        elif lit is None:
            out.append(F.col(f.name))
        else:
            out.append(F.coalesce(src, lit).alias(f.name))
    return df.select(*out)


_fill = fill_missing


def _finish(df: DataFrame, fill: bool, value) -> DataFrame:
    return _fill(df, value) if fill else df


def clean_application(df: DataFrame, fill_missing: bool = False, fill_value=0) -> DataFrame:
    """Applicant table: placeholder codes and days become NULL."""
    return _finish(sentinel_to_null(df, APPLICATION_SENTINELS), fill_missing, fill_value)


def clean_bureau(df: DataFrame, fill_missing: bool = False, fill_value=0) -> DataFrame:
    """External loans: broken dates become NULL; four amount/count columns are always filled with 0."""
    cleaned = below_to_null(df, {c: BUREAU_DATE_FLOOR for c in BUREAU_DATE_COLUMNS})
    cleaned = _fill(cleaned, 0, [c for c in BUREAU_ALWAYS_FILLED if c in df.columns])
    return _finish(cleaned, fill_missing, fill_value)


def clean_credit_card(df: DataFrame, fill_missing: bool = False, fill_value=0) -> DataFrame:
    """Card statements: negative drawing amounts become NULL."""
    return _finish(below_to_null(df, {c: 0 for c in CARD_DRAWING_COLUMNS}), fill_missing, fill_value)


def clean_previous_application(df: DataFrame, fill_missing: bool = False, fill_value=0) -> DataFrame:
    """Earlier applications: the placeholder day 365243 becomes NULL in the schedule dates."""
    return _finish(sentinel_to_null(df, PREVIOUS_APPLICATION_SENTINELS), fill_missing, fill_value)


def clean_history(df: DataFrame, fill_missing: bool = False, fill_value=0) -> DataFrame:
    """Bureau balance, POS cash and instalment tables: NaN to NULL and the optional fill."""
    return _finish(sentinel_to_null(df, {}), fill_missing, fill_value)


CLEANERS = {
    "application": clean_application,
    "bureau": clean_bureau,
    "bureau_balance": clean_history,
    "previous_application": clean_previous_application,
    "credit_card_balance": clean_credit_card,
    "pos_cash_balance": clean_history,
    "installment_payments": clean_history,
}


def audit_rules() -> list[tuple[str, str, str, object]]:
    """(table, column, rule, parameter) for every rule the cleaners enforce."""
    rules = []
    for c, v in APPLICATION_SENTINELS.items():
        rules += [("application", c, "sentinel", v), ("application", c, "null", None)]
    for c in BUREAU_DATE_COLUMNS:
        rules += [("bureau", c, "below", BUREAU_DATE_FLOOR), ("bureau", c, "null", None)]
    for c in BUREAU_ALWAYS_FILLED:
        rules.append(("bureau", c, "null", None))
    for c in CARD_DRAWING_COLUMNS:
        rules += [("credit_card_balance", c, "negative", 0), ("credit_card_balance", c, "null", None)]
    for c, v in PREVIOUS_APPLICATION_SENTINELS.items():
        rules += [("previous_application", c, "sentinel", v), ("previous_application", c, "null", None)]
    return rules


def _rule_count(column: str, rule: str, param) -> Column:
    c = F.col(column)
    if rule == "sentinel":
        cond = c == F.lit(param)
    elif rule in ("below", "negative"):
        cond = c < F.lit(param)
    else:
        cond = c.isNull()
    return F.count_if(F.coalesce(cond, F.lit(False)))


def audit_cleaning(before: DataFrame, after: DataFrame, table_name: str, rules) -> DataFrame:
    """Counts of each rule's matches before and after cleaning, one row per rule.

    Both sides are a single aggregate pass; NaN must already be NULL on both.
    """
    mine = [(c, r, p) for t, c, r, p in rules if t == table_name]
    b = before.agg(*[_rule_count(c, r, p).alias(f"b{i}") for i, (c, r, p) in enumerate(mine)])
    a = after.agg(*[_rule_count(c, r, p).alias(f"a{i}") for i, (c, r, p) in enumerate(mine)])
    pairs = [
        F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"), F.lit(r).alias("rule"),
                 F.col(f"b{i}").cast("bigint").alias("before"), F.col(f"a{i}").cast("bigint").alias("after"))
        for i, (c, r, _) in enumerate(mine)
    ]
    both = b.unionByName(a, allowMissingColumns=True)
    both = both.agg(*[F.max(f"b{i}").alias(f"b{i}") for i in range(len(mine))],
                    *[F.max(f"a{i}").alias(f"a{i}") for i in range(len(mine))])
    return both.select(F.explode(F.array(*pairs)).alias("r")).select("r.*")
