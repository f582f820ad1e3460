"""Table constraints as data-quality checks.

Each check yields a rule name when a row breaks it.  ``with_violations`` gathers
the names into a sorted ``violations`` array and ``accepted`` is true exactly when
that array is empty, so one pass marks every row and nothing is dropped.

Rule names: ``not_null:<col>``, ``domain:<col>``, ``too_long:<col>``,
``out_of_range:<col>``, ``missing_parent:<col>`` and ``duplicate_key``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.schemas import MAX_TEXT, TableContract

VIOLATIONS = "violations"
ACCEPTED = "accepted"


def check_not_null(cols: Iterable[str]) -> list[Column]:
    """A value is required."""
    return [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in cols]


def check_domain(col: str, allowed: Sequence[str]) -> Column:
    """The value must be one of the codes exactly (case and blanks count); null passes."""
    return F.when(F.col(col).isNotNull() & ~F.col(col).isin(*allowed), F.lit(f"domain:{col}"))


def check_length(col: str, max_chars: int = MAX_TEXT) -> Column:
    """Text may hold at most ``max_chars`` Unicode characters."""
    return F.when(F.char_length(F.col(col)) > max_chars, F.lit(f"too_long:{col}"))


def check_decimal_fits(col: str, precision: int, scale: int) -> Column:
    """The value must fit decimal(precision, scale): |x| < 10^(precision - scale)."""
    bound = F.lit(10 ** (precision - scale)).cast("decimal(38,0)")
    return F.when(F.abs(F.col(col)) >= bound, F.lit(f"out_of_range:{col}"))


def row_rules(contract: TableContract) -> list[Column]:
    """All checks of a contract that look at one row alone."""
    rules = check_not_null(contract.required)
    rules += [check_domain(c, codes) for c, codes in contract.domains.items()]
    rules += [check_length(c) for c in contract.bounded_text]
    rules += [check_decimal_fits(c, 10, 2) for c in contract.money]
    return rules


def with_violations(df: DataFrame, rules: Sequence[Column]) -> DataFrame:
    """Add the sorted array of broken rule names."""
    found = F.array_compact(F.array(*rules)) if rules else F.array().cast("array<string>")
    return df.withColumn(VIOLATIONS, F.array_sort(found))


def check_foreign_key(df: DataFrame, col: str, parent_keys: DataFrame,
                      parent_col: str | None = None) -> DataFrame:
    """Add ``missing_parent:<col>`` when a non-null ``col`` has no row in ``parent_keys``.

    ``parent_keys`` is reduced to its distinct keys first, so the join never
    multiplies rows.  Adaptive execution broadcasts it when its measured size is
    small and otherwise shuffles both sides (splitting skewed child keys).
    """
    parent_col = parent_col or col
    flag = f"_has_parent_{col}"
    keys = (parent_keys.select(F.col(parent_col).alias(col)).where(F.col(col).isNotNull())
            .distinct().withColumn(flag, F.lit(True)))
    joined = df.join(keys, on=col, how="left")
    rule = F.when(F.col(col).isNotNull() & F.col(flag).isNull(), F.lit(f"missing_parent:{col}"))
    return (joined.withColumn(VIOLATIONS, F.array_sort(F.array_compact(
        F.concat(F.col(VIOLATIONS), F.array(rule))))).drop(flag))


def check_primary_key(df: DataFrame, keys: Sequence[str], position: str) -> DataFrame:
    """Add ``duplicate_key`` when an earlier row (by ``position``) with the same key
    passed every other rule.  Run it after all other checks.

    The first passing position per key is found with a grouped aggregate (combined
    map-side, so a key held by a third of the rows costs no more than any other) and
    joined back on the key.
    """
    first = "_first_passing"
    firsts = (df.where(F.size(VIOLATIONS) == 0)
              .groupBy(*keys).agg(F.min(position).alias(first)))
    joined = df.join(firsts, on=list(keys), how="left")
    dup = F.when(F.col(first).isNotNull() & (F.col(first) < F.col(position)),
                 F.lit("duplicate_key"))
    return (joined.withColumn(VIOLATIONS, F.array_sort(F.array_compact(
        F.concat(F.col(VIOLATIONS), F.array(dup))))).drop(first))


def mark_accepted(df: DataFrame) -> DataFrame:
    return df.withColumn(ACCEPTED, F.size(VIOLATIONS) == 0)


def apply_defaults(df: DataFrame, defaults: dict[str, Column]) -> DataFrame:
    """Fill columns that are absent from the input with a default value.

    A column that is present keeps its values, nulls included: an explicit null is
    left for ``check_not_null`` to reject, as a database default would.
    """
    for name, value in defaults.items():
        if name not in df.columns:
            df = df.withColumn(name, value)
    return df


def conform(df: DataFrame, contract: TableContract) -> DataFrame:
    """Select the contract's columns by name, cast to their source types."""
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in contract.columns],
                     *[c for c in df.columns if c not in contract.column_names])
