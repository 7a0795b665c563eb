"""Rows held against a declared schema: what fits is typed, what doesn't is named with its reason."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstock.functions.numbers import MONEY


def _fits(value: Column, digits: int, decimals: int) -> Column:
    """Whether a decimal(38,20) holds no more digits than declared, trailing zeros aside; exact for every value."""
    rest = value % F.lit(1).cast("decimal(1,0)")
    finest = F.lit(f"1e-{decimals}").cast(T.DecimalType(decimals + 1, decimals))
    return ((rest.cast("decimal(20,20)") % finest) == 0) & (F.abs((value - rest).cast("decimal(18,0)")) < F.lit(10 ** (digits - decimals)).cast("decimal(38,0)"))


def _rules(rows: DataFrame, field: T.StructField) -> tuple[Column, dict[str, Column]]:
    """The typed column, and what breaks each rule of its declaration."""
    column, kind, broken = F.col(field.name), field.dataType, {}
    if not field.nullable:
        broken["not_null"] = column.isNull()
    if isinstance(kind, (T.VarcharType, T.CharType)):
        broken["max_length"] = F.length(column) > kind.length
        return column.cast("string"), broken
    typed = column if rows.schema[field.name].dataType == kind else column.try_cast(kind)
    if isinstance(kind, T.DecimalType):
        value = column if isinstance(rows.schema[field.name].dataType, T.DecimalType) else column.try_cast(MONEY)
        broken["type"] = column.isNotNull() & value.isNull()
        broken["precision"] = ~_fits(value.cast(MONEY), kind.precision, kind.scale)
    elif typed is not column:
        broken["type"] = column.isNotNull() & typed.isNull()
    return typed, broken


def conform(rows: DataFrame, declared: str, shown: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows that fit the ``declared`` schema, typed by it, and one row for each broken rule of the others.

    ``declared`` is a DDL string; columns it doesn't name pass as they are.  The
    rules are ``not_null``, ``max_length`` (of a varchar, in characters),
    ``precision`` (nothing is rounded to fit a decimal) and ``type`` (a value
    that cannot be read as its type).  A NULL breaks only ``not_null``.  Broken
    rules carry the columns ``shown``, and ``column_name`` and ``rule``.
    """
    typed, checks = {}, []
    for field in T.StructType.fromDDL(declared):
        typed[field.name], broken = _rules(rows, field)
        checks += [F.when(condition, F.struct(F.lit(field.name).alias("column_name"), F.lit(rule).alias("rule")))
                   for rule, condition in broken.items()]
    tagged = rows.withColumn("_broken", F.array_compact(F.array(*checks)))
    passed = tagged.where(F.size("_broken") == 0).drop("_broken").withColumns(typed)
    return passed, tagged.select(*shown, F.inline("_broken"))
