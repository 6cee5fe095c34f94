"""Pages of a result in a given order: by number, or from where the last page ended.

An order is a list of column names, largest first where a name starts with a minus.  It must
be total, so that no two rows may change places between two pages.  Nulls come first where
the smallest value does, and last where the largest does.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _sorting(order: list[str]) -> list[Column]:
    return [F.desc_nulls_last(c[1:]) if c.startswith("-") else F.asc_nulls_first(c) for c in order]


def page_number(rows: DataFrame, order: list[str], page: int, size: int) -> DataFrame:
    """Page ``page``, counted from 1, with each row's ``position`` in the whole result.

    Every task passes on only the rows up to the page's end; a page past the end is empty.
    """
    before = (page - 1) * size
    chosen = rows.orderBy(*_sorting(order)).offset(before).limit(size)
    return chosen.select((F.row_number().over(Window.orderBy(*_sorting(order))) + before).cast("bigint").alias("position"), "*")


def _comes_after(name: str, value: Any) -> Column:
    column = F.col(name.removeprefix("-"))
    if name.startswith("-"):
        return F.lit(False) if value is None else column.isNull() | (column < F.lit(value))
    return column.isNotNull() if value is None else F.coalesce(column > F.lit(value), F.lit(False))


def page_after(rows: DataFrame, order: list[str], last: Mapping[str, Any] | None, size: int) -> DataFrame:
    """The next ``size`` rows after the row ``last`` of the page before; the first page if it is None.

    What comes before is filtered out at the scan, so a late page costs no more than an early one.
    """
    if last is not None:
        names = [c.removeprefix("-") for c in order]
        steps = [reduce(Column.__and__, [F.col(n).eqNullSafe(F.lit(last[n])) for n in names[:i]], _comes_after(c, last[names[i]]))
                 for i, c in enumerate(order)]
        rows = rows.where(reduce(Column.__or__, steps))
    return rows.orderBy(*_sorting(order)).limit(size)
