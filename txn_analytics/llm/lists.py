"""Column expressions over long lists, in time that grows with their length alone.

Spark computes an expression that a lambda names again for every element, and
copies a fold's whole state at every step. Here lists are bound to a variable
first, and folded in runs whose state stays small.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

RUN = 128


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often the body names it."""
    return F.transform(F.array(value), body)[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each of the integers ``values``, those before it combined; 0 for the first. ``combine`` is associative, as a sum or a maximum."""
    none = F.array().cast("array<int>")
    fold = lambda part: F.aggregate(part, F.lit(0), combine)

    def within(run: Column, before: Column) -> Column:
        step = lambda acc, x: F.struct(combine(acc["at"], x).alias("at"), F.array_append(acc["out"], acc["at"]).alias("out"))
        return F.aggregate(run, F.struct(before.alias("at"), none.alias("out")), step, lambda acc: acc["out"])

    def joined(runs: Column) -> Column:
        return bind(F.transform(runs, fold), lambda totals: F.flatten(F.transform(runs, lambda run, i: within(run, fold(F.slice(totals, F.lit(1), i))))))

    cut = lambda all_values: F.transform(F.sequence(F.lit(0), F.floor(F.size(all_values) / RUN).cast("int")), lambda i: F.slice(all_values, i * RUN + 1, F.lit(RUN)))
    return bind(values, lambda all_values: bind(cut(all_values), joined))
