"""Split a stream into named routes, select a route, and merge streams back.

Routes are a tag column (``array<string>``), so splitting is a projection and selecting a
route is a filter; neither moves data. Merging is a union by column name; "connecting" two
streams maps each side with its own projection before the union. Nothing is matched or
joined.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def split_routes(df: DataFrame, rules: list[tuple[str, Column]], otherwise: str,
                 out: str = "routes") -> DataFrame:
    """Adds ``out``: the names of the rules whose condition is true, or ``[otherwise]`` if
    none is. A null condition counts as false."""
    tags = [F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in rules]
    chosen = F.filter(F.array(*tags), lambda t: t.isNotNull())
    return df.withColumn(out, F.when(F.size(chosen) > 0, chosen).otherwise(F.array(F.lit(otherwise))))


def select_route(df: DataFrame, name: str, routes: str = "routes") -> DataFrame:
    """Rows tagged with route ``name``, without the tag column."""
    return df.where(F.array_contains(F.col(routes), name)).drop(routes)


def connect_map(left: DataFrame, right: DataFrame, left_fn: Callable[[DataFrame], DataFrame],
                right_fn: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Map each side with its own function to one schema and merge, keeping duplicates."""
    return left_fn(left).unionByName(right_fn(right))


def merge_routes(tagged: DataFrame, mappers: dict[str, dict[str, Column]],
                 routes: str = "routes") -> DataFrame:
    """Selects several routes of one tagged stream, maps each with its own projection and
    merges them, in one pass: each row is emitted once per route it carries among
    ``mappers`` (as selecting every route and merging would), with that route's columns.

    ``mappers`` maps a route name to its output columns by name; every route gives the same
    names. Unlike separate selections joined by a union, the input is read and decoded once.
    """
    names = list(mappers)
    outputs = list(mappers[names[0]])
    if any(list(m) != outputs for m in mappers.values()):
        raise ValueError("every route must give the same output columns")
    per_route = (tagged.select("*", F.explode(F.col(routes)).alias("__route"))
                 .where(F.col("__route").isin(names)))
    cols = []
    for out in outputs:
        expr = None
        for route in names:
            test = F.col("__route") == route
            expr = F.when(test, mappers[route][out]) if expr is None else expr.when(test, mappers[route][out])
        cols.append(expr.alias(out))
    return per_route.select(*cols)


def union_all(*frames: DataFrame) -> DataFrame:
    """Merge frames of one schema, keeping duplicates."""
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other)
    return out


def route_totals(tagged: DataFrame, names: list[str], routes: str = "routes",
                 out_name: str = "route", out_count: str = "cnt") -> DataFrame:
    """One row per route name (including routes with no rows, count 0): how many rows carry
    it. A single global aggregate with a partial step in every task, then a tiny unpivot."""
    sums = tagged.agg(*[F.count(F.when(F.array_contains(F.col(routes), n), 1)).alias(f"__r{i}")
                        for i, n in enumerate(names)])
    stack = ", ".join(f"'{n}', __r{i}" for i, n in enumerate(names))
    return sums.selectExpr(f"stack({len(names)}, {stack}) AS ({out_name}, {out_count})") \
               .withColumn(out_count, F.col(out_count).cast("long"))
