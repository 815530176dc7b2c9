"""Reconciliation: cell-level comparison of a formal and a test table, and snapshot diffs.

Both sides are read once and grouped by key together; every difference stays a
distributed row.  Cell comparison is one projection over all value columns (an array of
``(column, formal, test)`` structs exploded after a filter), not a chain of per-column joins,
so it holds for tables several hundred columns wide.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelops.sources.sinks import stored_copy

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def side_of() -> Column:
    """``left_only``, ``right_only`` or ``both`` for a row of :func:`align`."""
    return F.when(F.col("n_test") == 0, "left_only").when(F.col("n_formal") == 0, "right_only").otherwise("both").alias("side")


def align(formal: DataFrame, test: DataFrame, keys: list[str], order: list[str] = ()) -> DataFrame:
    """One row per key of either table: its number of rows on each side and the last one of each by ``order``.

    Columns are the keys (nulls match each other), ``n_formal``, ``n_test`` and the structs ``f`` and ``t``, null where a
    side lacks the key.  Both tables are read once and meet in one grouping, which combines repeated keys before the shuffle.
    """

    def tagged(df: DataFrame, name: str) -> DataFrame:
        rest = [c for c in df.columns if c not in keys and c not in order]
        return df.select(*keys, F.struct(*order, *rest, F.lit(1).alias("_one")).alias(name))

    rows = tagged(formal, "f").unionByName(tagged(test, "t"), allowMissingColumns=True)
    return rows.groupBy(*keys).agg(F.count("f").alias("n_formal"), F.count("t").alias("n_test"), F.max("f").alias("f"), F.max("t").alias("t"))


def diff_keys(formal: DataFrame, test: DataFrame, keys: list[str]) -> DataFrame:
    """Tag every key of two tables ``left_only``, ``right_only`` or ``both``."""
    return align(formal.select(*keys), test.select(*keys), keys).select(*keys, side_of())


def values_equal(f: Column, t: Column, numeric: bool, atol: float = 0.0, rtol: float = 0.0) -> Column:
    """Cell equality.

    Numbers (as doubles): both missing (null or NaN) are equal; infinities equal only the
    same infinity; finite values are equal when ``|f - t| <= atol + rtol * |t|``.
    Other types compare as text, two nulls being equal.
    """
    if not numeric:
        return f.cast("string").eqNullSafe(t.cast("string"))
    fd, td = f.cast("double"), t.cast("double")
    f_missing = fd.isNull() | F.isnan(fd)
    t_missing = td.isNull() | F.isnan(td)
    inf = F.lit(float("inf"))
    f_inf = (fd == inf) | (fd == -inf)
    t_inf = (td == inf) | (td == -inf)
    close = F.abs(fd - td) <= F.lit(atol) + F.lit(rtol) * F.abs(td)
    return (
        F.when(f_missing & t_missing, F.lit(True))
        .when(f_missing | t_missing, F.lit(False))
        .when(f_inf | t_inf, fd == td)
        .otherwise(close)
    )


def _shared_value_columns(formal: DataFrame, test: DataFrame, keys: list[str], skip: list[str]) -> list[tuple[str, bool]]:
    tcols = {f.name: f.dataType for f in test.schema.fields}
    out = []
    for fld in formal.schema.fields:
        if fld.name in keys or fld.name in skip or fld.name not in tcols:
            continue
        numeric = isinstance(fld.dataType, NUMERIC) and isinstance(tcols[fld.name], NUMERIC)
        out.append((fld.name, numeric))
    return out


def unequal_cells(cols: list[tuple[str, bool]], atol: float, rtol: float) -> Column:
    """Array of ``(column, formal_value, test_value)`` for the unequal cells of a row of :func:`align` that both sides have."""
    items = []
    for c, numeric in cols:
        f, t = F.col("f")[c], F.col("t")[c]
        shown = "double" if numeric else "string"
        cell = F.struct(F.lit(c).alias("column"), f.cast(shown).alias("formal_value"), t.cast(shown).alias("test_value"))
        items.append(F.when(~values_equal(f, t, numeric, atol, rtol), cell))
    both = (F.col("n_formal") > 0) & (F.col("n_test") > 0)
    return F.when(both, F.array_compact(F.array(*items))) if items else F.lit(None)


def diff_cells(formal: DataFrame, test: DataFrame, keys: list[str], order: list[str] = (), atol: float = 0.0, rtol: float = 0.0) -> DataFrame:
    """``(keys, column, formal_value, test_value)`` for each unequal cell among shared keys, by the last row of each key."""
    cols = _shared_value_columns(formal, test, keys, list(order))
    return align(formal, test, keys, order).select(*keys, F.inline(unequal_cells(cols, atol, rtol)))


def column_summary(formal: DataFrame, test: DataFrame, keys: list[str], order: list[str], by: str, atol: float = 0.0, rtol: float = 0.0) -> DataFrame:
    """``by, column, side, n_common, n_diff`` for every column that either table has.

    Each side keeps its last row per key.  ``side`` tells whether one table lacks the column, which leaves
    ``n_diff`` null; ``n_common`` counts the keys on both sides.  A missing key column is an error.
    """
    require_keys(formal, test, keys)
    both = (F.col("n_formal") > 0) & (F.col("n_test") > 0)
    shared = dict(_shared_value_columns(formal, test, keys, order))
    one_sided = one_sided_columns(formal, test)
    counts = [F.count_if(both & ~values_equal(F.col("f")[c], F.col("t")[c], numeric, atol, rtol)).alias(f"n_{c}") for c, numeric in shared.items()]
    per_day = align(formal, test, keys, order).groupBy(by).agg(F.count_if(both).alias("n_common"), *counts)
    rows = [F.struct(F.lit(c).alias("column"), F.lit("both").alias("side"), F.col(f"n_{c}").alias("n_diff")) for c in shared]
    rows += [F.struct(F.lit(c).alias("column"), F.lit(side).alias("side"), F.lit(None).cast("bigint").alias("n_diff")) for c, side in one_sided.items()]
    return per_day.select(by, "n_common", F.inline(F.array(*rows))).select(by, "column", "side", "n_common", "n_diff")


def one_sided_columns(formal: DataFrame, test: DataFrame) -> dict[str, str]:
    """Columns that only one table has, with ``formal_only`` or ``test_only``."""
    only = {c: "formal_only" for c in formal.columns if c not in test.columns}
    return only | {c: "test_only" for c in test.columns if c not in formal.columns}


def require_keys(formal: DataFrame, test: DataFrame, keys: list[str]) -> None:
    missing = [k for k in keys if k not in formal.columns or k not in test.columns]
    if missing:
        raise ValueError(f"key columns missing on one side: {', '.join(missing)}")


def compare(formal: DataFrame, test: DataFrame, keys: list[str], order: list[str], by: str, atol: float = 0.0, rtol: float = 0.0) -> dict[str, DataFrame]:
    """Full comparison of two tables per ``by`` value (e.g. per day).

    Both tables are aligned once, and the result is stored; all reports are taken from it:
    ``formal_dups``/``test_dups`` (all rows of repeated keys, the only report that looks them up in the tables),
    ``key_diff`` (side per key), ``formal_only_rows``/``test_only_rows``, ``cell_diffs`` and ``summary`` (one row per ``by``
    value on either side).  ``identical`` needs no one-sided key or column, no repeated key and no unequal cell.
    """
    require_keys(formal, test, keys)
    cols = _shared_value_columns(formal, test, keys, list(order))
    aligned = stored_copy(align(formal, test, keys, order).withColumn("cells", unequal_cells(cols, atol, rtol)), "aligned-tables")
    one_side = {"formal": F.col("n_test") == 0, "test": F.col("n_formal") == 0}
    counts = {
        "formal_rows": F.sum("n_formal"), "test_rows": F.sum("n_test"), "formal_dups": F.count_if(F.col("n_formal") > 1), "test_dups": F.count_if(F.col("n_test") > 1),
        "common_keys": F.count_if(~one_side["formal"] & ~one_side["test"]), "formal_only": F.count_if(one_side["formal"]), "test_only": F.count_if(one_side["test"]),
        "diff_rows": F.count_if(F.size("cells") > 0), "diff_cells": F.sum(F.coalesce(F.array_size("cells"), F.lit(0))).cast("long"),
    }
    summary = aligned.groupBy(by).agg(*[c.alias(name) for name, c in counts.items()])
    faults = F.col("formal_only") + F.col("test_only") + F.col("formal_dups") + F.col("test_dups") + F.col("diff_cells")
    report = {
        "key_diff": aligned.select(*keys, side_of()),
        "cell_diffs": aligned.select(*keys, F.inline("cells")),
        "summary": summary.withColumn("identical", (faults == 0) & F.lit(not one_sided_columns(formal, test))),
    }
    for name, df, last in (("formal", formal, "f"), ("test", test, "t")):
        repeated = aligned.where(F.col(f"n_{name}") > 1).select(*[F.col(k).alias(f"_{k}") for k in keys], F.col(f"n_{name}").alias("n"))
        same = reduce(and_, [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys])
        report[f"{name}_dups"] = df.join(repeated, same).select(*df.columns, "n")
        report[f"{name}_only_rows"] = aligned.where(one_side[name]).select(*keys, *[F.col(last)[c].alias(c) for c in df.columns if c not in keys])
    return report


def write_compare_report(result: dict[str, DataFrame], folder: str, by: str) -> None:
    """Per ``by`` value: CSV reports of duplicates on each side, rows only on each side and
    cell differences, and a JSON summary."""
    for name in ("formal_dups", "test_dups", "formal_only_rows", "test_only_rows", "cell_diffs"):
        # Gathered by day, so that a day has few files; a day with very many rows is split.
        result[name].hint("rebalance", by).write.mode("errorifexists").partitionBy(by).option("header", True).csv(f"{folder}/{name}")
    tasks = result["summary"].sparkSession.sparkContext.defaultParallelism  # creating files takes longer than filling them
    result["summary"].repartition(tasks, by).write.mode("errorifexists").partitionBy(by).json(f"{folder}/summary")


def snapshot_diff(new: DataFrame, current: DataFrame, keys: list[str]) -> tuple[DataFrame, DataFrame]:
    """Key difference both ways: (inserts, deletes).  A changed non-key value is no difference."""
    inserts = new.join(current.select(*keys), keys, "left_anti")
    deletes = current.join(new.select(*keys), keys, "left_anti")
    return inserts, deletes
