"""Vendor feed batches: quarantine of failed batches and decoding of column-major responses.

A batch is one vendor response ``(Codes, Fields, Times, Data)``.  Decoding explodes a
batch's own arrays, so the work per row is bounded by the size of that response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelops.operators.bars import keep_last, nan_to_null
from panelops.operators.calendar import filter_trading_days, nth_trading_day_before

LOOKBACK_TRADING_DAYS = 3
EMPTY_MARKER = "NONE!"
UNREADABLE_MARKER = "0"


def batch_start(batches: DataFrame, calendar: DataFrame, code_map: DataFrame, lookback: int = LOOKBACK_TRADING_DAYS) -> DataFrame:
    """Add ``start``: the later of the ``lookback``-th trading day before ``request_date``
    and the first day the symbol's code appears in the code map."""
    nth = nth_trading_day_before(batches, calendar, lookback, "request_date", "_lookback_start")
    listed = code_map.groupBy(F.col("code").alias("symbol")).agg(F.min("date").alias("_listed"))
    b = batches.join(F.broadcast(nth), "request_date", "left").join(listed, "symbol", "left")
    return b.withColumn("start", F.greatest("_lookback_start", "_listed")).drop("_lookback_start", "_listed")


def _well_formed(codes_n: int | None = 1) -> Column:
    n_fields = F.size("Fields")
    n_times = F.size("Times")
    inner_ok = F.forall("Data", lambda a: F.coalesce(F.size(a), F.lit(-1)) == n_times)
    ok = (F.size("Data") == n_fields) & inner_ok
    if codes_n is not None:
        ok = ok & (F.size("Codes") == codes_n)
    return ok


def classify_batches(batches: DataFrame) -> DataFrame:
    """Add ``outcome`` (``dropped``, ``failed`` or ``good``) and ``error_code``.

    In order: no time on or after ``start`` → dropped silently; a non-zero error code →
    failed with that code; empty ``Data`` → failed ``NONE!``; more or fewer than one code,
    not one data array per field, or an array not as long as ``Times`` → failed ``0``.
    """
    fresh = F.coalesce(F.exists("Times", lambda t: t >= F.col("start")), F.lit(False)) | F.col("start").isNull()
    error = (
        F.when(~fresh, F.lit(None))
        .when(F.col("ErrorCode") != 0, F.col("ErrorCode").cast("string"))
        .when(F.coalesce(F.size("Data"), F.lit(0)) <= 0, F.lit(EMPTY_MARKER))
        .when(~F.coalesce(_well_formed(1), F.lit(False)), F.lit(UNREADABLE_MARKER))
    )
    outcome = F.when(~fresh, F.lit("dropped")).when(error.isNotNull(), F.lit("failed")).otherwise(F.lit("good"))
    return batches.withColumn("error_code", error).withColumn("outcome", outcome)


def quarantine(batches: DataFrame) -> DataFrame:
    """Failed batches: ``(seq, rule, symbol, request_date, error_code)``."""
    return classify_batches(batches).where(F.col("outcome") == "failed").select("seq", "rule", "symbol", "request_date", "error_code")


def decode_time_series(batches: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
    """Column-major batches for one code (``Data[f][t]`` is field ``f`` on time ``t``) →
    ``(date, code, field, data, seq)`` rows with a value that is neither null nor NaN."""
    renames = renames or {}
    b = batches.select("seq", F.col("Codes").getItem(0).alias("code"), "Times", "Data", F.posexplode("Fields").alias("_f", "field"))
    b = b.select("seq", "code", "field", "Data", "_f", F.posexplode("Times").alias("_t", "date"))
    value = F.get(F.get(F.col("Data"), F.col("_f")), F.col("_t"))
    out = b.select("date", "code", "field", value.alias("data"), "seq").where(F.col("data").isNotNull() & ~F.isnan("data"))
    if renames:
        mapping = F.create_map(*[x for kv in renames.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
        out = out.withColumn("field", F.coalesce(F.try_element_at(mapping, F.col("field")), F.col("field")))
    return out


def decode_wide(batches: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Column-major batches for one code → ``code, date`` and one column per entry of ``columns`` (vendor field: column).

    The batch with the greatest ``seq`` gives the whole row of a code and date, also where it has no value; of a date that it
    lists twice, the later position counts.  NaN becomes null, a field that the batch lacks is null.
    """

    def value(field: str) -> Column:
        of_field = F.get(F.col("Data"), (F.array_position("Fields", F.lit(field)) - 1).cast("int"))
        return nan_to_null(F.get(of_field, F.col("_t")))

    days = batches.select("seq", F.get("Codes", 0).alias("code"), "Fields", "Data", F.posexplode("Times").alias("_t", "date"))
    rows = days.select("code", "date", "seq", "_t", *[value(field).alias(c) for field, c in columns.items()])
    return keep_last(rows, ["code", "date"], ["seq", "_t"], list(columns.values()))


def decode_cross_section(batches: DataFrame) -> DataFrame:
    """One-day batches for many codes (``Data[0][i]`` is the value for ``Codes[i]``) →
    ``(code, date, value, seq)``; malformed batches (Data not exactly one array as long as
    Codes, or Times not exactly one date) are skipped."""
    ok = (F.size("Times") == 1) & (F.size("Data") == 1) & (F.size(F.get(F.col("Data"), 0)) == F.size("Codes"))
    b = batches.where(F.coalesce(ok, F.lit(False)))
    b = b.select("seq", F.get(F.col("Times"), 0).alias("date"), F.get(F.col("Data"), 0).alias("_v"), F.posexplode("Codes").alias("_i", "code"))
    out = b.select("code", "date", F.get(F.col("_v"), F.col("_i")).alias("value"), "seq")
    return out.where(F.col("value").isNotNull() & ~F.isnan("value"))


def latest_by_seq(rows: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Overlapping batches resend the same key: the batch with the greatest ``seq`` wins."""
    return keep_last(rows, keys, ["seq"], values)


def in_trading_days(rows: DataFrame, calendar: DataFrame, date_col: str = "date") -> DataFrame:
    return filter_trading_days(rows, calendar, date_col)
