"""Wide metric panels: splitting a statement feed into panels and unpivoting to long form."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelops.operators.bars import nan_to_null, restrict_to_universe
from panelops.operators.calendar import filter_trading_days
from panelops.session import checkpoint_root

# The statement feed's metric columns, grouped into panels in feed order.
PANELS = {
    "balance": [
        "total_assets", "total_liabilities", "total_equity", "cash_equivalents", "accounts_receivable",
        "inventory", "fixed_assets", "short_term_loan", "long_term_loan",
    ],
    "income": [
        "operating_revenue", "operating_cost", "gross_profit", "selling_expense", "admin_expense", "rd_expense",
        "financial_expense", "operating_profit", "net_profit", "net_profit_parent", "eps_basic",
    ],
    "cashflow": ["cfo", "cfi", "cff", "capex"],
}


class ConflictingRowsError(RuntimeError):
    """A key arrives more than once with different values."""


def conform_panel(feed: DataFrame, code_map: DataFrame, calendar: DataFrame, metrics: list[str]) -> DataFrame:
    """Rows dated on a trading day whose instrument is listed that day, re-keyed to ``code``,
    NaN turned into null and exact repeats collapsed.  A key repeated with different values
    is an error, raised before anything is written.

    The result feeds a check and several panel loads (each with a read-back count), so it is
    written once to the shared checkpoint folder instead of being recomputed for each."""
    rows = filter_trading_days(feed, calendar, "date")
    rows = restrict_to_universe(rows, code_map).select("order_book_id", "code", "date", *[nan_to_null(F.col(m)).alias(m) for m in metrics])
    checkpoint_root(feed.sparkSession)
    rows = rows.distinct().checkpoint(eager=True)
    conflict = rows.groupBy("order_book_id", "date").count().where(F.col("count") > 1).limit(1).collect()
    if conflict:
        raise ConflictingRowsError(f"key {conflict[0]['order_book_id']} {conflict[0]['date']} arrives with different values")
    return rows.drop("order_book_id")


def split_panels(rows: DataFrame, panels: dict[str, list[str]] = PANELS) -> dict[str, DataFrame]:
    """One wide ``(code, date, metrics...)`` frame per panel, each dropping its own empty rows."""
    return {name: rows.select("code", "date", *cols).dropna(how="all", subset=cols) for name, cols in panels.items()}


def panels_as_maps(wide: dict[str, DataFrame], panels: dict[str, list[str]] = PANELS) -> DataFrame:
    """``(panel, code, date, values)`` with ``values`` mapping every metric of the panel."""
    out = None
    for name, df in wide.items():
        cols = panels[name]
        m = F.map_from_arrays(F.array(*[F.lit(c) for c in cols]), F.array(*[F.col(c).cast("double") for c in cols]))
        part = df.select(F.lit(name).alias("panel"), "code", "date", m.alias("values"))
        out = part if out is None else out.unionByName(part)
    return out


def unpivot_indicators(df: DataFrame, ids: list[str], fields: list[str] | None = None, field_col: str = "field", value_col: str = "data") -> DataFrame:
    """Wide → long ``(ids..., field, data)``, dropping null and NaN values."""
    fields = fields or [c for c in df.columns if c not in ids]
    long = df.unpivot(ids, [F.col(c).cast("double").alias(c) for c in fields], field_col, value_col)
    return long.where(F.col(value_col).isNotNull() & ~F.isnan(value_col)).withColumn(field_col, F.lower(F.col(field_col)))
