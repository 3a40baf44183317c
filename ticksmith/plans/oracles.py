"""The DuckDB SQL of each query that has one, by query name."""

from ticksmith.plans import point_jobs, stored_jobs

ORACLES: dict[str, str] = {
    "overbought_oversold_hours": stored_jobs.OVERBOUGHT_OVERSOLD_HOURS_SQL,
    "list_symbols": stored_jobs.LIST_SYMBOLS_SQL,
    "coverage": stored_jobs.COVERAGE_SQL,
    "rsi_extremes": stored_jobs.RSI_EXTREMES_SQL,
    "signals": stored_jobs.SIGNALS_SQL,
    "unreliable_rsi": stored_jobs.UNRELIABLE_RSI_SQL,
    "train_eval_split": stored_jobs.TRAIN_EVAL_SPLIT_SQL,
    "enough_rows": stored_jobs.ENOUGH_ROWS_SQL,
    "latest_price": stored_jobs.LATEST_PRICE_SQL,
    "first_hours": stored_jobs.FIRST_HOURS_SQL,
    "series_range": stored_jobs.SERIES_RANGE_SQL,
    "select_series": point_jobs.SELECT_SERIES_SQL,
    "bars": point_jobs.BARS_SQL,
    "fill_gaps_ttl": point_jobs.FILL_GAPS_TTL_SQL,
}
