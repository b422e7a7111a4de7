"""Silver and gold datasets, the research scans, notebook analyses, dashboard
datasets and quality checks, each built from the landed bronze candles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candleforge import AS_OF_DEFAULT
from candleforge.functions.timecols import as_epoch_seconds, ts_lit

DAY = 86_400
HOUR = 3_600
from candleforge.operators import analysis, gold, quality, scans, serving, silver
from candleforge.sources.tables import read_table


# -- shared inputs ----------------------------------------------------------

def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bronze_klines")


def stg(spark: SparkSession, data_dir: str, since_s: int | None = None, until_s: int | None = None) -> DataFrame:
    """Staging candles, optionally only those with ``since_s <= open_time <= until_s`` (epoch seconds).

    The bound is applied to the landed epoch-ms column before deduplication:
    every version of a candle key shares its truncated second, so whole keys
    are kept or dropped, and the predicate reaches the Parquet reader, which
    skips row groups outside the range.
    """
    rows = bronze(spark, data_dir)
    ms = F.col("open_time")
    if since_s is not None:
        rows = rows.filter(ms >= F.lit(int(since_s) * 1000))
    if until_s is not None:
        rows = rows.filter(ms < F.lit((int(until_s) + 1) * 1000))
    return silver.stg_klines(rows)


def fact(spark: SparkSession, data_dir: str, as_of=None, seconds: int | None = None) -> DataFrame:
    """The candle fact; with ``as_of`` (and a look-back in ``seconds``) only that time range is read."""
    if as_of is None:
        return gold.fact_candles(stg(spark, data_dir))
    end = as_of_seconds(as_of)
    return gold.fact_candles(stg(spark, data_dir, None if seconds is None else end - seconds, end))


def daily_from_stg(stg_rows: DataFrame, as_of=None) -> DataFrame:
    rows = gold.one_minute(stg_rows)
    if as_of is not None:
        rows = rows.filter(F.col("open_time") <= ts_lit(as_of_seconds(as_of)))
    return gold.daily_candles(rows)


def mart_from_stg(stg_rows: DataFrame, as_of=None) -> DataFrame:
    return gold.mart_volatility(gold.daily_returns(daily_from_stg(stg_rows, as_of)))


def as_of_seconds(as_of) -> int:
    return as_epoch_seconds(as_of)


def _fact_and_mart(spark, data_dir, as_of, days: int = 30):
    end = as_of_seconds(as_of)
    s = stg(spark, data_dir, None, end)
    recent = s.filter(F.col("open_time") >= ts_lit(end - days * DAY))
    return gold.fact_candles(recent), mart_from_stg(s, as_of)


# -- silver and gold ----------------------------------------------------------

def silver_from_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return silver.silver_from_bronze(bronze(spark, data_dir))


def stg_klines(spark: SparkSession, data_dir: str) -> DataFrame:
    return stg(spark, data_dir)


def lookback_candles(spark: SparkSession, data_dir: str, as_of=AS_OF_DEFAULT, days: int = 90, interval: str = "1m") -> DataFrame:
    end = as_of_seconds(as_of)
    t = F.col("open_time")
    return stg(spark, data_dir, end - days * 86_400, end).filter(
        (F.col("interval") == interval) & F.col("exchange").isNotNull() & F.col("symbol").isNotNull()
        & (t >= ts_lit(end - days * 86_400)) & (t <= ts_lit(end))
    ).select("exchange", "symbol", "open_time", "open", "high", "low", "close", "volume")


def fact_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return fact(spark, data_dir)


def daily_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_from_stg(stg(spark, data_dir))


def hourly_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.hourly_candles(gold.one_minute(stg(spark, data_dir)))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.daily_returns(daily_candles(spark, data_dir))


def mart_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    return mart_from_stg(stg(spark, data_dir))


def market_regime(spark: SparkSession, data_dir: str) -> DataFrame:
    return gold.market_regime(daily_candles(spark, data_dir))


def regime_batch_job(spark: SparkSession, data_dir: str, as_of=AS_OF_DEFAULT, days: int = 90) -> DataFrame:
    """Regime rows of the last ``days`` days as of ``as_of``; earlier days only warm the windows up.

    Windows count rows, so the warm-up of a sparse market can reach far back:
    the daily candles of all history up to ``as_of`` feed the windows (one
    small row per market-day), and only days from ``date(as_of) - days`` on are
    kept.
    """
    end = as_of_seconds(as_of)
    daily = daily_from_stg(stg(spark, data_dir), end)
    regime = gold.market_regime(daily, computed_at=ts_lit(end))
    first_day = (end // 86_400 - days) * 86_400
    return regime.filter(F.col("trade_date") >= ts_lit(first_day))


def exchange_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return analysis.exchange_spread(stg(spark, data_dir))


# -- research scans -----------------------------------------------------------

def unusual_volume(spark, data_dir, as_of=AS_OF_DEFAULT, days: int = 30):
    return scans.unusual_volume(fact(spark, data_dir, as_of, days * DAY), as_of, days)


def volatility_scan(spark, data_dir, as_of=AS_OF_DEFAULT):
    return scans.volatility_scan(mart_from_stg(stg(spark, data_dir), as_of))


def volatility_scan_notebook(spark, data_dir, as_of=AS_OF_DEFAULT):
    return scans.volatility_scan_notebook(mart_from_stg(stg(spark, data_dir), as_of))


def top_movers(spark, data_dir, as_of=AS_OF_DEFAULT, hours: int = 24):
    return scans.top_movers(fact(spark, data_dir, as_of, hours * HOUR), as_of, hours)


def top_movers_by_symbol(spark, data_dir, as_of=AS_OF_DEFAULT, hours: int = 24):
    return scans.top_movers_by_symbol(fact(spark, data_dir, as_of, hours * HOUR), as_of, hours)


def price_volume_divergence(spark, data_dir, as_of=AS_OF_DEFAULT, days: int = 7):
    return scans.price_volume_divergence(fact(spark, data_dir, as_of, days * DAY), as_of, days)


def range_anomalies(spark, data_dir, as_of=AS_OF_DEFAULT, z: float = 3.0, limit: int = 50):
    return scans.range_anomalies(fact(spark, data_dir, as_of, 7 * DAY), as_of, z, limit)


def regime_summary(spark, data_dir, as_of=AS_OF_DEFAULT, days: int = 30):
    f, m = _fact_and_mart(spark, data_dir, as_of, days)
    return scans.regime_summary(f, m, as_of, days)


def long_wicks(spark, data_dir, as_of=AS_OF_DEFAULT, ratio: float = 2.0, limit: int = 50):
    return scans.long_wicks(fact(spark, data_dir, as_of, DAY), as_of, ratio, limit)


def active_symbols(spark, data_dir, as_of=AS_OF_DEFAULT):
    return scans.active_symbols(fact(spark, data_dir, as_of, DAY), as_of)


def breakout_candidates(spark, data_dir, as_of=AS_OF_DEFAULT, days: int = 30, near: float = 0.005):
    return scans.breakout_candidates(fact(spark, data_dir, as_of, days * DAY), as_of, days, near)


def data_health(spark, data_dir, as_of=AS_OF_DEFAULT):
    return scans.data_health(stg(spark, data_dir), as_of)


# -- notebook analyses --------------------------------------------------------

def hourly_quote_volume(spark, data_dir, as_of=AS_OF_DEFAULT):
    return analysis.hourly_quote_volume(fact(spark, data_dir, as_of, DAY), as_of)


def regime_map(spark, data_dir, as_of=AS_OF_DEFAULT, days: int = 30):
    f, m = _fact_and_mart(spark, data_dir, as_of, days)
    return analysis.regime_map(f, m, as_of, days)


def volatility_timeline(spark, data_dir):
    return analysis.volatility_timeline(mart_volatility(spark, data_dir))


def candle_stats(spark, data_dir, as_of=AS_OF_DEFAULT, days: int = 30):
    return analysis.candle_stats(fact(spark, data_dir, as_of, days * DAY), as_of, days)


def return_histogram(spark, data_dir, as_of=AS_OF_DEFAULT, days: int = 30, bins: int = 100, clip: float = 5.0):
    return analysis.return_histogram(fact(spark, data_dir, as_of, days * DAY), as_of, days, bins, clip)


def intraday_volume_profile(spark, data_dir, as_of=AS_OF_DEFAULT, days: int = 30):
    return analysis.intraday_volume_profile(fact(spark, data_dir, as_of, days * DAY), as_of, days)


def rebased_performance(spark, data_dir, as_of=AS_OF_DEFAULT, days: int = 30):
    return analysis.rebased_performance(fact(spark, data_dir, as_of, days * DAY), as_of, days)


def return_correlation(spark, data_dir, as_of=AS_OF_DEFAULT, days: int = 30):
    return analysis.return_correlation(fact(spark, data_dir, as_of, days * DAY), as_of, days)


def volume_dominance(spark, data_dir, as_of=AS_OF_DEFAULT, days: int = 30):
    return analysis.volume_dominance(fact(spark, data_dir, as_of, days * DAY), as_of, days)


def risk_return(spark, data_dir, as_of=AS_OF_DEFAULT, days: int = 30):
    f, m = _fact_and_mart(spark, data_dir, as_of, days)
    return analysis.risk_return(f, m, as_of, days)


def bull_bear_ratio(spark, data_dir, as_of=AS_OF_DEFAULT, days: int = 30):
    return analysis.bull_bear_ratio(fact(spark, data_dir, as_of, days * DAY), as_of, days)


# -- dashboard ----------------------------------------------------------------

def market_history(spark, data_dir):
    s = stg(spark, data_dir)
    return serving.market_history(daily_from_stg(s), mart_from_stg(s))


def regime_feed(spark, data_dir, limit: int = 50):
    return serving.regime_feed(market_regime(spark, data_dir), limit)


# -- quality ------------------------------------------------------------------

def stale_symbols(spark, data_dir, as_of=AS_OF_DEFAULT, seconds: int = 7_200):
    return quality.stale_symbols(stg(spark, data_dir), as_of, seconds)


def thin_symbols(spark, data_dir, as_of=AS_OF_DEFAULT, minimum: int = 1_000):
    return quality.thin_symbols(stg(spark, data_dir), as_of, minimum)


def accepted_values(spark, data_dir):
    s = stg(spark, data_dir)
    return quality.accepted_values(s, gold.fact_candles(s))


def not_null_checks(spark, data_dir):
    s = stg(spark, data_dir)
    return quality.not_null_checks(
        {"stg_klines": s, "fact_candles": gold.fact_candles(s), "mart_volatility": mart_from_stg(s)}
    )


def gate_checks(stg_rows: DataFrame, as_of=AS_OF_DEFAULT) -> list[quality.Check]:
    """The daily gate's checks in order: freshness, model tests, row counts."""
    models = {"stg_klines": stg_rows, "fact_candles": gold.fact_candles(stg_rows), "mart_volatility": mart_from_stg(stg_rows)}
    return [
        quality.Check("freshness", lambda: quality.stale_symbols(stg_rows, as_of)),
        quality.Check("accepted_values", lambda: quality.accepted_values(stg_rows, models["fact_candles"])),
        quality.Check("not_null", lambda: quality.not_null_checks(models).filter(F.col("null_rows") > 0)),
        quality.Check("row_count", lambda: quality.thin_symbols(stg_rows, as_of)),
    ]


def quality_gate(spark, data_dir, as_of=AS_OF_DEFAULT, raise_on_failure: bool = False):
    """The gate's report; pass ``raise_on_failure=True`` to stop with the offending rows."""
    s = stg(spark, data_dir).persist()
    try:
        return quality.quality_gate(spark, gate_checks(s, as_of), raise_on_failure=raise_on_failure)
    finally:
        s.unpersist()
