"""candleforge: market candle (OHLCV) analytics on Apache Spark.

The package turns landed exchange data (REST candle pages, WebSocket frames,
a tick topic, coin-ranking pages and a bronze candle table) into deduplicated
silver candles, gold marts (candle fact, daily and hourly candles, returns,
realised volatility, market regimes, coin dimension), research scans,
notebook-style analyses, dashboard datasets, streaming signals and data
quality checks.  Every operator is a ``DataFrame -> DataFrame`` function that
Catalyst plans; the only Python code on executors is the per-series state
function of the live signal detector.
"""

AS_OF_DEFAULT = "2026-12-01 00:00:00"
