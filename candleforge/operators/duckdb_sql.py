"""Independent DuckDB statements of what the candle datasets return.

Each constant is one SQL query over the landed tables registered as views
under their names (``bronze_klines`` ...).  They restate the definitions in
plain SQL, separately from the Spark plans, and the tests compare the two.
Times are produced as UTC ``TIMESTAMP`` values; ``as_of`` is
2026-12-01 00:00:00 UTC.
"""

AS_OF = "TIMESTAMP '2026-12-01 00:00:00'"

# Silver typing, staging dedup, candle fact, 1m daily candles, returns and the volatility mart.
_BASE = f"""
silver AS (
  SELECT exchange, symbol, "interval",
         make_timestamp((open_time // 1000) * 1000000) AS open_time,
         make_timestamp((close_time // 1000) * 1000000) AS close_time,
         open, high, low, close, volume, quote_asset_volume AS quote_volume, trade_count,
         make_timestamp(epoch_us(ingested_at)) AS ingested_at,
         CAST(make_timestamp((open_time // 1000) * 1000000) AS DATE) AS _partition_date,
         _source_file
  FROM bronze_klines
),
stg AS (
  SELECT * EXCLUDE (_rn, _source_file) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY exchange, symbol, "interval", open_time
      ORDER BY ingested_at DESC NULLS LAST, _source_file DESC NULLS LAST, trade_count DESC NULLS LAST,
               volume DESC NULLS LAST, close DESC NULLS LAST, high DESC NULLS LAST, low DESC NULLS LAST,
               open DESC NULLS LAST, quote_volume DESC NULLS LAST, close_time DESC NULLS LAST) AS _rn
    FROM silver) WHERE _rn = 1
),
fact AS (
  SELECT exchange, symbol, "interval", open_time, close_time, open, high, low, close, volume, quote_volume,
         trade_count, close - open AS price_change,
         round_even((close - open) / NULLIF(open, 0) * 100, 4) AS price_change_pct,
         high - low AS candle_range,
         CASE WHEN close >= open THEN 1 ELSE 0 END AS is_bullish,
         _partition_date
  FROM stg WHERE exchange IS NOT NULL AND symbol IS NOT NULL AND "interval" IS NOT NULL
),
m1 AS (SELECT * FROM stg WHERE "interval" = '1m' AND exchange IS NOT NULL AND symbol IS NOT NULL),
daily AS (
  SELECT exchange, symbol, CAST(open_time AS DATE) AS trade_date,
         arg_min_null(open, open_time) AS day_open, max(high) AS day_high, min(low) AS day_low,
         arg_max_null(close, open_time) AS day_close, sum(volume) AS day_volume,
         sum(quote_volume) AS day_quote_volume, CAST(sum(trade_count) AS BIGINT) AS day_trade_count
  FROM m1 GROUP BY ALL
),
rets AS (
  SELECT *, lag(day_close, 1, day_close) OVER (PARTITION BY exchange, symbol ORDER BY trade_date) AS prev_close
  FROM daily
),
returns AS (
  SELECT exchange, symbol, trade_date, day_close, prev_close,
         CASE WHEN prev_close > 0 THEN (CASE WHEN day_close / prev_close > 0 THEN ln(day_close / prev_close) END)
              ELSE 0 END AS log_return,
         greatest(day_high - day_low, abs(day_high - prev_close), abs(day_low - prev_close)) AS true_range
  FROM rets
),
mart AS (
  SELECT exchange, symbol, '1d' AS "interval", CAST(trade_date AS TIMESTAMP) AS window_start,
         CAST(trade_date AS TIMESTAMP) + INTERVAL 1 DAY AS window_end,
         round_even(stddev_samp(log_return) OVER (PARTITION BY exchange, symbol ORDER BY trade_date
                    ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) * sqrt(365), 6) AS realized_vol_7d,
         round_even(stddev_samp(log_return) OVER (PARTITION BY exchange, symbol ORDER BY trade_date
                    ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) * sqrt(365), 6) AS realized_vol_30d,
         round_even(avg(true_range) OVER (PARTITION BY exchange, symbol ORDER BY trade_date
                    ROWS BETWEEN 13 PRECEDING AND CURRENT ROW), 6) AS avg_true_range
  FROM returns
),
latest_mart AS (
  SELECT exchange, symbol, max(window_start) AS window_start,
         arg_max_null(realized_vol_7d, window_start) AS realized_vol_7d,
         arg_max_null(realized_vol_30d, window_start) AS realized_vol_30d,
         arg_max_null(avg_true_range, window_start) AS avg_true_range
  FROM mart GROUP BY ALL
)"""


def _with(*extra: str) -> str:
    return "WITH " + _BASE + "".join("," + e for e in extra) + "\n"


def _recent(seconds: int, name: str) -> str:
    return f"""{name} AS (SELECT * FROM fact WHERE "interval" = '1m'
  AND open_time >= {AS_OF} - INTERVAL {seconds} SECOND AND open_time <= {AS_OF})"""


SILVER_FROM_BRONZE_SQL = _with() + "SELECT * EXCLUDE (_source_file) FROM silver"
STG_KLINES_SQL = _with() + "SELECT * FROM stg"
FACT_CANDLES_SQL = _with() + "SELECT * FROM fact"
DAILY_CANDLES_SQL = _with() + "SELECT * FROM daily"
HOURLY_CANDLES_SQL = _with() + """
SELECT exchange, symbol, date_trunc('hour', open_time) AS hour,
       arg_min_null(open, open_time) AS open, max(high) AS high, min(low) AS low,
       arg_max_null(close, open_time) AS close, sum(volume) AS volume, sum(quote_volume) AS quote_volume,
       CAST(sum(trade_count) AS BIGINT) AS trade_count
FROM m1 GROUP BY ALL"""
DAILY_RETURNS_SQL = _with() + "SELECT * FROM returns"
MART_VOLATILITY_SQL = _with() + "SELECT * FROM mart"
LOOKBACK_CANDLES_SQL = _with() + f"""
SELECT exchange, symbol, open_time, open, high, low, close, volume FROM stg
WHERE "interval" = '1m' AND exchange IS NOT NULL AND symbol IS NOT NULL
  AND open_time >= {AS_OF} - INTERVAL 90 DAY AND open_time <= {AS_OF}"""

_REGIME = """
reg0 AS (
  SELECT *, lag(day_close) OVER w AS prev_close FROM daily
  WINDOW w AS (PARTITION BY exchange, symbol ORDER BY trade_date)
),
reg1 AS (
  SELECT *,
         CASE WHEN prev_close > 0 THEN (CASE WHEN day_close / prev_close > 0 THEN ln(day_close / prev_close) END)
              ELSE 0 END AS log_return,
         greatest(day_high - day_low, abs(day_high - prev_close), abs(day_low - prev_close)) AS true_range
  FROM reg0
),
reg2 AS (
  SELECT *,
    stddev_samp(log_return) OVER (PARTITION BY exchange, symbol ORDER BY trade_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) * sqrt(365) AS vol_7d,
    stddev_samp(log_return) OVER (PARTITION BY exchange, symbol ORDER BY trade_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) * sqrt(365) AS vol_30d,
    avg(day_close) OVER (PARTITION BY exchange, symbol ORDER BY trade_date ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sma_20,
    avg(true_range) OVER (PARTITION BY exchange, symbol ORDER BY trade_date ROWS BETWEEN 13 PRECEDING AND CURRENT ROW) AS atr_14
  FROM reg1
),
reg3 AS (
  SELECT *, avg(vol_30d) OVER (PARTITION BY exchange, symbol ORDER BY trade_date ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS vol_30d_avg
  FROM reg2
),
regime AS (
  SELECT exchange, symbol, CAST(trade_date AS TIMESTAMP) AS trade_date,
         round(day_open, 8) AS day_open, round(day_high, 8) AS day_high, round(day_low, 8) AS day_low,
         round(day_close, 8) AS day_close, round(day_volume, 4) AS day_volume, round(log_return, 8) AS log_return,
         round(coalesce(vol_7d, 0), 6) AS realized_vol_7d, round(coalesce(vol_30d, 0), 6) AS realized_vol_30d,
         round(coalesce(atr_14, 0), 8) AS atr_14,
         CASE WHEN vol_7d > 1.5 * vol_30d_avg THEN 'volatile'
              WHEN (day_close - sma_20) / NULLIF(sma_20, 0) > 0.02 THEN 'trending_up'
              WHEN (sma_20 - day_close) / NULLIF(sma_20, 0) > 0.02 THEN 'trending_down'
              ELSE 'ranging' END AS regime
  FROM reg3 WHERE prev_close IS NOT NULL
)"""
MARKET_REGIME_SQL = _with(_REGIME) + "SELECT * FROM regime"
REGIME_BATCH_JOB_SQL = _with(_REGIME) + f"""
SELECT *, {AS_OF} AS computed_at FROM regime WHERE trade_date >= CAST(CAST({AS_OF} AS DATE) - INTERVAL 90 DAY AS TIMESTAMP)"""
REGIME_FEED_SQL = _with(_REGIME) + """
SELECT exchange, symbol, trade_date, regime, realized_vol_7d, atr_14 FROM regime
ORDER BY trade_date DESC, exchange, symbol LIMIT 50"""

UNUSUAL_VOLUME_SQL = _with(_recent(30 * 86400, "w")) + """
, h AS (SELECT exchange, symbol, date_trunc('hour', open_time) AS hour, sum(volume) AS vol,
               sum(quote_volume) AS quote_vol FROM w GROUP BY ALL)
, s AS (SELECT exchange, symbol, arg_max_null(vol, hour) AS last_vol, arg_max_null(quote_vol, hour) AS last_qv,
               avg(vol) AS mean_vol, stddev_pop(vol) AS std_vol FROM h GROUP BY ALL)
SELECT exchange, symbol, round_even(last_vol, 2) AS last_hour_vol, round_even(last_qv, 0) AS last_hour_quote_vol,
       round_even(mean_vol, 2) AS avg_hourly_vol,
       round_even((last_vol - mean_vol) / NULLIF(std_vol, 0), 2) AS volume_zscore
FROM s"""

VOLATILITY_SCAN_SQL = _with() + """
SELECT exchange, symbol, round_even(realized_vol_7d * 100, 2) AS vol_7d_pct,
       round_even(realized_vol_30d * 100, 2) AS vol_30d_pct,
       round_even(realized_vol_7d / NULLIF(realized_vol_30d, 0), 2) AS vol_ratio,
       round_even(avg_true_range, 4) AS atr_14d, window_start AS as_of_date
FROM latest_mart"""
VOLATILITY_SCAN_NOTEBOOK_SQL = _with() + """
SELECT exchange, symbol, round_even(realized_vol_7d * 100, 1) AS vol_7d_pct,
       round_even(realized_vol_30d * 100, 1) AS vol_30d_pct, window_start
FROM latest_mart"""
VOLATILITY_TIMELINE_SQL = _with() + """
SELECT exchange, symbol, window_start, round_even(realized_vol_7d * 100, 2) AS vol_7d_pct,
       round_even(realized_vol_30d * 100, 2) AS vol_30d_pct, round_even(avg_true_range, 4) AS atr
FROM mart"""

TOP_MOVERS_SQL = _with(_recent(86400, "w")) + """
, s AS (SELECT exchange, symbol, arg_min_null(open, open_time) AS o, arg_max_null(close, open_time) AS c,
               max(high) AS h, min(low) AS l, sum(volume) AS v, sum(quote_volume) AS q FROM w GROUP BY ALL)
SELECT exchange, symbol, round_even(o, 4) AS open_24h, round_even(c, 4) AS close_24h, round_even(h, 4) AS high_24h,
       round_even(l, 4) AS low_24h, round_even((c - o) / NULLIF(o, 0) * 100, 2) AS pct_change_24h,
       round_even(v, 0) AS volume_24h, round_even(q, 0) AS quote_volume_24h
FROM s"""
TOP_MOVERS_BY_SYMBOL_SQL = _with(_recent(86400, "w")) + """
, s AS (SELECT symbol, arg_min_null(open, (epoch_us(open_time), exchange)) AS o,
               arg_max_null(close, (epoch_us(open_time), exchange)) AS c, sum(quote_volume) AS q
        FROM w GROUP BY ALL)
SELECT symbol, o AS open_24h, c AS close_24h, round_even((c - o) / NULLIF(o, 0) * 100, 2) AS pct_change_24h,
       round_even(q / 1000000, 2) AS quote_vol_m
FROM s"""

PRICE_VOLUME_DIVERGENCE_SQL = _with(_recent(7 * 86400, "w")) + """
, h AS (SELECT exchange, symbol, date_trunc('hour', open_time) AS hour, arg_min_null(open, open_time) AS open,
               arg_max_null(close, open_time) AS close, sum(volume) AS volume FROM w GROUP BY ALL)
, m AS (SELECT *, (close - open) / NULLIF(open, 0) * 100 AS move FROM h)
, s AS (SELECT *, avg(volume) OVER p AS mean_vol, stddev_pop(volume) OVER p AS std_vol,
               avg(abs(move)) OVER p AS avg_move FROM m WINDOW p AS (PARTITION BY exchange, symbol))
, z AS (SELECT *, (volume - mean_vol) / NULLIF(std_vol, 0) AS z,
               CASE WHEN abs(move) < 0.3 * avg_move AND (volume - mean_vol) / NULLIF(std_vol, 0) > 1.5 THEN 'high_vol_low_move'
                    WHEN abs(move) > 2 * avg_move AND (volume - mean_vol) / NULLIF(std_vol, 0) < -0.5 THEN 'high_move_low_vol'
               END AS divergence_type FROM s)
SELECT exchange, symbol, hour, round_even(move, 3) AS price_move_pct, round_even(volume, 0) AS volume,
       round_even(z, 2) AS vol_zscore, round_even(avg_move, 3) AS avg_move_pct, divergence_type
FROM z WHERE divergence_type IS NOT NULL"""

RANGE_ANOMALIES_SQL = _with(_recent(7 * 86400, "wk"), _recent(86400, "dy")) + """
, st AS (SELECT exchange, symbol, avg(candle_range) AS mr, stddev_pop(candle_range) AS sr FROM wk GROUP BY ALL)
, c AS (SELECT dy.*, (candle_range - mr) / NULLIF(sr, 0) AS zr FROM dy JOIN st USING (exchange, symbol))
SELECT exchange, symbol, open_time, round_even(open, 4) AS open, round_even(high, 4) AS high,
       round_even(low, 4) AS low, round_even(close, 4) AS close, round_even(candle_range, 4) AS range,
       round_even(zr, 2) AS range_zscore, is_bullish
FROM c WHERE zr > 3 ORDER BY zr DESC, exchange, symbol, open_time LIMIT 50"""

_TREND = _recent(30 * 86400, "w") + """
, d30 AS (SELECT exchange, symbol, CAST(open_time AS DATE) AS trade_date, arg_max_null(close, open_time) AS day_close,
                 max(high) AS day_high, min(low) AS day_low, sum(volume) AS day_volume FROM w GROUP BY ALL)
, tr AS (SELECT exchange, symbol, arg_min_null(day_close, trade_date) AS first_close,
                arg_max_null(day_close, trade_date) AS last_close FROM d30 GROUP BY ALL)
, tv AS (SELECT tr.*, (last_close - first_close) / NULLIF(first_close, 0) * 100 AS trend, latest_mart.*
                EXCLUDE (exchange, symbol) FROM tr JOIN latest_mart USING (exchange, symbol))"""

REGIME_SUMMARY_SQL = _with(_TREND) + """
SELECT exchange, symbol, round_even(realized_vol_30d * 100, 1) AS vol_30d_pct, round_even(trend, 1) AS trend_30d_pct,
       avg_true_range AS atr,
       CASE WHEN realized_vol_30d > 0.6 THEN CASE WHEN trend > 10 THEN 'high_vol_uptrend' WHEN trend < -10 THEN 'high_vol_downtrend' ELSE 'high_vol_sideways' END
            WHEN realized_vol_30d < 0.2 THEN CASE WHEN trend > 5 THEN 'low_vol_uptrend' WHEN trend < -5 THEN 'low_vol_downtrend' ELSE 'low_vol_sideways' END
            ELSE CASE WHEN trend > 10 THEN 'mid_vol_uptrend' WHEN trend < -10 THEN 'mid_vol_downtrend' ELSE 'mid_vol_sideways' END
       END AS regime
FROM tv"""
REGIME_MAP_SQL = _with(_TREND) + """
, r AS (SELECT *, round_even(trend, 1) AS trend_pct FROM tv)
SELECT exchange, symbol, round_even(realized_vol_30d * 100, 1) AS vol_30d, trend_pct,
       CASE WHEN realized_vol_30d > 0.4 THEN CASE WHEN trend_pct > 10 THEN 'high_vol_up' WHEN trend_pct < -10 THEN 'high_vol_down' ELSE 'high_vol_sideways' END
            ELSE CASE WHEN trend_pct > 5 THEN 'low_vol_up' WHEN trend_pct < -5 THEN 'low_vol_down' ELSE 'low_vol_sideways' END
       END AS regime
FROM r"""
RISK_RETURN_SQL = _with(_TREND) + """
SELECT exchange, symbol, round_even(realized_vol_30d * 100, 1) AS vol_30d_pct, round_even(trend, 1) AS return_30d FROM tv"""
BREAKOUT_CANDIDATES_SQL = _with(_TREND) + """
, b AS (SELECT exchange, symbol, max(day_high) AS hi, min(day_low) AS lo, avg(day_volume) AS av,
               arg_max_null(day_close, trade_date) AS lc, arg_max_null(day_volume, trade_date) AS lv FROM d30 GROUP BY ALL)
, c AS (SELECT *, (hi - lc) / NULLIF(hi, 0) AS dh, (lc - lo) / NULLIF(lo, 0) AS dl FROM b)
SELECT exchange, symbol, round_even(lc, 4) AS last_close, round_even(hi, 4) AS high_30d, round_even(lo, 4) AS low_30d,
       round_even(dh * 100, 2) AS pct_from_high, round_even(dl * 100, 2) AS pct_from_low,
       round_even(lv / NULLIF(av, 0), 2) AS vol_vs_avg,
       CASE WHEN dh < 0.005 AND lv > 1.2 * av THEN 'near_high_high_vol' WHEN dh < 0.005 THEN 'near_high'
            WHEN dl < 0.005 THEN 'near_low' ELSE 'mid_range' END AS setup
FROM c"""
REBASED_PERFORMANCE_SQL = _with(_TREND) + """
SELECT exchange, symbol, trade_date, day_close,
       day_close / NULLIF(first_value(day_close) OVER (PARTITION BY exchange, symbol ORDER BY trade_date
                   ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING), 0) * 100 AS rebased
FROM d30"""

LONG_WICKS_SQL = _with(_recent(86400, "w")) + """
, b AS (SELECT *, abs(close - open) AS body, high - greatest(open, close) AS uw, least(open, close) - low AS lw FROM w)
, r AS (SELECT *, uw / body AS ur, lw / body AS lr FROM b WHERE body > 0)
SELECT exchange, symbol, open_time, round_even(open, 4) AS open, round_even(high, 4) AS high, round_even(low, 4) AS low,
       round_even(close, 4) AS close, round_even(body, 4) AS body, round_even(uw, 4) AS upper_wick,
       round_even(lw, 4) AS lower_wick, round_even(ur, 2) AS upper_wick_ratio, round_even(lr, 2) AS lower_wick_ratio,
       CASE WHEN close >= open THEN 'bullish' ELSE 'bearish' END AS candle_dir
FROM r WHERE ur > 2 OR lr > 2 ORDER BY greatest(ur, lr) DESC, exchange, symbol, open_time LIMIT 50"""

ACTIVE_SYMBOLS_SQL = _with(_recent(86400, "w")) + f"""
, s AS (SELECT exchange, symbol,
    coalesce(sum(volume) FILTER (WHERE open_time >= {AS_OF} - INTERVAL 1 HOUR), 0) AS v1,
    coalesce(sum(quote_volume) FILTER (WHERE open_time >= {AS_OF} - INTERVAL 1 HOUR), 0) AS q1,
    arg_min_null(open, open_time) FILTER (WHERE open_time >= {AS_OF} - INTERVAL 1 HOUR) AS o1,
    arg_max_null(close, open_time) FILTER (WHERE open_time >= {AS_OF} - INTERVAL 1 HOUR) AS c1,
    coalesce(sum(volume) FILTER (WHERE open_time >= {AS_OF} - INTERVAL 4 HOUR), 0) AS v4,
    arg_min_null(open, open_time) FILTER (WHERE open_time >= {AS_OF} - INTERVAL 4 HOUR) AS o4,
    arg_max_null(close, open_time) FILTER (WHERE open_time >= {AS_OF} - INTERVAL 4 HOUR) AS c4,
    coalesce(sum(volume), 0) AS v24, coalesce(sum(quote_volume), 0) AS q24,
    arg_min_null(open, open_time) AS o24, arg_max_null(close, open_time) AS c24
  FROM w GROUP BY ALL)
SELECT exchange, symbol, round_even(v1, 0) AS vol_1h, round_even(q1, 0) AS qvol_1h,
       round_even((c1 - o1) / NULLIF(o1, 0) * 100, 2) AS move_pct_1h, round_even(v4, 0) AS vol_4h,
       round_even((c4 - o4) / NULLIF(o4, 0) * 100, 2) AS move_pct_4h, round_even(v24, 0) AS vol_24h,
       round_even((c24 - o24) / NULLIF(o24, 0) * 100, 2) AS move_pct_24h, round_even(q24, 0) AS qvol_24h
FROM s"""

DATA_HEALTH_SQL = _with() + f"""
, s AS (SELECT exchange, symbol, "interval", count(*) AS total_candles, min(open_time) AS earliest,
               max(open_time) AS latest FROM stg WHERE open_time <= {AS_OF} GROUP BY ALL)
SELECT exchange, symbol, "interval", total_candles, earliest, latest,
       CAST(epoch({AS_OF}) - epoch(latest) AS BIGINT) AS seconds_since_last,
       round_even(total_candles / (CASE "interval" WHEN '1m' THEN 43200 WHEN '1h' THEN 720 WHEN '1d' THEN 30 END) * 100, 1)
         AS completeness_pct,
       CASE WHEN epoch({AS_OF}) - epoch(latest) > 300 THEN 'STALE' ELSE 'OK' END AS freshness_status
FROM s"""

HOURLY_QUOTE_VOLUME_SQL = _with(_recent(86400, "w")) + """
SELECT symbol, date_trunc('hour', open_time) AS hour, round_even(sum(quote_volume) / 1000000, 2) AS quote_vol_m
FROM w GROUP BY ALL"""
CANDLE_STATS_SQL = _with(_recent(30 * 86400, "w")) + """
SELECT exchange, symbol, count(*) AS total_candles, round_even(avg(price_change_pct), 4) AS avg_pct_change,
       round_even(stddev_pop(price_change_pct), 4) AS std_pct_change, round_even(avg(candle_range), 4) AS avg_range,
       round_even(max(candle_range), 4) AS max_range, round_even(sum(is_bullish) / count(*) * 100, 1) AS pct_bullish,
       round_even(avg(volume), 2) AS avg_volume, round_even(max(volume), 2) AS max_volume
FROM w GROUP BY ALL"""
RETURN_HISTOGRAM_SQL = _with(_recent(30 * 86400, "w")) + """
, v AS (SELECT exchange, symbol, price_change_pct AS x FROM w WHERE price_change_pct IS NOT NULL AND abs(price_change_pct) < 5)
, b AS (SELECT exchange, symbol, min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 100 AS width FROM v GROUP BY ALL)
, k AS (SELECT v.exchange, v.symbol, lo, width,
               CASE WHEN width = 0 THEN 1 ELSE least(CAST(floor((x - lo) / width) AS INTEGER) + 1, 100) END AS bucket
        FROM v JOIN b USING (exchange, symbol))
SELECT exchange, symbol, bucket, lo + (bucket - 1) * width AS bin_low, lo + (bucket - 1) * width + width AS bin_high,
       count(*) AS candles
FROM k GROUP BY exchange, symbol, bucket, lo, width"""
INTRADAY_VOLUME_PROFILE_SQL = _with(_recent(30 * 86400, "w")) + """
, d AS (SELECT exchange, symbol, CAST(open_time AS DATE) AS dt, CAST(hour(open_time) AS INTEGER) AS hour_of_day,
               sum(quote_volume) AS qv FROM w GROUP BY ALL)
SELECT exchange, symbol, hour_of_day, round_even(avg(qv), 0) AS avg_hourly_vol FROM d GROUP BY ALL"""
VOLUME_DOMINANCE_SQL = _with(_recent(30 * 86400, "w")) + """
, s AS (SELECT exchange, symbol, sum(quote_volume) AS qv FROM w GROUP BY ALL)
SELECT exchange, symbol, round_even(qv / 1000000, 1) AS total_vol_m,
       round_even(qv * 100 / NULLIF(sum(qv) OVER (PARTITION BY exchange), 0), 1) AS vol_share_pct
FROM s"""
BULL_BEAR_RATIO_SQL = _with(_recent(30 * 86400, "w")) + """
SELECT exchange, symbol, count(*) AS total, round_even(sum(is_bullish) * 100 / count(*), 1) AS pct_bull,
       round_even((1 - sum(is_bullish) / count(*)) * 100, 1) AS pct_bear
FROM w GROUP BY ALL"""
RETURN_CORRELATION_SQL = _with(_TREND) + """
, c AS (SELECT exchange, symbol, trade_date, day_close FROM d30 WHERE day_close IS NOT NULL)
, dts AS (SELECT exchange, trade_date, lag(trade_date) OVER (PARTITION BY exchange ORDER BY trade_date) AS prev_date
          FROM (SELECT DISTINCT exchange, trade_date FROM c))
, nsym AS (SELECT exchange, count(DISTINCT symbol) AS n FROM c GROUP BY ALL)
, r AS (SELECT c.exchange, c.symbol, c.trade_date,
               CASE WHEN c.day_close / p.day_close > 0 THEN ln(c.day_close / p.day_close) END AS ret
        FROM c JOIN dts USING (exchange, trade_date)
        JOIN c p ON p.exchange = c.exchange AND p.symbol = c.symbol AND p.trade_date = dts.prev_date)
, r2 AS (SELECT * FROM r WHERE ret IS NOT NULL)
, full_dates AS (SELECT r2.exchange, trade_date FROM r2 JOIN nsym USING (exchange) GROUP BY r2.exchange, trade_date, n
                 HAVING count(*) = n)
, k AS (SELECT r2.* FROM r2 JOIN full_dates USING (exchange, trade_date))
, syms AS (SELECT DISTINCT exchange, symbol FROM c)
, pairs AS (SELECT a.exchange, a.symbol AS symbol_a, b.symbol AS symbol_b FROM syms a JOIN syms b USING (exchange))
, stats AS (SELECT a.exchange, a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n,
                   CASE WHEN count(*) >= 2 AND var_pop(a.ret) > 0 AND var_pop(b.ret) > 0
                        THEN corr(a.ret, b.ret) END AS correlation
            FROM k a JOIN k b ON a.exchange = b.exchange AND a.trade_date = b.trade_date GROUP BY ALL)
SELECT p.exchange, p.symbol_a, p.symbol_b, s.correlation
FROM pairs p LEFT JOIN stats s USING (exchange, symbol_a, symbol_b)"""

MARKET_HISTORY_SQL = _with() + """
, p AS (SELECT trade_date, symbol, avg(day_close) AS avg_day_close, sum(day_volume) AS total_day_volume FROM daily GROUP BY ALL)
, v AS (SELECT CAST(window_start AS DATE) AS trade_date, symbol, avg(realized_vol_7d) AS avg_vol_7d FROM mart GROUP BY ALL)
SELECT p.*, v.avg_vol_7d FROM p LEFT JOIN v USING (trade_date, symbol)"""

STALE_SYMBOLS_SQL = _with() + f"""
SELECT symbol, CAST(epoch({AS_OF}) - epoch(max(open_time)) AS BIGINT) AS seconds_stale
FROM stg WHERE "interval" = '1m' AND symbol IS NOT NULL AND open_time <= {AS_OF}
GROUP BY symbol HAVING epoch({AS_OF}) - epoch(max(open_time)) > 7200"""
THIN_SYMBOLS_SQL = _with() + f"""
SELECT symbol, CAST(count(*) FILTER (WHERE open_time >= {AS_OF} - INTERVAL 24 HOUR) AS BIGINT) AS candles_24h
FROM stg WHERE "interval" = '1m' AND symbol IS NOT NULL AND open_time <= {AS_OF}
GROUP BY symbol HAVING count(*) FILTER (WHERE open_time >= {AS_OF} - INTERVAL 24 HOUR) < 1000"""
ACCEPTED_VALUES_SQL = _with() + """
SELECT 'stg_klines.interval' AS rule, "interval" AS value, count(*) AS rows FROM stg
WHERE "interval" IS NOT NULL AND "interval" NOT IN ('1m','3m','5m','15m','30m','1h','2h','4h','6h','8h','12h','1d')
GROUP BY ALL
UNION ALL
SELECT 'fact_candles.is_bullish', CAST(is_bullish AS VARCHAR), count(*) FROM fact WHERE is_bullish NOT IN (0, 1) GROUP BY ALL"""
NOT_NULL_CHECKS_SQL = _with() + """
SELECT 'stg_klines' AS model, u.* FROM (SELECT
  count(*) FILTER (WHERE open_time IS NULL) AS open_time, count(*) FILTER (WHERE exchange IS NULL) AS exchange,
  count(*) FILTER (WHERE symbol IS NULL) AS symbol, count(*) FILTER (WHERE "interval" IS NULL) AS "interval",
  count(*) FILTER (WHERE high IS NULL) AS high, count(*) FILTER (WHERE low IS NULL) AS low,
  count(*) FILTER (WHERE close IS NULL) AS close, count(*) FILTER (WHERE volume IS NULL) AS volume FROM stg)
  UNPIVOT (null_rows FOR "column" IN (open_time, exchange, symbol, "interval", high, low, close, volume)) u
UNION ALL
SELECT 'fact_candles', u.* FROM (SELECT
  count(*) FILTER (WHERE open_time IS NULL) AS open_time, count(*) FILTER (WHERE exchange IS NULL) AS exchange,
  count(*) FILTER (WHERE symbol IS NULL) AS symbol, count(*) FILTER (WHERE price_change_pct IS NULL) AS price_change_pct
  FROM fact) UNPIVOT (null_rows FOR "column" IN (open_time, exchange, symbol, price_change_pct)) u
UNION ALL
SELECT 'mart_volatility', u.* FROM (SELECT
  count(*) FILTER (WHERE window_start IS NULL) AS window_start, count(*) FILTER (WHERE exchange IS NULL) AS exchange,
  count(*) FILTER (WHERE symbol IS NULL) AS symbol FROM mart)
  UNPIVOT (null_rows FOR "column" IN (window_start, exchange, symbol)) u"""

HISTORICAL_SIGNAL_SCAN_SQL = _with() + """
, c AS (SELECT exchange, symbol, "interval", open_time, volume, high - low AS candle_range FROM stg
        WHERE exchange IS NOT NULL AND symbol IS NOT NULL AND volume IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL)
, h AS (SELECT *,
          count(volume) OVER w AS n, avg(volume) OVER w AS mv, stddev_pop(volume) OVER w AS sv, avg(candle_range) OVER w AS ar
        FROM c WINDOW w AS (PARTITION BY exchange, symbol, "interval" ORDER BY open_time ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING))
, s AS (SELECT *, CASE WHEN n < 10 THEN NULL WHEN sv > 0 THEN (volume - mv) / sv ELSE 0.0 END AS z,
               CASE WHEN n < 5 THEN NULL ELSE ar END AS atr FROM h)
SELECT exchange, symbol, "interval", open_time, 'volume_spike' AS signal_type, round_even(z, 3) AS value, 2.5 AS threshold
FROM s WHERE z > 2.5
UNION ALL
SELECT exchange, symbol, "interval", open_time, 'large_candle', round_even(candle_range / atr, 3), 3.0
FROM s WHERE atr > 0 AND candle_range / atr > 3"""

# Dataset name -> statement, for every dataset stated here.
ORACLES = {
    "silver_from_bronze": SILVER_FROM_BRONZE_SQL,
    "stg_klines": STG_KLINES_SQL,
    "fact_candles": FACT_CANDLES_SQL,
    "daily_candles": DAILY_CANDLES_SQL,
    "hourly_candles": HOURLY_CANDLES_SQL,
    "daily_returns": DAILY_RETURNS_SQL,
    "mart_volatility": MART_VOLATILITY_SQL,
    "lookback_candles": LOOKBACK_CANDLES_SQL,
    "market_regime": MARKET_REGIME_SQL,
    "regime_batch_job": REGIME_BATCH_JOB_SQL,
    "regime_feed": REGIME_FEED_SQL,
    "unusual_volume": UNUSUAL_VOLUME_SQL,
    "volatility_scan": VOLATILITY_SCAN_SQL,
    "volatility_scan_notebook": VOLATILITY_SCAN_NOTEBOOK_SQL,
    "volatility_timeline": VOLATILITY_TIMELINE_SQL,
    "top_movers": TOP_MOVERS_SQL,
    "top_movers_by_symbol": TOP_MOVERS_BY_SYMBOL_SQL,
    "price_volume_divergence": PRICE_VOLUME_DIVERGENCE_SQL,
    "range_anomalies": RANGE_ANOMALIES_SQL,
    "regime_summary": REGIME_SUMMARY_SQL,
    "regime_map": REGIME_MAP_SQL,
    "risk_return": RISK_RETURN_SQL,
    "breakout_candidates": BREAKOUT_CANDIDATES_SQL,
    "rebased_performance": REBASED_PERFORMANCE_SQL,
    "long_wicks": LONG_WICKS_SQL,
    "active_symbols": ACTIVE_SYMBOLS_SQL,
    "data_health": DATA_HEALTH_SQL,
    "hourly_quote_volume": HOURLY_QUOTE_VOLUME_SQL,
    "candle_stats": CANDLE_STATS_SQL,
    "return_histogram": RETURN_HISTOGRAM_SQL,
    "intraday_volume_profile": INTRADAY_VOLUME_PROFILE_SQL,
    "volume_dominance": VOLUME_DOMINANCE_SQL,
    "bull_bear_ratio": BULL_BEAR_RATIO_SQL,
    "return_correlation": RETURN_CORRELATION_SQL,
    "market_history": MARKET_HISTORY_SQL,
    "stale_symbols": STALE_SYMBOLS_SQL,
    "thin_symbols": THIN_SYMBOLS_SQL,
    "accepted_values": ACCEPTED_VALUES_SQL,
    "not_null_checks": NOT_NULL_CHECKS_SQL,
    "historical_signal_scan": HISTORICAL_SIGNAL_SCAN_SQL,
}
