"""Data quality checks and the daily quality gate.

Each check is a DataFrame of violations: a check passes when it is empty.
The gate runs the checks in order and stops at the first failure.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candleforge.functions.timecols import ACCEPTED_INTERVALS, as_epoch_seconds, ts_lit
from candleforge.operators.scans import DAY


def stale_symbols(stg: DataFrame, as_of, seconds: int = 7_200) -> DataFrame:
    end = as_epoch_seconds(as_of)
    s = stg.filter(
        (F.col("interval") == "1m") & F.col("symbol").isNotNull() & (F.col("open_time") <= ts_lit(end))
    ).groupBy("symbol").agg(F.max("open_time").alias("latest"))
    stale = (F.lit(end) - F.unix_seconds(F.col("latest"))).cast("long")
    return s.select("symbol", stale.alias("seconds_stale")).filter(F.col("seconds_stale") > F.lit(seconds))


def thin_symbols(stg: DataFrame, as_of, minimum: int = 1_000) -> DataFrame:
    """Symbols with fewer than ``minimum`` 1m candles in the last 24 h; silent symbols count 0."""
    end = as_epoch_seconds(as_of)
    t = F.col("open_time")
    s = stg.filter((F.col("interval") == "1m") & F.col("symbol").isNotNull() & (t <= ts_lit(end))).groupBy("symbol").agg(
        F.count_if(t >= ts_lit(end - DAY)).cast("long").alias("candles_24h")
    )
    return s.filter(F.col("candles_24h") < F.lit(minimum))


def feed_lag(ticks: DataFrame, late_ms: int = 300_000) -> DataFrame:
    """Per exchange and five minutes, how long after their event time the ticks arrived. Late ticks count too."""
    arrived = F.unix_millis("timestamp")
    start = F.timestamp_seconds(F.floor(arrived / 300_000) * 300)
    lags = ticks.select("exchange", "symbol", "interval", start.alias("window_start"), (arrived - F.col("ts")).alias("lag"))

    def reached_by(share: float) -> Column:
        return F.expr(f"cast(percentile_disc({share}) within group (order by lag) as bigint)")

    return lags.groupBy("exchange", "window_start").agg(
        F.count("*").alias("ticks"), F.count_distinct("symbol", "interval").alias("series"),
        reached_by(0.5).alias("median_lag_ms"), reached_by(0.99).alias("p99_lag_ms"), F.max("lag").alias("max_lag_ms"),
        F.count_if(F.col("lag") > late_ms).alias("late_ticks"),
    )


def accepted_values(stg: DataFrame, fact: DataFrame) -> DataFrame:
    """Offending values with their row counts for the two accepted-values rules."""
    bad_interval = stg.filter(F.col("interval").isNotNull() & ~F.col("interval").isin(ACCEPTED_INTERVALS)).select(
        F.lit("stg_klines.interval").alias("rule"), F.col("interval").alias("value")
    )
    bad_flag = fact.filter(F.col("is_bullish").isNotNull() & ~F.col("is_bullish").isin(0, 1)).select(
        F.lit("fact_candles.is_bullish").alias("rule"), F.col("is_bullish").cast("string").alias("value")
    )
    return bad_interval.unionByName(bad_flag).groupBy("rule", "value").agg(F.count(F.lit(1)).alias("rows"))


# Not-null rules per model, in the order they are reported.
NOT_NULL_RULES = {
    "stg_klines": ["open_time", "exchange", "symbol", "interval", "high", "low", "close", "volume"],
    "fact_candles": ["open_time", "exchange", "symbol", "price_change_pct"],
    "mart_volatility": ["window_start", "exchange", "symbol"],
}


def not_null_checks(models: dict[str, DataFrame], rules: dict[str, list[str]] | None = None) -> DataFrame:
    """One row per (model, column) rule with its NULL count: one aggregate pass per model."""
    rules = rules or NOT_NULL_RULES
    parts = []
    for model, columns in rules.items():
        counts = models[model].agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        stack = F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), F.col(c).cast("long").alias("null_rows")) for c in columns
        ])).alias("r")
        parts.append(counts.select(stack).select(F.lit(model).alias("model"), "r.column", "r.null_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


class QualityGateError(RuntimeError):
    """A quality check returned rows."""


@dataclass
class Check:
    name: str
    violations: Callable[[], DataFrame]


GATE_SCHEMA = T.StructType([
    T.StructField("position", T.IntegerType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("violations", T.LongType()),
    T.StructField("status", T.StringType()),
])


def quality_gate(spark: SparkSession, checks: Sequence[Check], raise_on_failure: bool = True, sample_rows: int = 20) -> DataFrame:
    """Run checks in order; the first failing one stops the rest.

    Returns the report (position, check_name, violations, status).  With
    ``raise_on_failure`` the first failure raises ``QualityGateError`` showing
    a bounded sample of its rows.
    """
    report = []
    failed = False
    for i, check in enumerate(checks, start=1):
        if failed:
            report.append((i, check.name, None, "skipped"))
            continue
        rows = check.violations()
        n = rows.count()
        report.append((i, check.name, n, "pass" if n == 0 else "fail"))
        if n:
            failed = True
            if raise_on_failure:
                sample = [r.asDict() for r in rows.limit(sample_rows).collect()]
                raise QualityGateError(f"check {check.name!r} failed with {n} rows; first rows: {sample}")
    return spark.createDataFrame(report, GATE_SCHEMA)
