"""Binomial and normal summaries of bonus counts under each setting's odds.

With n games and p = 1/odds a bonus count is Binomial(n, p).  Bands and normal
intervals are column arithmetic.  Exact binomial quantiles and masses need a running
sum over k; that kernel runs vectorised in NumPy inside Spark tasks (Arrow batches),
on inputs first reduced to distinct (n, p) or to per-bucket game counts.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.numeric import normal_quantile, ratio
from ..sources.warehouse import catalogue

# The NumPy kernels below run in Python workers; ship them by value so that workers
# need only NumPy and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KINDS = ("bb", "rb", "total")
LEVELS = (0.5, 0.6, 0.7, 0.8, 0.9)


def kind_rows(df: DataFrame, kinds=KINDS) -> DataFrame:
    """One row per input row, spec setting and bonus kind, with ``odds`` and ``observed``."""
    settings = df.select("*", F.explode("spec").alias("s")).drop("spec")
    counts = {"bb": F.col("bb"), "rb": F.col("rb"), "total": F.col("bb") + F.col("rb")}
    odds = {"bb": F.col("s.bb_odds"), "rb": F.col("s.rb_odds"), "total": F.col("s.total_odds")}
    per_kind = F.explode(F.array(*[
        F.struct(F.lit(k).alias("kind"), odds[k].alias("odds"), counts[k].alias("observed")) for k in kinds]))
    return settings.select("*", per_kind.alias("k")).select(
        *[c for c in settings.columns if c != "s"], F.col("s.setting").alias("setting"),
        "k.kind", "k.odds", "k.observed")


def sigma_bands(df: DataFrame, k: float = 2.0) -> DataFrame:
    """Expected count n*p, sigma sqrt(n*p*(1-p)) and the +-k*sigma band, as counts and odds."""
    rows = kind_rows(df.filter((F.col("game") > 0) & F.col("spec").isNotNull()))
    n = F.col("game").cast("double")
    p = F.lit(1.0) / F.col("odds")
    expected = n * p
    sigma = F.sqrt(n * p * (F.lit(1.0) - p))
    low, high = expected - F.lit(k) * sigma, expected + F.lit(k) * sigma
    out = rows.withColumns({"expected": expected, "sigma": sigma, "low": low, "high": high})
    return out.withColumns({
        "low_odds": F.when(F.col("high") > 0, ratio(F.col("game"), F.col("high"))),
        "high_odds": F.when(F.col("low") > 0, ratio(F.col("game"), F.col("low"))),
        "inside": (F.col("low") <= F.col("observed")) & (F.col("observed") <= F.col("high")),
    })


def rate_intervals(df: DataFrame, level: float = 0.9) -> DataFrame:
    """Normal interval p +- z*sqrt(p(1-p)/n) of each setting's bonus probability at a
    group's total games, beside the group's observed rate.  ``df`` is one row per
    group with summed game, bb, rb and the spec array."""
    z = normal_quantile((1.0 + level) / 2.0)
    rows = kind_rows(df)
    n = F.col("game").cast("double")
    p = F.lit(1.0) / F.col("odds")
    half = F.lit(z) * F.sqrt(p * (F.lit(1.0) - p) / n)
    out = rows.withColumns({"low_p": p - half, "high_p": p + half})
    return out.withColumns({
        "low_odds": F.when(F.col("high_p") > 0, F.lit(1.0) / F.col("high_p")),
        "high_odds": F.when(F.col("low_p") > 0, F.lit(1.0) / F.col("low_p")),
        "observed_odds": ratio(F.col("game"), F.nullif(F.col("observed"), F.lit(0))),
        "inside": (F.col("low_p") <= ratio(F.col("observed"), F.col("game")))
        & (ratio(F.col("observed"), F.col("game")) <= F.col("high_p")),
    })


def _log_binomial_step(logpmf, n, k, log_odds):
    """ln pmf(k+1) from ln pmf(k): times (n-k)/(k+1) * p/(1-p); -inf past n."""
    with np.errstate(divide="ignore", invalid="ignore"):
        step = np.where(n > k, np.log(np.maximum(n - k, 1)) - np.log(k + 1.0) + log_odds, -np.inf)
    return logpmf + step


def _quantiles_by_steps(n: np.ndarray, p: np.ndarray, probs: np.ndarray) -> np.ndarray:
    """Smallest k with CDF(k) >= q by walking k upward; exact for any n and p."""
    out = np.full((len(n), len(probs)), -1, dtype=np.int64)
    with np.errstate(divide="ignore"):
        logpmf = n * np.log1p(-p)
        log_odds = np.log(p) - np.log1p(-p)
    cdf = np.zeros(len(n))
    k = 0
    while (out < 0).any():
        cdf = cdf + np.exp(logpmf)
        hit = (out < 0) & (cdf[:, None] >= probs[None, :])
        out[hit] = k
        # Past n the CDF is 1 up to rounding; close any quantile still open there.
        done_n = (k >= n)[:, None] & (out < 0)
        out[done_n] = k
        logpmf = _log_binomial_step(logpmf, n, k, log_odds)
        k += 1
    return out


def binomial_quantiles_frame(n: np.ndarray, p: np.ndarray, probs: np.ndarray) -> np.ndarray:
    """Smallest k with Binomial(n, p) CDF(k) >= q, for each row and each q in ``probs``.

    The mass of k = 0..K-1 for the whole batch is one matrix: ln pmf(0) plus a cumulative
    sum of the step terms (the same additions, in the same order, as walking k upward).
    K covers the mean plus six standard deviations; rows whose CDF has not reached a
    level by then are finished by the exact walk."""
    n = n.astype(np.float64)
    out = np.full((len(n), len(probs)), -1, dtype=np.int64)
    if len(n) == 0:
        return out
    mean = n * p
    top = int(min(n.max(), np.ceil((mean + 6.0 * np.sqrt(mean * (1.0 - p)) + 10.0).max()))) + 1
    k = np.arange(top, dtype=np.float64)[None, :]
    with np.errstate(divide="ignore", invalid="ignore"):
        log_odds = (np.log(p) - np.log1p(-p))[:, None]
        first = (n * np.log1p(-p))[:, None]
        steps = np.where(n[:, None] > k, np.log(np.maximum(n[:, None] - k, 1.0)) - np.log(k + 1.0) + log_odds,
                         -np.inf)
    logpmf = np.concatenate([first, first + np.cumsum(steps[:, :-1], axis=1)], axis=1)
    cdf = np.cumsum(np.exp(logpmf), axis=1)
    for j, q in enumerate(probs):
        reached = cdf >= q
        found = reached.any(axis=1)
        out[found, j] = reached[found].argmax(axis=1)
    # Beyond n the CDF is 1 up to rounding: a level still open there is closed at n.
    open_rows = (out < 0).any(axis=1)
    if open_rows.any():
        out[open_rows] = _quantiles_by_steps(n[open_rows], p[open_rows], probs)
    return out


def binomial_intervals(pairs: DataFrame, levels=LEVELS) -> DataFrame:
    """Central binomial count ranges at each level for rows (model_name, game, kind,
    setting, odds): low/high = smallest k with CDF >= (1-c)/2 and >= (1+c)/2.

    The NumPy kernel returns every level's lower and upper quantile as plain long columns
    (cheap to move through Arrow); the levels are then exploded in Spark."""
    probs = np.array([(1.0 - c) / 2.0 for c in levels] + [(1.0 + c) / 2.0 for c in levels])
    m = len(levels)
    names = [f"_q{j}" for j in range(2 * m)]
    schema = T.StructType(pairs.schema.fields + [T.StructField(n, T.LongType()) for n in names])

    def quantiles(batches):
        for pdf in batches:
            q = binomial_quantiles_frame(pdf["game"].to_numpy(), 1.0 / pdf["odds"].to_numpy(dtype=np.float64), probs)
            yield pdf.assign(**{n: q[:, j] for j, n in enumerate(names)})

    valid = pairs.filter((F.col("odds") > 1.0) & (F.col("game") > 0))
    out = valid.mapInPandas(quantiles, schema)
    per_level = F.explode(F.array(*[
        F.struct(F.lit(float(c)).alias("level"), F.col(names[j]).alias("low"), F.col(names[m + j]).alias("high"))
        for j, c in enumerate(levels)]))
    exploded = out.select(*pairs.columns, per_level.alias("_l")).select(*pairs.columns, "_l.level", "_l.low", "_l.high")
    return exploded.withColumns({
        "low_odds": F.when(F.col("high") > 0, ratio(F.col("game"), F.col("high"))),
        "high_odds": F.when(F.col("low") > 0, ratio(F.col("game"), F.col("low"))),
    })


EXPECTED_SCHEMA = ("model_name string, kind string, bucket bigint, k bigint, "
                   + ", ".join(f"_e{s} double" for s in range(6)))


def binomial_mass_sums(pdf: pd.DataFrame) -> pd.DataFrame:
    """For one (model, kind, bucket): sum over its unit-days of the Binomial(n, p_s) mass
    at each k in 0..K, per setting.  Rows are (n, weight = unit-days with that n).

    ln pmf(k) for all k at once is ln pmf(0) plus a cumulative sum of the step terms, so
    each setting is one (K+1) x len(n) matrix and one matrix-vector product."""
    key = pdf.iloc[0]
    top = int(pdf["top_k"].max())
    n = pdf["n"].to_numpy(dtype=np.float64)
    w = pdf["w"].to_numpy(dtype=np.float64)
    k = np.arange(top, dtype=np.float64)[:, None]
    expected = np.zeros((top + 1, 6))
    with np.errstate(divide="ignore", invalid="ignore"):
        log_ratio = np.where(n[None, :] > k, np.log(np.maximum(n[None, :] - k, 1.0)) - np.log(k + 1.0), -np.inf)
        for s in range(6):
            p = 1.0 / pdf[f"odds{s + 1}"].to_numpy(dtype=np.float64)
            log_odds = np.log(p) - np.log1p(-p)
            first = n * np.log1p(-p)
            logpmf = np.vstack([first[None, :], first[None, :] + np.cumsum(log_ratio + log_odds[None, :], axis=0)])
            expected[:, s] = np.exp(logpmf) @ w
    return pd.DataFrame({
        "model_name": key["model_name"], "kind": key["kind"], "bucket": int(key["bucket"]),
        "k": np.arange(top + 1, dtype=np.int64), **{f"_e{s}": expected[:, s] for s in range(6)}})


def bonus_count_distribution(rows: DataFrame, spec_arrays: DataFrame, bucket_width: int = 1000) -> DataFrame:
    """Histogram of bonus counts per (model, kind, game bucket) beside the summed
    binomial expectation under each setting.  ``rows`` has model_name, game, bb, rb.

    Equal rows are counted first; only those counts meet the setting specs."""
    counted = rows.filter(F.col("game") >= bucket_width).groupBy("model_name", "game", "bb", "rb") \
        .agg(F.count("*").alias("rows"))
    base = counted.join(catalogue(spec_arrays), "model_name") \
        .withColumn("bucket", (F.floor(F.col("game") / bucket_width) * bucket_width).cast("long"))
    per_kind = base.select(
        "model_name", "bucket", "spec", "rows", F.col("game").alias("n"),
        F.explode(F.array(F.struct(F.lit("rb").alias("kind"), F.col("rb").alias("count")),
                          F.struct(F.lit("total").alias("kind"), (F.col("bb") + F.col("rb")).alias("count")))
                  ).alias("x")).select("model_name", "bucket", "spec", "rows", "n", "x.kind", "x.count") \
        .filter(F.col("count").isNotNull())
    keys = ["model_name", "kind", "bucket"]
    observed = per_kind.groupBy(*keys, F.col("count").alias("k")).agg(F.sum("rows").alias("observed"))
    odds_field = {"rb": "rb_odds", "total": "total_odds"}
    weights = per_kind.groupBy(*keys, "n").agg(F.sum("rows").alias("w"), F.first("spec").alias("spec"),
                                              F.max("count").alias("max_count"))
    odds_cols = {f"odds{s + 1}": F.when(F.col("kind") == "rb", F.col("spec")[s][odds_field["rb"]])
                 .otherwise(F.col("spec")[s][odds_field["total"]]) for s in range(6)}
    weights = weights.withColumns(odds_cols)
    nd = F.col("n").cast("double")
    tails = [nd / F.col(f"odds{s + 1}") + F.lit(4.0) * F.sqrt(nd / F.col(f"odds{s + 1}")
                                                             * (F.lit(1.0) - F.lit(1.0) / F.col(f"odds{s + 1}")))
             for s in range(6)]
    weights = weights.withColumn("_tail", F.ceil(F.greatest(*tails)).cast("long"))
    bound = weights.withColumn("top_k", F.greatest(F.max("max_count").over(Window.partitionBy(*keys)),
                                                   F.max("_tail").over(Window.partitionBy(*keys))))
    expected = bound.select(*keys, "n", "w", "top_k", *odds_cols.keys()) \
        .groupBy(*keys).applyInPandas(binomial_mass_sums, EXPECTED_SCHEMA)
    joined = expected.join(observed, [*keys, "k"], "full_outer")
    return joined.select(*keys, "k", F.coalesce("observed", F.lit(0)).cast("long").alias("observed"),
                         F.array(*[F.col(f"_e{s}") for s in range(6)]).alias("expected"))
