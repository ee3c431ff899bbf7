"""Discrete Bayesian inference of each unit-day's hidden setting (1..6) from its counts.

Each setting fixes the odds of RB, of any bonus and of the grape win.  Likelihoods are
Poisson masses evaluated in log space over the model's six-setting spec array, which
is broadcast onto the rows; normalisation is a softmax with array functions, so the
whole computation stays in the JVM with no Python in the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.numeric import log_factorial, log_poisson, ratio, round_even
from ..sources.warehouse import catalogue
from .features import DEFAULT_CONSTANTS, grape_hits, grape_rate, with_constants

MIN_GAMES = 5000
SMOOTHING = 1e-10
HIGH_SETTINGS = (5, 6)


def with_spec(df: DataFrame, spec_arrays: DataFrame) -> DataFrame:
    return df.join(catalogue(spec_arrays), "model_name", "left")


def _with_count_terms(df: DataFrame, grape_count: F.Column | None = None) -> DataFrame:
    """Per-row terms shared by all six settings: the counts and their ln k!."""
    cols = {"_k_rb": F.col("rb"), "_k_bonus": F.col("bb") + F.col("rb")}
    if grape_count is not None:
        cols["_k_grape"] = grape_count
    out = df.withColumns(cols)
    return out.withColumns({f"_lf{c[2:]}": F.when(F.col(c) >= 0, log_factorial(F.col(c))) for c in cols})


def _bonus_loglik(s) -> F.Column:
    g = F.col("game").cast("double")
    return (log_poisson(F.col("_k_rb"), g / s["rb_odds"], F.col("_lf_rb"))
            + log_poisson(F.col("_k_bonus"), g / s["total_odds"], F.col("_lf_bonus")))


def _grape_loglik(s) -> F.Column:
    g = F.col("game").cast("double")
    return log_poisson(F.col("_k_grape"), g / s["grape_odds"], F.col("_lf_grape"))


def _drop_work(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith("_")])


def _zeros() -> F.Column:
    return F.array_repeat(F.lit(0.0), 6)


def high_setting_prob(probs: F.Column, settings=HIGH_SETTINGS) -> F.Column:
    """Sum of the chosen settings' probabilities, rounded to 2 decimals."""
    total = None
    for s in settings:
        term = probs[s - 1]
        total = term if total is None else total + term
    return round_even(total, 2)


def setting_likelihood(df: DataFrame, grape_rate_col: str = "grape_rate", only=None) -> DataFrame:
    """Add ``loglik``: ln L(s) for settings 1..6, the Poisson log masses of RB, of all
    bonuses and (when the grape rate is non-zero) of the grape count, with the factorial
    terms included so the values are absolute.  With ``only`` (a condition), rows that
    fail it get a null array and skip the per-setting work."""
    g = F.col("game").cast("double")
    grape = F.col(grape_rate_col)
    use_grape = grape.isNotNull() & (grape != 0)
    rows = _with_count_terms(df, F.when(use_grape, round_even(ratio(g, grape), 0)))
    lls = F.transform("spec", lambda s: _bonus_loglik(s) + F.when(
        F.col("_k_grape").isNotNull(), _grape_loglik(s)).otherwise(F.lit(0.0)))
    rows = rows.withColumn("loglik", lls if only is None else F.when(only, lls))
    return _drop_work(rows)


def setting_posterior(df: DataFrame, grape_rate_col: str = "grape_rate", min_games: int = MIN_GAMES) -> DataFrame:
    """Add ``probs`` (six probabilities, each rounded to 2 decimals) and ``p_high``.

    Needs game, bb, rb, the rounded ``grape_rate_col`` (0 when undefined) and ``spec``.
    L(s) = Pois(rb; G/rb_s) * Pois(bb+rb; G/total_s) [* Pois(r(G/grape,0); G/grape_s)
    when the grape rate is non-zero], uniform prior.  All six are 0 below ``min_games``,
    without a spec, or when every L(s) underflows to 0 in double precision.

    Each stage is its own column so that no array expression is evaluated twice, and rows
    that cannot be scored skip the array work altogether.
    """
    scored = F.col("game").isNotNull() & (F.col("game") >= min_games) & F.col("spec").isNotNull()
    rows = setting_likelihood(df, grape_rate_col, only=scored).withColumnRenamed("loglik", "_ll")
    rows = rows.withColumn("_best", F.array_max("_ll"))
    rows = rows.withColumn("_w", F.transform("_ll", lambda x: F.exp(x - F.col("_best"))))
    rows = rows.withColumn("_total", F.aggregate("_w", F.lit(0.0), lambda acc, x: acc + x))
    underflow = F.col("_best").isNull() | (F.exp(F.col("_best")) == 0.0)
    probs = F.transform("_w", lambda w: round_even(w / F.col("_total"), 2))
    rows = rows.withColumn("probs", F.when(F.col("_ll").isNotNull() & ~underflow, probs).otherwise(_zeros()))
    return _drop_work(rows.withColumn("p_high", high_setting_prob(F.col("probs"))))


def smoothed_posterior(df: DataFrame, constants: DataFrame, min_games: int = MIN_GAMES,
                       eps: float = SMOOTHING) -> DataFrame:
    """Floor-smoothed posterior: the grape factor is always used (with default payout
    constants for models without their own, cherry off), ``eps`` is added to each
    absolute likelihood, probabilities stay unrounded and ``p_high`` is rounded after
    the sum.  0 below ``min_games`` or without a spec; null when game is null.  A row that
    lacks another counter cannot be judged either: its probabilities are null."""
    rows = with_constants(df, constants, DEFAULT_CONSTANTS)
    g = F.col("game").cast("double")
    hits = grape_hits("cherry_off")
    grape_count = round_even(ratio(g, grape_rate(hits)), 0)
    rows = _with_count_terms(rows, F.when(hits.isNotNull() & (hits != 0), grape_count))
    scored = (F.col("game") >= min_games) & F.col("spec").isNotNull()
    rows = rows.withColumn("_l", F.when(scored, F.transform("spec", lambda s: F.exp(_bonus_loglik(s) + F.when(
        F.col("_k_grape").isNotNull(), _grape_loglik(s)).when(hits.isNotNull(), F.lit(0.0))) + F.lit(eps))))
    rows = rows.withColumn("_total", F.aggregate("_l", F.lit(0.0), lambda acc, x: acc + x))
    probs = F.transform("_l", lambda x: x / F.col("_total"))
    result = F.when(F.col("game").isNull(), F.lit(None).cast("array<double>")) \
        .when(scored, probs).otherwise(_zeros())
    rows = rows.withColumn("probs", result)
    p_high = F.when(F.col("probs").isNull(), F.lit(None).cast("double")) \
        .otherwise(high_setting_prob(F.col("probs")))
    out = rows.withColumn("p_high", p_high)
    return _drop_work(out.drop(*[c for c in out.columns if c.startswith("c_")]))
