"""Known answers and edge cases of the derived rates and the setting posteriors."""

import datetime as dt
import math

import numpy as np
import pytest

from hallpanel.operators.distributions import binomial_quantiles_frame
from hallpanel.plans import settings

from .tiny import write_warehouse

D = dt.date(2025, 6, 1)


@pytest.fixture(scope="module")
def known(spark, tmp_path_factory):
    # The three rows and the constants are the documented worked examples; the model is made up.
    rows = [
        (1, 1, 1001, D, 5776, 13, 18, -2550),
        (1, 1, 1002, D, 5728, 28, 16, 1382),
        (1, 1, 1003, D, 1301, 4, 0, -779),
        (1, 1, 1004, D, 4999, 20, 20, 0),           # just under the scoring threshold
        (1, 1, 1005, D, 5000, 20, 0, 0),            # threshold reached, no regular bonus
        (1, 1, 1006, D, 0, 0, 0, 0),                # idle unit
        (1, 2, 1007, D, 6000, 25, 20, -500),        # spec but no payout constants
        (1, 3, 1008, D, 6000, 25, 20, -500),        # model without a spec
        (1, 1, 1009, D, 6000, 25, 20, -40000),      # medal balance implies a negative grape count
        (1, 1, 1010, D, 6000, 25, 20, None),        # medals missing
        (1, 1, 1011, D, None, None, None, None),    # no figures shown
        (1, 1, 1012, D, 9000, 400, 400, 0),         # counts so unlikely that every likelihood underflows
    ]
    return write_warehouse(spark, str(tmp_path_factory.mktemp("known")), rows)


def by_unit(df):
    return {r["unit_no"]: r for r in df.collect()}


def test_documented_rates_and_grape(spark, known):
    panel = by_unit(settings.enriched_panel(spark, known))
    assert (panel[1001]["medal_rate"], panel[1001]["rb_rate"], panel[1001]["total_rate"]) == (0.853, 320.9, 186.3)
    assert (panel[1002]["medal_rate"], panel[1002]["rb_rate"], panel[1002]["total_rate"]) == (1.08, 358.0, 130.2)
    assert (panel[1003]["medal_rate"], panel[1003]["rb_rate"], panel[1003]["total_rate"]) == (0.8, 0.0, 325.2)
    grapes = by_unit(settings.grape_estimates(spark, known))
    assert (grapes[1001]["grape_rate_on"], grapes[1001]["grape_rate_off"]) == (6.27, 6.41)
    assert (grapes[1002]["grape_rate_on"], grapes[1002]["grape_rate_off"]) == (5.88, 6.01)
    assert (grapes[1003]["grape_rate_on"], grapes[1003]["grape_rate_off"]) == (6.57, 6.73)
    assert panel[1006]["medal_rate"] == 0.0 and panel[1006]["rb_rate"] == 0.0
    assert panel[1007]["grape_rate"] == 0.0
    assert 1007 not in grapes and 1008 not in grapes and 1001 in grapes


def test_documented_posterior(spark, known):
    post = by_unit(settings.setting_posterior(spark, known))
    assert post[1001]["probs"] == [0.47, 0.32, 0.17, 0.03, 0.01, 0.0]
    assert post[1001]["p_high"] == 0.01


def test_posterior_edge_cases(spark, known):
    post = by_unit(settings.setting_posterior(spark, known))
    zeros = [0.0] * 6
    assert post[1004]["probs"] == zeros
    assert post[1005]["probs"] != zeros and math.isclose(sum(post[1005]["probs"]), 1.0, abs_tol=0.03)
    assert post[1006]["probs"] == zeros
    assert post[1007]["probs"] != zeros
    assert post[1008]["probs"] == zeros
    assert post[1009]["probs"] == zeros
    assert post[1010]["probs"] != zeros
    assert post[1011]["probs"] == zeros
    assert post[1012]["probs"] == zeros


def test_smoothed_posterior_edges(spark, known):
    post = by_unit(settings.smoothed_posterior(spark, known))
    assert post[1011]["probs"] is None and post[1011]["p_high"] is None
    assert post[1004]["probs"] == [0.0] * 6
    assert math.isclose(sum(post[1001]["probs"]), 1.0, rel_tol=1e-12)
    # A negative grape count has mass 0, so the floor dominates and the row tends to uniform.
    assert post[1009]["p_high"] == 0.33
    # Without the medals nothing is known about the grapes.
    assert post[1010]["probs"] == [None] * 6 and post[1010]["p_high"] is None


def exact_quantile(n, p, q):
    cdf = 0.0
    for k in range(n + 1):
        cdf += math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
                        + k * math.log(p) + (n - k) * math.log1p(-p))
        if cdf >= q:
            return k
    return n


def test_binomial_quantiles_match_direct_sums():
    rng = np.random.default_rng(7)
    n = rng.integers(1, 9000, 200)
    p = 1.0 / rng.uniform(5.0, 450.0, 200)
    probs = np.array([0.05, 0.25, 0.5, 0.75, 0.95])
    got = binomial_quantiles_frame(n, p, probs)
    for i in range(len(n)):
        assert list(got[i]) == [exact_quantile(int(n[i]), float(p[i]), q) for q in probs]


def test_bonus_count_distribution_matches_direct_sums(spark, sf001):
    from collections import Counter

    from hallpanel.plans.settings import bonus_count_distribution
    from hallpanel.sources.reference import load_setting_specs

    out = bonus_count_distribution(spark, sf001)
    specs = {}
    for r in load_setting_specs(spark.read.parquet(f"{sf001}/setting_specs.parquet"),
                                spark.read.parquet(f"{sf001}/payout_constants.parquet")).collect():
        specs.setdefault(r["model_name"], {})[r["setting"]] = r
    models = {r["model_id"]: r["name"] for r in spark.read.parquet(f"{sf001}/machine_models.parquet").collect()}
    rows = [(models[r["model_id"]], r["game"], r["bb"], r["rb"])
            for r in spark.read.parquet(f"{sf001}/unit_results.parquet").collect()
            if r["game"] is not None and r["game"] >= 1000 and models.get(r["model_id"]) in specs]
    got = {(r["model_name"], r["kind"], r["bucket"], r["k"]): r for r in out.collect()}
    for model, kind, bucket in sorted({k[:3] for k in got})[:6]:
        members = [(g, rb if kind == "rb" else bb + rb) for m, g, bb, rb in rows
                   if m == model and g // 1000 * 1000 == bucket and rb is not None]
        observed = Counter(c for _, c in members)
        for k in (0, 3, 10, 25):
            if (model, kind, bucket, k) not in got:
                continue
            row = got[(model, kind, bucket, k)]
            assert row["observed"] == observed.get(k, 0)
            for s in range(6):
                odds = specs[model][s + 1]["rb_odds" if kind == "rb" else "total_odds"]
                p = 1.0 / odds
                want = sum(math.exp(math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)
                                    + k * math.log(p) + (n - k) * math.log1p(-p)) for n, _ in members if n >= k)
                assert math.isclose(row["expected"][s], want, rel_tol=1e-9, abs_tol=1e-12)


def test_binomial_intervals_query_rows(spark, sf001):
    from hallpanel.plans.settings import binomial_intervals

    rows = binomial_intervals(spark, sf001).orderBy("model_name", "game", "kind", "setting", "level").limit(400)
    from hallpanel.sources.reference import load_setting_specs

    flat = load_setting_specs(spark.read.parquet(f"{sf001}/setting_specs.parquet"),
                              spark.read.parquet(f"{sf001}/payout_constants.parquet"))
    specs = {(r["model_name"], r["setting"]): r for r in flat.collect()}
    seen = 0
    for r in rows.collect():
        odds = specs[(r["model_name"], r["setting"])][f"{r['kind']}_odds"]
        n, p, c = r["game"], 1.0 / odds, r["level"]
        assert r["low"] == exact_quantile(n, p, (1 - c) / 2) and r["high"] == exact_quantile(n, p, (1 + c) / 2)
        assert r["low_odds"] == (n / r["high"] if r["high"] > 0 else None)
        seen += 1
    assert seen == 400
