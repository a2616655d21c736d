"""The cost model: worked costs, price-book overlays and provider selection."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from benchmart.operators import costs

PRICE_SCHEMA = "path string, modified_at timestamp_ntz, body string"


def book(spark, bodies):
    rows = [(f"p{i}.json", dt.datetime(2025, 1, 1 + i), b) for i, b in enumerate(bodies)]
    return costs.provider_prices(spark.createDataFrame(rows, PRICE_SCHEMA))


def priced(spark, prices, mean_ms=2.0, period="post_free"):
    flat = spark.createDataFrame([("x", mean_ms)], "crypto_type string, response_ms double")
    demand = costs.vcpu_demand(flat, 1e9, 1.0)
    sel = costs.select_providers(prices, None)
    return demand, costs.selected_provider_settings(prices, sel)


@pytest.mark.parametrize("period,azure", [("post_free", 9.523810), ("free", 0.763810), (" FREE_TIER ", 0.763810)])
def test_worked_costs(spark, period, azure):
    demand, prov = priced(spark, book(spark, []))
    assert demand.first().req_mean_vcpu_s == 2_000_000
    got = {r.provider: r for r in costs.cloud_cost(demand, prov, period).collect()}
    assert math.isclose(got["AWS"].cost_mean_usd, 34.285714, abs_tol=1e-6)
    assert math.isclose(got["GCP"].cost_mean_usd, 22.0, abs_tol=1e-9)
    assert math.isclose(got["Azure"].cost_mean_usd, azure, abs_tol=1e-6)
    hours = {r.provider: r.mean_hours for r in costs.vps_cost(demand, prov, period).collect()}
    assert math.isclose(hours["AWS"], 396.825397, abs_tol=1e-6)
    assert math.isclose(hours["Azure"], 793.650794, abs_tol=1e-6)


@pytest.mark.parametrize("period", ["post_free", "free"])
def test_unknown_latency_costs_an_unknown_sum(spark, period):
    demand, prov = priced(spark, book(spark, []), mean_ms=None, period=period)
    rows = costs.vps_cost(demand, prov, period).collect()
    assert all(r.cost_mean_usd is None and r.cost_p95_usd is None and not r.is_missing_price for r in rows)


def test_unparsable_or_null_body_gives_defaults(spark):
    for bodies in ([None], ["{not json"], ["[1, 2]"]):
        rows = book(spark, bodies).collect()
        assert [r.provider for r in rows] == ["AWS", "GCP", "Azure"]
        assert rows[0].hourly_usd == 0.0864 and rows[2].free_tier_hours == 730.0


def test_overlay_key_by_key(spark):
    body = ('{"cost_model": {"target_utilization": 1.4, "assumed_vcpu_per_operation": 0, "hours_per_month": 0.5},'
            ' "providers": {"AWS": {"hourly_usd": null}, "Azure": {"free_tier": {"months": 6}},'
            ' "aws": {"hourly_usd": "0.05"}, "Spot": {"billing_model": "spot", "hourly_usd": 0.02}, "Bad": 5}}')
    rows = {r.provider: r for r in book(spark, [body]).collect()}
    assert list(rows) == ["AWS", "GCP", "Azure", "aws", "Spot"]
    assert rows["AWS"].hourly_usd is None and rows["AWS"].vcpus == 2.0 and rows["AWS"].region == "us-east-1"
    assert rows["Azure"].free_tier_months == 6 and rows["Azure"].free_tier_hours is None
    assert rows["aws"].hourly_usd == 0.05 and rows["aws"].position == 4
    assert rows["GCP"].utilization == 0.98 and rows["GCP"].vcpu_per_op == 1.0 and rows["GCP"].hours_per_month == 1


def test_latest_file_wins_ties_by_path(spark):
    t = dt.datetime(2025, 5, 1)
    df = spark.createDataFrame([("b.json", t, '{"providers": {"X": {"hourly_usd": 1}}}'),
                                ("a.json", t, '{"providers": {"Y": {"hourly_usd": 1}}}')], PRICE_SCHEMA)
    assert [r.provider for r in costs.provider_prices(df).collect()][-1] == "Y"


def test_missing_prices_and_models(spark):
    body = ('{"providers": {"AWS": {"hourly_usd": -1}, "GCP": {"usd_per_vcpu_second": 0},'
            ' "Zero": {"billing_model": "vps", "hourly_usd": 0, "vcpus": 2}, "Odd": {"billing_model": "spot"}}}')
    demand, prov = priced(spark, book(spark, [body]))
    got = {r.provider: r for r in costs.cloud_cost(demand, prov).collect()}
    assert got["AWS"].is_missing_price and got["AWS"].cost_mean_usd == 0.0
    assert got["GCP"].is_missing_price and got["GCP"].pricing_model == "cpu"
    assert not got["Zero"].is_missing_price and got["Zero"].cost_mean_usd == 0.0
    assert got["Zero"].pricing_note_mean == "VPS FREE"
    assert "Odd" not in got


def test_select_providers(spark):
    prices = book(spark, [])
    env = costs.environments_frame(spark, ["Local", " AWS EC2 ", "microsoft azure", "Azure", "nothing"])
    rows = costs.select_providers(prices, env).collect()
    assert [(r.position, r.provider, r.matched) for r in rows] == [(1, "AWS", True), (2, "Azure", True)]
    none = costs.select_providers(prices, costs.environments_frame(spark, ["Local"])).collect()
    assert [r.provider for r in none] == ["AWS", "GCP", "Azure"] and not any(r.matched for r in none)


def test_unknown_latency_gives_unknown_demand(spark):
    flat = spark.createDataFrame([("x", None), ("y", -5.0)], "crypto_type string, response_ms double")
    got = {r.category: r.req_mean_vcpu_s for r in costs.vcpu_demand(flat, 1e9, 1.0).collect()}
    assert got == {"x": None, "y": 0.0}


def test_cost_never_falls_as_volume_grows(spark):
    prices = book(spark, [])
    flat = spark.createDataFrame([("x", 2.0), ("x", 5.0), ("y", 0.4)], "crypto_type string, response_ms double")
    sel = costs.select_providers(prices, None)
    prov = costs.selected_provider_settings(prices, sel)
    previous = None
    for ops in (1e3, 1e6, 1e9, 1e12):
        got = {(r.provider, r.category): r.cost_p95_usd
               for r in costs.cloud_cost(costs.vcpu_demand(flat, ops, 1.0), prov, "free").collect()}
        if previous is not None:
            assert all(got[k] >= previous[k] for k in got)
        previous = got


def test_cost_per_million_ops(spark):
    demand, prov = priced(spark, book(spark, []))
    got = {r.provider: r for r in costs.cost_per_million_ops(costs.cloud_cost(demand, prov), 1e9).collect()}
    assert math.isclose(got["AWS"].usd_per_million_mean, 0.034285714, abs_tol=1e-9)
    assert math.isclose(got["GCP"].usd_per_million_p95, 0.022, abs_tol=1e-12)
