"""Sketch-based jobs stay within their stated error of exact answers computed here."""

import math
import os

import pytest

from shoppulse.plans import catalog


def within(estimate, exact):
    return abs(estimate - exact) <= (2 if exact < 40 else 0.05 * exact)


def exact_quantile(values, q):
    """Smallest value whose share of values at or below it is at least q."""
    values = sorted(values)
    q = min(max(q, 0.0), 1.0)
    k = max(1, math.ceil(q * len(values) - 1e-12))
    return values[k - 1]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_device_estimates(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    exact = {r.log_date: r.dau for r in catalog.dau_all_dates(spark, tables).collect()}
    approx = {r.log_date: r.dau for r in catalog.approx_dau_by_date(spark, tables).collect()}
    assert set(approx) == set(exact)
    assert all(within(approx[k], exact[k]) for k in exact)
    exact = {(r.log_date, r.dimension, r.dim_value): r.dau for r in catalog.dau_by_dimension(spark, tables).collect()}
    approx = {(r.log_date, r.dimension, r.dim_value): r.dau for r in catalog.approx_dau_by_dimension(spark, tables).collect()}
    assert set(approx) == set(exact)
    assert all(within(approx[k], exact[k]) for k in exact)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantile_estimates(spark, data_root, scale):
    tables = os.path.join(data_root, scale)
    groups = {}
    for r in catalog.parse_startup_logs(spark, tables).where("loading_time > 0").select("vc", "loading_time").collect():
        groups.setdefault(r.vc, []).append(r.loading_time)
    for r in catalog.loading_time_quantiles(spark, tables).collect():
        values = groups[r.vc]
        assert r.launches == len(values)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert exact_quantile(values, q - 0.01) <= est <= exact_quantile(values, q + 0.01)
    groups = {}
    for r in catalog.parse_orders(spark, tables).select("create_date", "total_amount").collect():
        groups.setdefault(r.create_date, []).append(float(r.total_amount))
    for r in catalog.order_amount_quantiles(spark, tables).collect():
        values = groups[r.create_date]
        assert r.orders == len(values)
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert exact_quantile(values, q - 0.01) <= est <= exact_quantile(values, q + 0.01)
