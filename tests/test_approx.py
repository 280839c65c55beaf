"""Approximate queries stay within their stated error of the exact ones."""

from __future__ import annotations

import numpy as np

from vitrine.plans import queries
from vitrine.plans.model import Shop
from vitrine.operators import quality


def test_approximate_quartiles_within_one_percent_of_rank(spark, odd):
    shop = Shop(spark, odd)
    tables = {name: shop.cleaned(name) for name in quality.DESCRIBED_COLUMNS}
    values = {}
    for r in quality.numeric_values(tables).where("value IS NOT NULL").collect():
        values.setdefault((r.table_name, r.column_name), []).append(r.value)
    for r in queries.approx_describe_numeric(spark, odd).collect():
        data = np.sort(np.array(values.get((r.table_name, r.column_name), [])))
        assert r["count"] == len(data)
        if not len(data):
            assert r.p25 is None and r["min"] is None
            continue
        assert (r["min"], r["max"]) == (data[0], data[-1])
        for q, got in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            low = np.quantile(data, max(q - 0.01, 0), method="lower")
            high = np.quantile(data, min(q + 0.01, 1), method="higher")
            assert low <= got <= high
