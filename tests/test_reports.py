"""Reports agree with each other under the same filters."""

from __future__ import annotations

import pytest

from ledgerlens.operators import reports as rep
from ledgerlens.operators.model import apply_filters
from ledgerlens.plans import pages
from ledgerlens.plans.tables import RawTables, view_of
from ledgerlens.rules import Segment


@pytest.fixture(scope="module")
def view(spark, data_dir):
    return view_of(RawTables(spark, f"{data_dir}/sf0.01")).persist()


def kpi(df):
    r = rep.kpi_overview(df).collect()[0]
    return r["income"], r["expense"], round(r["savings_rate"], 9), r["anomalies"]


def test_segment_rows_equal_filtered_overview(view):
    rows = rep.kpi_by_segment(view).collect()
    assert ("All", "All") in {(r["city"], r["income_level"]) for r in rows}
    picked = [r for r in rows if r["city"] == "All" or r["income_level"] == "All"][:6]
    picked += [r for r in rows if r["city"] != "All" and r["income_level"] != "All"][:4]
    for r in picked:
        filtered = apply_filters(view, Segment(city=r["city"], income_level=r["income_level"]))
        assert (r["income"], r["expense"], round(r["savings_rate"], 9), r["anomalies"]) == kpi(filtered)


def test_page_figures_follow_the_filter(view):
    seg = Segment(date_from="2024-01-01", date_to="2024-06-30", city="Prek Amra")
    page = {r["key"]: r for r in pages.overview_page(view, seg).filter("section = 'kpi'").collect()}
    income, expense, rate, anomalies = kpi(apply_filters(view, seg))
    assert page["income"]["measure"] == income and page["expense"]["measure"] == expense
    assert round(page["savings_rate"]["pct"], 9) == rate and page["anomalies"]["measure"] == anomalies


def test_shares_sum_to_one_hundred(view):
    for df, measure in ((rep.city_expense_share(view), "pct"), (rep.top_category_share(view), "pct")):
        assert abs(sum(r[measure] for r in df.collect()) - 100.0) < 1e-6
    for r in rep.breakdown_share(view).groupBy("breakdown").agg({"pct": "sum"}).collect():
        assert abs(r[1] - 100.0) < 1e-6
