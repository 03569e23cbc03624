"""Month comparisons, statements and the daily summary, with figures worked out by hand."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F
from test_report_values import found, view

from ledgerlens.operators import reports as rep
from ledgerlens.operators.model import apply_filters
from ledgerlens.operators.periods import customer_monthly_statement, kpi_period_change
from ledgerlens.operators.summary import BREAKDOWNS, daily_summary, summarised, summarised_kpis
from ledgerlens.rules import Segment


def test_change_against_the_month_before(view):
    assert found(kpi_period_change(view)) == {
        ("2023-01", D(1000), D(100), 90.0, 0, None, None, None, None),
        ("2023-02", D(0), D(250), 0.0, 1, -100.0, 150.0, -90.0, None),
        # The month before has no transactions.
        ("2024-03", D(0), D(325), 0.0, 1, None, None, None, None)}


def test_statements(view):
    assert found(customer_monthly_statement(view)) == {
        ("c1", "2023-01", 2, D(1000), D(100), D(0), 90.0, 0, D(900)), ("c1", "2024-03", 1, D(0), D(0), D(0), 0.0, 1, D(900)),
        ("c2", "2023-02", 2, D(0), D(250), D(0), 0.0, 1, D(-250)), ("c2", "2024-03", 1, D(0), D(300), D(300), 0.0, 0, D(-550))}


def test_reports_from_the_summary(view, scratch):
    daily_summary(view).write.parquet(f"{scratch}/summary")
    summary = view.sparkSession.read.parquet(f"{scratch}/summary")
    assert found(summarised(summary, "category", Segment(city="Sruk"))) == {
        ("Food", 1, 0, D(50), D(50), D(0), D(0)), ("Home", 1, 1, D(200), D(200), D(0), D(0)), ("Bank", 1, 0, D(300), D(300), D(0), D(300))}
    assert found(summarised_kpis(summary, Segment("2023-01-01", "2023-12-31", city="Sruk"))) == {(D(0), D(250), 0.0, 1)}
    for segment in (None, Segment("2023-02-01", "2024-03-02"), Segment(income_level="Low"), Segment(city="Nowhere")):
        assert found(summarised_kpis(summary, segment)) == found(rep.kpi_overview(apply_filters(view, segment)))
    assert found(summarised(summary, "spending_type"), "value", "transactions") == {("Income", 1), ("Essential", 3), ("Non-Essential", 1), ("Savings", 1), (None, 1)}


@pytest.mark.parametrize("breakdown", ["all", "payment_method", "occupation", "currency", "sub_category"])
def test_every_breakdown_holds_all_transactions(view, breakdown):
    totals = summarised(daily_summary(view), breakdown).groupBy().sum("transactions", "anomalies", "usd").collect()
    assert [tuple(r) for r in totals] == [(7, 2, D(1675))]


def test_repeated_rows_without_any_value_form_groups_of_their_own(view):
    empty = view.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in view.schema])
    rows = daily_summary(empty).collect()
    assert sorted((r["breakdown"], r["value"] or "") for r in rows) == [(b, "All" if b == "all" else "") for b in sorted(("all", *BREAKDOWNS))]
    assert {(r["date"], r["city"], r["income_level"], r["transactions"], r["usd"]) for r in rows} == {(None, None, None, 7, D(0))}
