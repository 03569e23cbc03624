"""Every report and page over seven transactions, made up for the test, with figures worked out by hand."""

from __future__ import annotations

from datetime import date
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import reports as rep
from ledgerlens.operators.model import apply_filters, row_class_flags, with_calendar
from ledgerlens.plans import pages, queries
from ledgerlens.rules import Segment

ANA = ("Ponlea", "Teacher", "Low", "Female", "c1")
BO = ("Sruk", "Driver", "High", "Male", "c2")
NOBODY = (None,) * 5
ROWS = [
    ("t1", "2023-01-05", "USD", "1000", "Work", "salary", "Income", "credit", "bank transfer", False, *ANA),
    ("t2", "2023-01-10", "USD", "100", "Food", "rice", "Essential", "debit", "cash", False, *ANA),
    ("t3", "2023-02-10", "KHR", "50", "Food", "street food", "Non-Essential", "debit", "cash", False, *BO),
    ("t4", "2023-02-11", "KHR", "200", "Home", "rent", "Essential", "debit", "card", True, *BO),
    ("t5", "2024-03-01", "USD", "300", "Bank", "deposit", "Savings", "debit", "cash", False, *BO),
    ("t6", "2024-03-02", None, "25", "Food", "rice", "Essential", "debit", "Unknown", False, *NOBODY),
    ("t7", "2024-03-03", "USD", None, "Misc", "Uncategorised", None, "debit", "cash", True, *ANA),
]
SCHEMA = ("transaction_id string, date string, currency string, amount_usd string, category string, sub_category string, "
          "spending_type string, transaction_type string, payment_method string, is_anomaly boolean, "
          "city string, occupation string, income_level string, gender string, customer_id string")


@pytest.fixture(scope="module")
def view(spark):
    typed = {"date": F.to_date("date"), "amount_usd": F.col("amount_usd").cast("decimal(15,2)")}
    rows = spark.createDataFrame(ROWS, SCHEMA).withColumns(typed).withColumn("amount", F.col("amount_usd"))
    return with_calendar(rows).coalesce(2).persist()


def found(df, *columns):
    return {tuple(r) for r in (df.select(*columns) if columns else df).collect()}


def test_dates_choices_and_sizes(view):
    assert found(rep.date_bounds(view)) == {(date(2023, 1, 5), date(2024, 3, 3))}
    assert found(rep.filter_options(view), "option", "value", "position") == {
        ("city", "Ponlea", 1), ("city", "Sruk", 2), ("income_level", "High", 1), ("income_level", "Low", 2)}
    assert found(rep.dataset_stats(view)) == {(7, 2, 2023, 2024)}
    assert found(view, "transaction_id", "month", "year", "month_num") >= {("t1", "2023-01", 2023, 1), ("t7", "2024-03", 2024, 3)}


def test_headline_and_quality_figures(view):
    assert found(rep.kpi_overview(view)) == {(D(1000), D(675), 32.5, 2)}
    assert found(rep.quality_summary(view), "rows", "anomalies", "unknown_payments", "uncategorised") == {(7, 2, 1, 1)}


def test_dollar_totals(view):
    assert found(rep.monthly_by_spending_type(view)) == {
        ("2023-01", "Income", D(1000)), ("2023-01", "Essential", D(100)), ("2023-02", "Non-Essential", D(50)),
        ("2023-02", "Essential", D(200)), ("2024-03", "Savings", D(300)), ("2024-03", "Essential", D(25))}
    assert found(rep.expense_by(view, "category")) == {("Food", D(175)), ("Home", D(200)), ("Bank", D(300)), ("Misc", D(0))}
    assert found(rep.expense_by(view, "city")) == {("Ponlea", D(100)), ("Sruk", D(550))}
    assert found(rep.expense_by_occupation(view)) == {("Teacher", D(100), 1), ("Driver", D(550), 2)}
    assert found(rep.essential_split(view)) == {("Essential", D(325)), ("Non-Essential", D(50))}
    assert found(rep.savings_by(view, "month")) == {("2024-03", D(300))}
    assert found(rep.savings_by_income_level(view)) == {("High", D(300), 1)}
    assert found(rep.income_by_source(view)) == {("salary", "Salary", D(1000), 1)}


def test_counts(view):
    assert found(rep.payment_method_usage(view), "payment_method", "transactions", "position") == {
        ("cash", 4, 1), ("Unknown", 1, 2), ("bank transfer", 1, 3), ("card", 1, 4)}
    assert found(rep.currency_distribution(view)) == {("USD", 4), ("KHR", 2)}
    assert found(rep.anomalies_by_category(view)) == {("Home", 1, 1), ("Misc", 1, 2)}
    assert found(rep.customers_by(view, "gender")) == {("Female", 1), ("Male", 1)}
    assert found(rep.customers_by(view, "income_level")) == {("Low", 1), ("High", 1)}


def test_ranks_and_shares(view):
    assert found(rep.top_category_share(view, 2), "category", "usd", "position", "pct") == {("Bank", D(300), 1, 60.0), ("Home", D(200), 2, 40.0)}
    assert found(rep.top_sub_categories(view, 4)) == {
        ("deposit", "Deposit", D(300), 1), ("rent", "Rent", D(200), 2), ("rice", "Rice", D(125), 3), ("street food", "Street Food", D(50), 4)}
    assert found(rep.top_cities(view, 1)) == {("Sruk", D(550), 1)}
    assert found(rep.city_expense_share(view), "city", "label") == {("Ponlea", "15.4%"), ("Sruk", "84.6%")}
    assert found(rep.sample_records(view, 2), "transaction_id", "position") == {("t1", 1), ("t2", 2)}
    shares = {(b, v): p for b, v, p in found(rep.breakdown_share(view), "breakdown", "value", "pct")}
    assert shares["essential_split", "Essential"] == pytest.approx(100 * 325 / 375)
    assert shares["customers_by_gender", "Male"] == 50.0


def test_filters_and_row_classes(view):
    ids = lambda segment: {r[0] for r in found(apply_filters(view, segment), "transaction_id")}
    assert ids(Segment(date_from="2023-02-10", date_to="2024-03-01")) == {"t3", "t4", "t5"}
    assert ids(Segment(city="Sruk", income_level="All")) == {"t3", "t4", "t5"}
    flags = {r.transaction_id: {c[3:] for c, on in r.asDict().items() if on is True} for r in row_class_flags(view).collect()}
    assert flags["t1"] == {"income", "known_type"} and flags["t7"] == {"debit", "anomaly"}
    assert flags["t3"] == {"debit", "non_essential", "known_type"} and flags["t5"] == {"debit", "savings", "known_type"}


PAGES = {
    "sidebar": {("dataset", "transactions", D(7)), ("dataset", "customers", D(2)), ("choices", "city:Sruk", None), ("date_limits", "min_date", None)},
    "overview": {("kpi", "income", D(1000)), ("kpi", "expense", D(675)), ("kpi", "anomalies", D(2)), ("monthly_trend", "2023-02|Essential", D(200)),
                 ("top_categories", "Bank", D(300)), ("top_cities", "Sruk", D(550)), ("city_share", "Ponlea", D(100)), ("customer_mix", "Low", D(1))},
    "spending": {("expense_by_category", "Food", D(175)), ("essential_split", "Essential", D(325)), ("payment_methods", "cash", D(4)), ("top_sub_categories", "rice", D(125))},
    "customers": {("expense_by_city", "Sruk", D(550)), ("expense_by_occupation", "Driver", D(550)), ("customers_by_income_level", "High", D(1)), ("customers_by_gender", "Female", D(1))},
    "savings": {("monthly_savings", "2024-03", D(300)), ("savings_by_income_level", "High", D(300)), ("income_by_source", "salary", D(1000))},
    "quality": {("currencies", "KHR", D(2)), ("anomalies_by_category", "Home", D(1)), ("quality", "rows", D(7)), ("quality", "uncategorised", D(1)), ("sample_records", "t4", D(200))},
}


@pytest.mark.parametrize("name", PAGES)
def test_page_sections(view, name):
    """Each page works on the columns it names, and holds every section with its figures."""
    columns = getattr(pages, f"{name.upper()}_COLUMNS")
    rows = found(getattr(pages, f"{name}_page")(view.select(*columns)), "section", "key", "measure")
    assert rows >= PAGES[name]
    assert {s for s, _, _ in rows} == {s for s, _, _ in PAGES[name]}


def test_pages_clean_the_raw_rows_once(spark, data_dir):
    for job in (queries.overview_page, queries.breakdown_share):
        plan = job(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
        assert "source_file" not in plan and "payment_method" not in plan
