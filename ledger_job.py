"""Runs a load from CSV exports: spark-submit ledger_job.py load|daily --transactions ... --warehouse ..."""

from __future__ import annotations

import argparse

from ledgerlens.plans.daily import run_daily
from ledgerlens.plans.etl import RawInputs, run_etl
from ledgerlens.session import builder
from ledgerlens.sources.warehouse import Warehouse


def main(args: list[str] | None = None) -> None:
    """`load` replaces the warehouse's tables and prints the stage counts; `daily`
    also checks their row counts, tries once more if that fails, and ends with an
    error if it fails again."""
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument("command", choices=["load", "daily"])
    for name in ("transactions", "customers", "categories"):
        parser.add_argument(f"--{name}", required=True, help="headered CSV files: a path, folder or pattern")
    parser.add_argument("--cities", help="CSV files with other spellings of cities (alias, city)")
    parser.add_argument("--warehouse", required=True, help="folder of the warehouse, shared by the cluster")
    parser.add_argument("--export", help="new folder for a CSV export of the cleaned transactions (load only)")
    given = parser.parse_args(args)
    spark = builder(f"ledger-{given.command}").getOrCreate()
    inputs = RawInputs.from_csv(spark, given.transactions, given.customers, given.categories, given.cities)
    warehouse = Warehouse(spark, given.warehouse)
    if given.command == "load":
        print(run_etl(spark, inputs, warehouse, given.export).audit)
    else:
        print(run_daily(spark, inputs, warehouse))


if __name__ == "__main__":
    main()
