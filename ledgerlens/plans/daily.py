"""The scheduled daily run: reload the warehouse, then validate row counts.

The schedule itself belongs to the team's scheduler; `DAILY_SCHEDULE` states
it (01:00 every day, missed days not caught up, one retry two minutes after a
failure) and `run_daily` applies the retry around one run.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from ..operators.quality import check_counts, require
from ..rules import DEFAULT_COUNT_RULES, DEFAULT_RULES, CleaningRules
from ..sources.warehouse import Warehouse, reload_warehouse
from .etl import RawInputs, build_tables


@dataclass(frozen=True)
class Schedule:
    cron: str
    catch_up: bool
    retries: int
    retry_delay_seconds: int


DAILY_SCHEDULE = Schedule(cron="0 1 * * *", catch_up=False, retries=1, retry_delay_seconds=120)


def validated_load(spark: SparkSession, inputs: RawInputs, warehouse: Warehouse,
                   count_rules=DEFAULT_COUNT_RULES, rules: CleaningRules = DEFAULT_RULES) -> DataFrame:
    """Reloads the warehouse, then returns the row-count checks of the reloaded
    tables (one row per rule). The load always finishes before validation."""
    tables, _, _ = build_tables(inputs, rules)
    reload_warehouse(tables, warehouse)
    stored = {name: warehouse.read(name) for name in tables}
    return check_counts(stored, count_rules)


def run_daily(spark: SparkSession, inputs: RawInputs, warehouse: Warehouse,
              count_rules=DEFAULT_COUNT_RULES, schedule: Schedule = DAILY_SCHEDULE,
              sleep=time.sleep) -> list:
    """One scheduled run with its retries; raises when the last attempt fails.

    A reload replaces whole tables, so a retried or restarted run ends with
    the same tables as one clean run.
    """
    attempt = 0
    while True:
        try:
            return require(validated_load(spark, inputs, warehouse, count_rules))
        except Exception:
            if attempt >= schedule.retries:
                raise
        attempt += 1
        sleep(schedule.retry_delay_seconds)
