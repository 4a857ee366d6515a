"""Readers for the attempts table, the fee schedules and the export files."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routewise.schema import ATTEMPT_COLUMNS, REFERENCE_SCHEDULE


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_attempts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The payment attempts table, columns in table order."""
    return spark.read.parquet(table_path(base_dir, "payment_attempts")).select(*ATTEMPT_COLUMNS)


def read_fee_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """All fee schedules, one row per schedule and provider (copies removed)."""
    return (
        spark.read.parquet(table_path(base_dir, "provider_fees"))
        .select("schedule", "PSP", "ordinal", "cost_if_success", "cost_if_failure")
        .dropDuplicates(["schedule", "PSP"])
    )


def read_export_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, "attempt_files"))


@dataclass(frozen=True)
class Provider:
    name: str
    ordinal: int
    cost_if_success: float
    cost_if_failure: float


@dataclass(frozen=True)
class FeeSchedule:
    """One fee schedule held on the driver: one entry per provider."""

    name: str
    providers: tuple[Provider, ...]

    @property
    def names(self) -> list[str]:
        return [p.name for p in self.providers]

    def success_fee(self, psp_col) -> F.Column:
        return _lookup(psp_col, {p.name: p.cost_if_success for p in self.providers})

    def failure_fee(self, psp_col) -> F.Column:
        return _lookup(psp_col, {p.name: p.cost_if_failure for p in self.providers})

    def realized_fee(self, psp_col, success_col) -> F.Column:
        """Fee actually charged: the success fee for 1, the failure fee for 0, else null."""
        return (
            F.when(success_col == 1, self.success_fee(psp_col))
            .when(success_col == 0, self.failure_fee(psp_col))
        )

    def known(self, psp_col) -> F.Column:
        return psp_col.isin(self.names)

    def as_rows(self) -> list[tuple]:
        return [(p.name, p.ordinal, p.cost_if_success, p.cost_if_failure) for p in self.providers]


def _lookup(key_col, mapping: dict[str, float]) -> F.Column:
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(float(v))]
    return F.element_at(F.create_map(*pairs), key_col) if pairs else F.lit(None).cast("double")


def schedule_from_rows(name: str, rows) -> FeeSchedule:
    providers = sorted(
        (Provider(r[0], int(r[1]), float(r[2]), float(r[3])) for r in rows),
        key=lambda p: (p.ordinal, p.name),
    )
    return FeeSchedule(name, tuple(providers))


def load_schedule(fees: DataFrame, schedule: str = REFERENCE_SCHEDULE) -> FeeSchedule:
    """Collect one schedule to the driver; it has one row per provider."""
    rows = (
        fees.where(F.col("schedule") == schedule)
        .select("PSP", "ordinal", "cost_if_success", "cost_if_failure")
        .collect()
    )
    if not rows:
        raise ValueError(f"fee schedule {schedule!r} not found")
    return schedule_from_rows(schedule, rows)


def load_all_schedules(fees: DataFrame) -> list[FeeSchedule]:
    rows = fees.collect()
    by_name: dict[str, list] = {}
    for r in rows:
        by_name.setdefault(r["schedule"], []).append(
            (r["PSP"], r["ordinal"], r["cost_if_success"], r["cost_if_failure"])
        )
    return [schedule_from_rows(n, rs) for n, rs in sorted(by_name.items())]
