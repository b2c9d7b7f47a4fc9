"""Wide 15-second result rows: one row per window, columns per report area.

Each area column aggregates readings whose cleaned city, lower-cased, equals
the area name, so case variants merge while any other spelling counts only
in the national columns. All areas come out of one aggregation pass.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kilowatch.functions.keys import window_end
from kilowatch.functions.sums import rounded_total
from kilowatch.schema import CONSUMPTION_WINDOW_SECONDS, NATIONAL_AREA


def consumption_columns(areas: list[str]) -> list[str]:
    return ["window_end"] + [f"{a}_kwh" for a in areas] + [f"{NATIONAL_AREA}_kwh"]


def voltage_columns(areas: list[str]) -> list[str]:
    cols = ["window_end"]
    for a in areas + [NATIONAL_AREA]:
        cols += [f"{a}_min", f"{a}_max"]
    return cols


def _in_area(area: str):
    return F.lower(F.col("city")) == F.lit(area)


def usage_where(condition: Column) -> Column:
    """Energy of the readings that meet a condition, rounded once."""
    return rounded_total(F.when(condition, F.col("usage_kwh")))


def consumption_measures(areas: list[str], usage: Callable[[Column], Column] = usage_where) -> list[Column]:
    """Energy per area and in all; ``usage`` adds up the rows that meet a condition."""
    per_area = [usage(_in_area(a)).alias(f"{a}_kwh") for a in areas]
    return [*per_area, usage(F.lit(True)).alias(f"{NATIONAL_AREA}_kwh")]


def voltage_measures(areas: list[str]) -> list[Column]:
    """Voltage range per area and in all, of readings or of rows that already hold ranges."""
    out = []
    for name, condition in [*[(a, _in_area(a)) for a in areas], (NATIONAL_AREA, F.lit(True))]:
        out += [
            F.bround(F.min(F.when(condition, F.col("min_voltage"))), 4).alias(f"{name}_min"),
            F.bround(F.max(F.when(condition, F.col("max_voltage"))), 4).alias(f"{name}_max"),
        ]
    return out


def consumption_rows(readings: DataFrame, areas: list[str], seconds: float = CONSUMPTION_WINDOW_SECONDS) -> DataFrame:
    """One row per window: energy per area (null if none) and the national total."""
    return (
        readings.withColumn("window_end", window_end(F.col("ts"), seconds))
        .groupBy("window_end")
        .agg(*consumption_measures(areas))
    )


def voltage_rows(readings: DataFrame, areas: list[str], seconds: float = CONSUMPTION_WINDOW_SECONDS) -> DataFrame:
    """One row per window: min and max voltage per area and nationally."""
    return (
        readings.withColumn("window_end", window_end(F.col("ts"), seconds))
        .groupBy("window_end")
        .agg(*voltage_measures(areas))
    )
