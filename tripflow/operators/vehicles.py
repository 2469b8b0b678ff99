"""Vehicle registrations: current dimension, make clean-up, checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.vin import vin_is_valid
from tripflow.operators.dedupe import first_per_key, latest_received
from tripflow.operators.messages import encode_records
from tripflow.schemas import VEHICLE_COLUMNS


def latest_registrations(vehicles: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per vehicle_id: the registration with the greatest received_at (only ``columns``, if given)."""
    return latest_received(vehicles, "vehicle_id", columns)


def make_spellings(vehicles: DataFrame) -> DataFrame:
    """Map each case-folded trimmed make to its most frequent trimmed spelling.

    Ties go to the smallest spelling in binary order.  The output has one row
    per distinct make, so it is small; the planner broadcasts it when its measured size allows.
    """
    trimmed = vehicles.select(F.trim("vehicle_make").alias("make")).filter(F.col("make").isNotNull())
    counts = trimmed.groupBy("make").count().withColumn("make_key", F.lower("make"))
    best = first_per_key(counts, ["make_key"], [F.col("count").desc(), F.col("make")])
    return best.select("make_key", F.col("make").alias("canonical_make"))


def vehicle_dimension(vehicles: DataFrame) -> DataFrame:
    """Current registration per vehicle with a cleaned make and registration stats."""
    stats = vehicles.groupBy("vehicle_id").agg(
        F.min("received_at").alias("first_registered_at"),
        F.count_distinct("received_at").alias("registrations"),
    )
    latest = latest_registrations(vehicles).select(*VEHICLE_COLUMNS)
    spelled = latest.join(make_spellings(vehicles),
                          F.lower(F.trim(latest["vehicle_make"])) == F.col("make_key"), "left")
    out = spelled.withColumn(
        "vehicle_make",
        F.when(F.col("vehicle_make").isNull(), F.lit(None)).otherwise(F.coalesce("canonical_make", F.trim("vehicle_make"))),
    ).select(*VEHICLE_COLUMNS)
    return out.join(stats, "vehicle_id")


VEHICLE_ISSUES = ["bad_vin", "bad_model_year", "missing_category", "untidy_make"]


def vehicle_issues(vehicles: DataFrame) -> DataFrame:
    """One row per (vehicle_id, received_at, issue) for registrations breaking a rule."""
    regs = first_per_key(vehicles, ["vehicle_id", "received_at"], [F.lit(1)])
    make = F.col("vehicle_make")
    checks = {
        "bad_vin": ~vin_is_valid(F.col("vehicle_identification_number")),
        "bad_model_year": ~F.coalesce(F.col("vehicle_model_year").rlike(r"^MY[0-9]{4}\z"), F.lit(False)),
        "missing_category": F.col("vehicle_category").isNull() | (F.trim("vehicle_category") == ""),
        "untidy_make": make.isNotNull() & (make != F.trim(make)),
    }
    flagged = F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in checks.items()])
    return regs.select("vehicle_id", "received_at", F.explode(F.array_compact(flagged)).alias("issue"))


def fleet_cube(vehicles: DataFrame) -> DataFrame:
    """Vehicle counts over every combination of make, category and model year."""
    latest = latest_registrations(vehicles, ["vehicle_make", "vehicle_category", "vehicle_model_year"]).select(
        F.lower(F.trim("vehicle_make")).alias("vehicle_make"), "vehicle_category", "vehicle_model_year")
    cube = latest.cube("vehicle_make", "vehicle_category", "vehicle_model_year").agg(
        F.grouping_id().cast("int").alias("grouping"), F.count(F.lit(1)).alias("vehicles"))
    return cube.select("grouping", "vehicle_make", "vehicle_category", "vehicle_model_year", "vehicles")


def vehicle_documents(vehicles: DataFrame) -> DataFrame:
    """Messages with the current registration of every vehicle: the id as key, a JSON object as value."""
    return encode_records(latest_registrations(vehicles).select(*VEHICLE_COLUMNS), key="vehicle_id")
