"""Validation and cleaning of the location table before polling the weather API."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.cover import choose_sites, nearest_site
from tessera.session import new_run_dir
from tessera.sources.sinks import write_version
from tessera.sources.tables import read_table

# A clean postal code: letter, digit, letter, digit, letter, digit; capitals, no blanks.
POSTAL_CODE_PATTERN = r"^[A-Z][0-9][A-Z][0-9][A-Z][0-9]\z"
CITY_LIMIT = 30
COLUMNS = ["postal_code", "city", "province", "latitude", "longitude"]


def validate(locations: DataFrame) -> DataFrame:
    """One row per location row and problem found; clean rows do not appear.

    Repeated codes are found with a grouped count (combined map-side) joined
    back on the code, so a code repeated many times is not sorted in one task.
    """
    repeated = (locations.groupBy("postal_code").agg(F.count(F.lit(1)).alias("_n"))
                         .where(F.col("_n") > 1).select("postal_code", F.lit(True).alias("_repeated")))
    rows = locations.select(*COLUMNS).join(repeated, "postal_code", "left")
    problems = F.array(
        F.when(~F.coalesce(F.col("postal_code").rlike(POSTAL_CODE_PATTERN), F.lit(False)), F.lit("bad_postal_code")),
        F.when(F.col("city").isNull(), F.lit("city_missing")),
        F.when(F.length("city") > CITY_LIMIT, F.lit("city_too_long")),
        F.when(F.col("_repeated"), F.lit("repeated_postal_code")))
    return rows.select(*COLUMNS, F.explode(F.array_compact(problems)).alias("problem"))


def run_validate(spark, data_dir):
    return validate(read_table(spark, data_dir, "postal_locations"))


def with_clean_code(locations: DataFrame) -> DataFrame:
    """Location rows with ``postal_code`` without white space and in capitals, and whether it then is ``valid``."""
    code = F.translate(F.regexp_replace("postal_code", r"(?U)\s", ""), "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    rows = locations.select(*COLUMNS).withColumn("raw_code", F.col("postal_code")).withColumn("postal_code", code)
    return rows.withColumn("valid", F.coalesce(F.col("postal_code").rlike(POSTAL_CODE_PATTERN), F.lit(False)))


def clean(locations: DataFrame) -> DataFrame:
    """One location per valid normalised postal code, all its columns from one row.

    Rows with a usable city go first, then the smallest values, so the order of
    the input does not matter. The choice is a grouped minimum, combined before
    the shuffle.
    """
    unusable = F.coalesce(F.length("city") > CITY_LIMIT, F.lit(True))
    best = F.min(F.struct(unusable.alias("unusable"), *COLUMNS[1:])).alias("best")
    rows = with_clean_code(locations).where("valid")
    return rows.groupBy("postal_code").agg(best).select("postal_code", *(f"best.{c}" for c in COLUMNS[1:]))


def run_clean(spark, data_dir, out_dir: str | None = None):
    """The locations to poll; rows with an invalid code are written to ``quarantine`` under ``out_dir``."""
    locations = read_table(spark, data_dir, "postal_locations")
    bad = with_clean_code(locations).where("not valid").select(F.col("raw_code").alias("postal_code"), *COLUMNS[1:])
    write_version(bad, f"{out_dir or new_run_dir(spark, 'locations')}/quarantine")
    return clean(locations)


def run_poll_sites(spark, data_dir, radius_km: float = 10.0):
    """Choose the locations to poll, so that each lies within ``radius_km`` of a polled one; return every location with its nearest."""
    places = read_table(spark, data_dir, "postal_locations")
    return nearest_site(places, choose_sites(places, radius_km).checkpoint(eager=True))
