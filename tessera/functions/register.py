"""Death-register record fields and month labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, LongType, StringType, StructField, StructType

# Field names of a register record as the open-data API returns them.
RECORD_ID = "_id"
YEAR_FIELD = "Year/Année"
MONTH_FIELD = "Month/Mois"
LOCATION_FIELD = "Location/Lieu"
TOTAL_FIELD = "Totals / Totaux"

# The year and the total arrive as text or numbers; both are read as text and cast.
RECORD = StructType([
    StructField(RECORD_ID, LongType()),
    StructField(YEAR_FIELD, StringType()),
    StructField(MONTH_FIELD, StringType()),
    StructField(LOCATION_FIELD, StringType()),
    StructField(TOTAL_FIELD, StringType()),
])

PAGE = StructType([
    StructField("success", BooleanType()),
    StructField("result", StructType([
        StructField("records", ArrayType(RECORD)),
        StructField("offset", LongType()),
        StructField("limit", LongType()),
        StructField("total", LongType()),
    ])),
])

# English month names, January to December; a label's month is its position.
MONTH_NAMES = ["january", "february", "march", "april", "may", "june",
               "july", "august", "september", "october", "november", "december"]


def month_number(label: Column) -> Column:
    """1-12 for an English month name, blanks and case ignored; NULL otherwise."""
    position = F.array_position(F.array(*[F.lit(m) for m in MONTH_NAMES]), F.lower(F.trim(label)))
    return F.nullif(position, F.lit(0)).cast("int")


def strict_integer(text: Column, what: str) -> Column:
    """Cast text to an integer, failing the job on text that is not a whole number.

    The failure does not depend on the session's ANSI setting.
    """
    value = text.try_cast("bigint")
    return F.when(text.isNotNull() & value.isNull(),
                  F.raise_error(F.concat(F.lit(f"{what} is not a whole number: "), text))).otherwise(value)


def lenient_integer(text: Column) -> Column:
    """An integer from whole-number text, or from numeric text with a fraction (truncated); NULL otherwise."""
    return F.coalesce(text.try_cast("bigint"), text.try_cast("double").cast("bigint"))
