"""Weather API payloads: declared schemas, validity checks and unit conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DateType, DecimalType, DoubleType, IntegerType, LongType,
                               StringType, StructField, StructType)

KELVIN_OFFSET = 273.15

# One reading as the API sends it. Keys absent from a reply parse as NULL.
READING = StructType([
    StructField("dt", LongType()),
    StructField("main", StructType([
        StructField("temp", DoubleType()),
        StructField("feels_like", DoubleType()),
        StructField("temp_min", DoubleType()),
        StructField("temp_max", DoubleType()),
        StructField("pressure", IntegerType()),
        StructField("humidity", IntegerType()),
    ])),
    StructField("weather", ArrayType(StructType([
        StructField("id", IntegerType()),
        StructField("main", StringType()),
        StructField("description", StringType()),
        StructField("icon", StringType()),
    ]))),
    StructField("clouds", StructType([StructField("all", IntegerType())])),
    StructField("wind", StructType([
        StructField("speed", DoubleType()),
        StructField("deg", IntegerType()),
        StructField("gust", DoubleType()),
    ])),
    StructField("visibility", IntegerType()),
    StructField("rain", StructType([StructField("1h", DoubleType()), StructField("3h", DoubleType())])),
    StructField("snow", StructType([StructField("1h", DoubleType()), StructField("3h", DoubleType())])),
    StructField("pop", DoubleType()),
    StructField("dt_txt", StringType()),
])

# Forecast and history replies wrap hourly readings in a list.
READING_LIST = StructType([
    StructField("cnt", IntegerType()),
    StructField("list", ArrayType(READING)),
])

# Declared lengths of the text columns of the weather tables (VARCHAR(n)).
TEXT_LIMITS = {"postal_code": 6, "city": 30, "province": 30, "weather": 50, "description": 255}

TEMPERATURE = DecimalType(10, 2)
COORDINATE = DecimalType(10, 7)


def no_nan(value: Column) -> Column:
    """NULL for a floating NaN (the JSON reader accepts ``NaN`` tokens); missing is always NULL."""
    v = value.cast("double")
    return F.nanvl(v, F.lit(None).cast("double"))


def celsius(kelvin: Column) -> Column:
    """Kelvin minus 273.15 in floating point, rounded half away from zero to 2 places."""
    return F.round(no_nan(kelvin) - F.lit(KELVIN_OFFSET), 2).cast(TEMPERATURE)


def is_json_object(body: Column) -> Column:
    """True when the text parses as one JSON object (a cut-off body does not)."""
    return F.json_object_keys(body).isNotNull()


def first_condition(reading: Column, field: str) -> Column:
    """A field of the first weather condition, NULL when there is none."""
    return F.get(reading["weather"], 0)[field]


def _field(name: str, dtype) -> StructField:
    return StructField(name, dtype)


_S, _D, _I, _T = StringType(), DoubleType(), IntegerType(), TEMPERATURE

# Declared output tables, column order as stored.
CURRENT_TABLE = StructType([_field(n, t) for n, t in [
    ("response_id", LongType()), ("date", DateType()), ("time", _S), ("time_queried", _S),
    ("longitude", COORDINATE), ("latitude", COORDINATE), ("postal_code", _S), ("city", _S), ("province", _S),
    ("weather", _S), ("description", _S), ("temperature", _T), ("feels_like", _T), ("temperature_min", _T),
    ("temperature_max", _T), ("humidity", _I), ("visibility", _I), ("wind_speed", _D), ("wind_gust", _D),
    ("clouds", _I), ("rain_1h", _D), ("rain_3h", _D), ("snow_1h", _D), ("snow_3h", _D)]])

FORECAST_TABLE = StructType([_field(n, t) for n, t in [
    ("response_id", LongType()), ("date", DateType()), ("time", _S), ("date_queried", DateType()),
    ("time_queried", _S), ("longitude", COORDINATE), ("latitude", COORDINATE), ("postal_code", _S),
    ("city", _S), ("province", _S), ("weather", _S), ("description", _S), ("temperature", _T),
    ("feels_like", _T), ("temperature_min", _T), ("temperature_max", _T), ("humidity", _I),
    ("visibility", _I), ("wind_speed", _D), ("wind_gust", _D), ("clouds", _I), ("rain_1h", _D),
    ("snow_1h", _D)]])

HISTORY_TABLE = StructType([_field(n, t) for n, t in [
    ("response_id", LongType()), ("date", DateType()), ("time", _S), ("date_queried", DateType()),
    ("time_queried", _S), ("longitude", COORDINATE), ("latitude", COORDINATE), ("postal_code", _S),
    ("city", _S), ("province", _S), ("weather", _S), ("description", _S), ("temperature", _T),
    ("feels_like", _T), ("temperature_min", _T), ("temperature_max", _T), ("humidity", _I),
    ("visibility", _I), ("wind_speed", _D), ("wind_gust", _D), ("clouds", _I), ("rain_1h", _D),
    ("rain_3h", _D), ("snow_1h", _D), ("snow_3h", _D)]])
