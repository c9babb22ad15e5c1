"""Weather API replies landed as rows, loaded into typed tables and analysed.

Input: ``weather_responses``, one row per API call with the polled
location's columns, the ``endpoint`` (``current``, ``forecast`` or
``history``), the run clock ``requested_at``, ``landed_at``, and the raw
reply (``status``, ``body``). A ``response_id`` can land twice; such rows
are identical copies and count once.

Bodies are parsed on the executors against a declared schema with
``from_json``; hourly lists are exploded into one row per reading. Bad
replies are routed to a rejects table with the first reason that applies.
Temperatures are Kelvin in the payload and Celsius in every table.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from tessera.functions.calendar import epoch_to_instant, local_date, local_time_text, utc_date, utc_month
from tessera.functions.weather import (CURRENT_TABLE, FORECAST_TABLE, HISTORY_TABLE, READING, TEMPERATURE,
                                       TEXT_LIMITS, celsius, first_condition, is_json_object, no_nan)
from tessera.operators.latest import latest_per_key
from tessera.operators.nearest import nearest_on_sphere
from tessera.session import new_run_dir, use_utc
from tessera.sources.sinks import append_typed, cast_to_schema, read_parts, text_length_violations, upsert_parts
from tessera.sources.tables import read_table

LOCATION = ["postal_code", "city", "province", "latitude", "longitude"]
REASONS = ["no_response", "http_status", "no_body", "bad_json", "no_readings"]

# Current replies are one reading; forecast and history replies wrap readings in ``list``.
# The parser puts the text of a malformed body into the last field.
CORRUPT = "_corrupt_record"
PAYLOAD = StructType(list(READING.fields) + [StructField("list", ArrayType(READING)), StructField(CORRUPT, StringType())])
# Enough to tell whether a reply has readings.
SHAPE = StructType([READING["dt"], StructField("list", ArrayType(StructType([READING["dt"]]))), StructField(CORRUPT, StringType())])
STRICT = {"allowNonNumericNumbers": "false", "allowSingleQuotes": "false", "columnNameOfCorruptRecord": CORRUPT}

REJECTS_TABLE = StructType([
    StructField("response_id", LongType()), StructField("endpoint", StringType()),
    StructField("postal_code", StringType()), StructField("requested_at", TimestampType()),
    StructField("status", IntegerType()), StructField("reason", StringType()),
    StructField("body", StringType()), StructField("error", StringType()),
])

LOADED_REPLIES = "weather_loaded_replies"
TABLES = {"current": CURRENT_TABLE, "forecast": FORECAST_TABLE, "history": HISTORY_TABLE}


# ---------------------------------------------------------------- parsing and routing

def _reason() -> Column:
    """Why a reply cannot be loaded; NULL for a good one. Only bodies that the parser flags are looked at again."""
    malformed = F.col("payload").isNull() | F.col(f"payload.{CORRUPT}").isNotNull()
    readings_missing = (F.when(F.col("endpoint") == F.lit("current"), F.col("payload.dt").isNull())
                         .otherwise(F.col("payload.list").isNull()))
    return (F.when(F.col("status").isNull(), F.lit("no_response"))
             .when(F.col("status") != 200, F.lit("http_status"))
             .when(F.col("body").isNull(), F.lit("no_body"))
             .when(malformed & ~is_json_object(F.col("body")), F.lit("bad_json"))
             .when(readings_missing, F.lit("no_readings")))


def with_reason(responses: DataFrame) -> DataFrame:
    """Add ``reason``, which is NULL for a good reply."""
    return responses.withColumn("payload", F.from_json("body", SHAPE, STRICT)).withColumn("reason", _reason()).drop("payload")


def rejects(responses: DataFrame, with_body: bool = False) -> DataFrame:
    """Responses that cannot be loaded, one per response_id, with the first reason that applies."""
    cols = ["response_id", "endpoint", "postal_code", "requested_at", "status", "reason", *(["body", "error"] if with_body else [])]
    return with_reason(responses).select(*cols).where(F.col("reason").isNotNull()).distinct()


def flatten(responses: DataFrame) -> DataFrame:
    """One flat row per reading of every good reply, from a single parse of each body.

    ``position`` is the reading's place in its reply. A reply that cannot be
    loaded gives one row with its ``reason`` and ``body``, a good one with an
    empty list one row without a position. A reply that landed twice gives equal
    rows: analyses that don't merge them by a key drop them with ``distinct``,
    after taking the few columns they need, so no body or parsed reply is shuffled.
    """
    parsed = responses.withColumn("payload", F.from_json("body", PAYLOAD, STRICT)).withColumn("reason", _reason())
    one = F.when(F.col("endpoint") == F.lit("current"), F.array(F.struct(*[F.col(f"payload.{f.name}") for f in READING.fields]))).otherwise(F.col("payload.list"))
    kept = ["response_id", "endpoint", "requested_at", "landed_at", *LOCATION, "status", "reason"]
    bad = F.col("reason").isNotNull()
    rows = parsed.select(*kept, F.when(bad, F.col("body")).alias("body"), F.when(bad, F.col("error")).alias("error"), F.when(~bad, one).alias("readings"))
    r = F.col("reading")
    return rows.select(*kept, "body", "error", F.posexplode_outer("readings").alias("position", "reading")).select(
        *kept, "body", "error", "position", epoch_to_instant(r["dt"]).alias("reading_at"),
        first_condition(r, "main").alias("weather"), first_condition(r, "description").alias("description"),
        celsius(r["main"]["temp"]).alias("temperature"), celsius(r["main"]["feels_like"]).alias("feels_like"),
        celsius(r["main"]["temp_min"]).alias("temperature_min"), celsius(r["main"]["temp_max"]).alias("temperature_max"),
        r["main"]["humidity"].alias("humidity"), r["visibility"].alias("visibility"),
        no_nan(r["wind"]["speed"]).alias("wind_speed"), no_nan(r["wind"]["gust"]).alias("wind_gust"),
        r["clouds"]["all"].alias("clouds"), no_nan(r["rain"]["1h"]).alias("rain_1h"), no_nan(r["rain"]["3h"]).alias("rain_3h"),
        no_nan(r["snow"]["1h"]).alias("snow_1h"), no_nan(r["snow"]["3h"]).alias("snow_3h"))


def readings(responses: DataFrame, endpoint: str) -> DataFrame:
    """The flat readings of one endpoint's good replies; those of a reply that landed twice come twice."""
    called = responses.where((F.col("endpoint") == F.lit(endpoint)) & (F.col("status") == 200) & F.col("body").isNotNull())
    return flatten(called).where(F.col("position").isNotNull())


def table_rows(flat: DataFrame, endpoint: str, tz: str = "UTC", horizon_hours: int = 25) -> DataFrame:
    """The rows of one endpoint's typed table from flat readings, copies included, with their ``position``.

    A current row has the date of the run clock and the time of the observation;
    forecasts keep readings before the run clock plus the horizon.
    """
    rows = flat.where((F.col("endpoint") == F.lit(endpoint)) & F.col("position").isNotNull())
    if endpoint == "forecast":
        rows = rows.where(F.col("reading_at") < F.col("requested_at") + F.make_dt_interval(hours=F.lit(horizon_hours)))
    times = {"date": local_date("requested_at" if endpoint == "current" else "reading_at", tz), "time": local_time_text("reading_at", tz),
             "date_queried": local_date("requested_at", tz), "time_queried": local_time_text("requested_at", tz)}
    return rows.select(*[times.get(name, F.col(name)).alias(name) for name in TABLES[endpoint].fieldNames()], "position")


def endpoint_rows(responses: DataFrame, endpoint: str, tz: str = "UTC", horizon_hours: int = 25) -> DataFrame:
    """The typed rows of one endpoint's replies, each reply once."""
    return table_rows(readings(responses, endpoint), endpoint, tz, horizon_hours).distinct().drop("position")


def split_by_length(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows that fit the declared text lengths, rows that do not)."""
    too_long = text_length_violations(TEXT_LIMITS)
    return rows.where(~too_long), rows.where(too_long)


def current_load(responses: DataFrame, tz: str = "UTC") -> DataFrame:
    return split_by_length(endpoint_rows(responses, "current", tz))[0]


def forecast_load(responses: DataFrame, tz: str = "UTC", horizon_hours: int = 25) -> DataFrame:
    return split_by_length(endpoint_rows(responses, "forecast", tz, horizon_hours))[0]


def history_load(responses: DataFrame, tz: str = "UTC") -> DataFrame:
    return split_by_length(endpoint_rows(responses, "history", tz))[0]


def load_endpoint(responses: DataFrame, endpoint: str, out_dir: str, tz: str = "UTC",
                  horizon_hours: int = 25) -> DataFrame:
    """Append one endpoint's rows to its typed table, routing rejects and over-long rows aside.

    The flat rows are checkpointed once, so each body is parsed a single
    time for all three tables. Returns the rows appended.
    """
    flat = flatten(responses.where(F.col("endpoint") == F.lit(endpoint))).distinct().checkpoint(eager=True)
    fit, too_long = split_by_length(table_rows(flat, endpoint, tz, horizon_hours).drop("position"))
    schema = TABLES[endpoint]
    append_typed(too_long, f"{out_dir}/weather_{endpoint}_overlong", schema)
    append_typed(flat.where(F.col("reason").isNotNull()), f"{out_dir}/weather_rejects", REJECTS_TABLE)
    append_typed(fit, f"{out_dir}/weather_{endpoint}", schema)
    return fit


def load_all(flat: DataFrame, write: Callable[[DataFrame, str], None], tz: str = "UTC", horizon_hours: int = 25) -> None:
    """Load flat readings of all endpoints; ``write`` appends rows to the table of a name.

    The last table written, ``weather_loaded_replies``, has one row per reply with
    its ``reason`` if it was rejected: a reply is loaded once it stands there.
    """
    tables = {"weather_rejects": cast_to_schema(flat.where(F.col("reason").isNotNull()), REJECTS_TABLE)}
    for endpoint, schema in TABLES.items():
        fit, too_long = split_by_length(table_rows(flat, endpoint, tz, horizon_hours))
        tables |= {f"weather_{endpoint}": cast_to_schema(fit, schema), f"weather_{endpoint}_overlong": cast_to_schema(too_long, schema)}
    with ThreadPoolExecutor(len(tables)) as pool:  # small jobs side by side; an error of any is raised here
        list(pool.map(write, tables.values(), tables))
    one_each = flat.where(F.coalesce(F.col("position"), F.lit(0)) == 0)
    write(one_each.select("response_id", "endpoint", "reason", utc_date("requested_at").alias("requested_on")), LOADED_REPLIES)


# ---------------------------------------------------------------- merged hourly history

MERGED_COLUMNS = ["postal_code", "reading_at", "temperature", "humidity", "weather", "rain_1h", "snow_1h",
                  "response_id"]


def history_candidates(responses: DataFrame) -> DataFrame:
    """Every history reading with the poll that holds it (province carried along)."""
    return readings(responses, "history").select("postal_code", "reading_at", "temperature", "humidity", "weather", "rain_1h", "snow_1h",
                                                 "response_id", "requested_at", "province")


def merge_history(candidates: DataFrame) -> DataFrame:
    """One row per postal_code and hour: the reading from the latest poll, then the greatest response_id."""
    return latest_per_key(candidates, ["postal_code", "reading_at"], ["requested_at", "response_id"])


def merged_history(responses: DataFrame) -> DataFrame:
    """Merged readings with ``province`` (of the winning response)."""
    return merge_history(history_candidates(responses))


def upsert_history(responses: DataFrame, table_path: str) -> DataFrame:
    """Merge new history readings into the keyed table, kept by month, and return it; a reading is replaced only by a later poll."""
    found = history_candidates(responses)
    upsert_parts(found, table_path, ["postal_code", "reading_at"], ["requested_at", "response_id"], F.date_format("reading_at", "yyyy-MM"))
    return read_parts(responses.sparkSession, table_path, found.schema)


# ---------------------------------------------------------------- analyses

def latest_current(responses: DataFrame) -> DataFrame:
    """Most recent observation per postal code (over-long text is kept here)."""
    r = readings(responses, "current").select(
        "postal_code", F.col("reading_at").alias("observed_at"), "temperature", "weather", "description", "humidity", "response_id", "requested_at")
    return latest_per_key(r, ["postal_code"], ["observed_at", "requested_at", "response_id"]).drop("requested_at")


def daily_summary(merged: DataFrame) -> DataFrame:
    """Daily temperature range, mean and precipitation per postal code."""
    return merged.groupBy("postal_code", utc_date("reading_at").alias("reading_date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min("temperature").alias("min_temperature"), F.max("temperature").alias("max_temperature"),
        F.avg(F.col("temperature").cast("double")).alias("mean_temperature"),
        F.coalesce(F.sum("rain_1h"), F.lit(0.0)).alias("rain_total"),
        F.coalesce(F.sum("snow_1h"), F.lit(0.0)).alias("snow_total"))


def condition_frequency(merged: DataFrame) -> DataFrame:
    """How often each condition occurs per province and UTC month, with its share."""
    counts = merged.groupBy("province", utc_month("reading_at").alias("month"), "weather").agg(
        F.count(F.lit(1)).alias("readings"))
    total = F.sum("readings").over(Window.partitionBy("province", "month"))
    return counts.withColumn("share", F.col("readings") / total)


def forecast_readings(responses: DataFrame) -> DataFrame:
    """Every reading of good forecast replies, without a horizon cut; those of a reply that landed twice come twice."""
    return readings(responses, "forecast").select("postal_code", "reading_at", "requested_at", "response_id", "position", "temperature", "weather")


def forecast_accuracy(responses: DataFrame, merged: DataFrame) -> DataFrame:
    """Forecast minus observed temperature by whole hours of lead time."""
    f = forecast_readings(responses).where(F.col("temperature").isNotNull()).drop("weather").distinct()
    o = merged.select("postal_code", "reading_at", F.col("temperature").alias("observed")).where(
        F.col("observed").isNotNull())
    pairs = f.join(o, ["postal_code", "reading_at"], "inner")
    # Whole hours between the run clock and the reading, at microsecond precision, rounded down.
    micros = F.unix_micros("reading_at") - F.unix_micros("requested_at")
    lead = F.floor(micros / F.lit(3_600_000_000)).cast("int")
    diff = (F.col("temperature") - F.col("observed")).cast("double")
    return pairs.groupBy(lead.alias("lead_hours")).agg(
        F.count(F.lit(1)).alias("pairs"), F.avg(diff).alias("mean_error"), F.avg(F.abs(diff)).alias("mean_abs_error"))


def forecast_latest_per_hour(responses: DataFrame) -> DataFrame:
    """For each postal code and forecast hour, the freshest forecast issued no later than that hour."""
    f = forecast_readings(responses).where(F.col("requested_at") <= F.col("reading_at"))
    latest = latest_per_key(f, ["postal_code", "reading_at"], ["requested_at", "response_id"])
    return latest.select("postal_code", F.col("reading_at").alias("target_at"),
                         F.col("requested_at").alias("issued_at"), "temperature", "weather", "response_id")


def postal_provinces(responses: DataFrame) -> DataFrame:
    """Each postal code's province from its latest response (then greatest response_id)."""
    return latest_per_key(responses.select("postal_code", "province", "requested_at", "response_id"),
                          ["postal_code"], ["requested_at", "response_id"]).select("postal_code", "province")


def postal_places(responses: DataFrame) -> DataFrame:
    """Each postal code's coordinates from its latest response (then greatest response_id)."""
    found = responses.select("postal_code", "latitude", "longitude", "requested_at", "response_id")
    return latest_per_key(found, ["postal_code"], ["requested_at", "response_id"]).select("postal_code", "latitude", "longitude")


def nearest_observation(locations: DataFrame, daily: DataFrame, places: DataFrame) -> DataFrame:
    """Weather for every location and day, polled or not: that of the nearest postal code with readings on the day.

    One row per distinct location and day with any reading. Of equally near codes
    the location's own wins, then the smallest.
    """
    sources = daily.join(places, "postal_code").drop("readings").checkpoint(eager=True)
    days = [F.lit(r.reading_date) for r in sources.select("reading_date").distinct().collect()]  # as many as the calendar has
    # The list of locations is small and would be one task's work, but each location becomes as many rows as there are days.
    tasks = int(locations.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    points = locations.select("postal_code", "latitude", "longitude").distinct().repartition(tasks, "postal_code", "latitude", "longitude")
    points = points.withColumn("reading_date", F.explode(F.array(*days) if days else F.array().cast("array<date>")))
    ties = [F.col("source.postal_code") != F.col("postal_code"), F.col("source.postal_code")]
    measures = [F.col(f"source.{name}") for name in ("min_temperature", "max_temperature", "mean_temperature", "rain_total", "snow_total")]
    return nearest_on_sphere(points, sources, ["reading_date"], ties).select(
        "postal_code", "latitude", "longitude", "reading_date", F.col("source.postal_code").alias("source_postal_code"), "distance_km", *measures)


def province_daily_extremes(daily: DataFrame, provinces: DataFrame) -> DataFrame:
    """Per province and day, the warmest and the coldest postal codes, ties kept.

    The extremes come from a grouped max/min (combined map-side) joined back
    on province and day, so a province holding most postal codes is not
    sorted in one window partition; NULL temperatures never match.
    """
    d = daily.join(provinces, "postal_code", "inner")
    best = d.groupBy("province", "reading_date").agg(F.max("max_temperature").alias("_hi"),
                                                    F.min("min_temperature").alias("_lo"))
    d = d.join(best, ["province", "reading_date"], "inner")
    warm = d.where(F.col("max_temperature") == F.col("_hi")).select(
        "province", "reading_date", F.lit("warmest").alias("kind"), "postal_code",
        F.col("max_temperature").alias("temperature"))
    cold = d.where(F.col("min_temperature") == F.col("_lo")).select(
        "province", "reading_date", F.lit("coldest").alias("kind"), "postal_code",
        F.col("min_temperature").alias("temperature"))
    return warm.unionByName(cold)


def rolling_temperature(merged: DataFrame, rows: int = 24) -> DataFrame:
    """Trailing mean over each reading and the ``rows - 1`` before it, per postal code."""
    w = Window.partitionBy("postal_code").orderBy("reading_at").rowsBetween(-(rows - 1), Window.currentRow)
    mean = F.when(F.count(F.lit(1)).over(w) >= rows, F.avg(F.col("temperature").cast("double")).over(w))
    return merged.select("postal_code", "reading_at", "temperature", mean.alias(f"rolling_mean_{rows}"))


def missing_hours(merged: DataFrame) -> DataFrame:
    """Hours without a reading between each postal code's first and last reading."""
    bounds = merged.groupBy("postal_code").agg(F.min("reading_at").alias("lo"), F.max("reading_at").alias("hi"))
    hours = bounds.select("postal_code", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("missing_at"))
    have = merged.select("postal_code", F.col("reading_at").alias("missing_at"))
    return hours.join(have, ["postal_code", "missing_at"], "left_anti")


def precipitation_episodes(merged: DataFrame) -> DataFrame:
    """Maximal runs of wet readings one hour apart, per postal code."""
    wet = (F.coalesce(F.col("rain_1h"), F.lit(0.0)) > 0) | (F.coalesce(F.col("snow_1h"), F.lit(0.0)) > 0)
    w = Window.partitionBy("postal_code").orderBy("reading_at")
    m = merged.withColumn("_wet", wet)
    m = m.withColumn("_prev_at", F.lag("reading_at").over(w)).withColumn("_prev_wet", F.lag("_wet").over(w))
    continues = F.coalesce(F.col("_prev_wet"), F.lit(False)) & (
        F.unix_seconds("reading_at") - F.unix_seconds("_prev_at") == F.lit(3600))
    m = m.withColumn("_start", F.when(F.col("_wet") & ~F.coalesce(continues, F.lit(False)), 1).otherwise(0))
    m = m.withColumn("_episode", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    return m.where("_wet").groupBy("postal_code", "_episode").agg(
        F.min("reading_at").alias("started_at"), F.max("reading_at").alias("ended_at"),
        F.count(F.lit(1)).cast("int").alias("hours"),
        F.sum(F.coalesce(F.col("rain_1h"), F.lit(0.0)) + F.coalesce(F.col("snow_1h"), F.lit(0.0))).alias("precipitation"),
    ).drop("_episode")


def api_health(responses: DataFrame) -> DataFrame:
    """Daily calls, successes, failures by reason and late landings per endpoint."""
    p = with_reason(responses).select("response_id", "endpoint", "requested_at", "landed_at", "reason").distinct()
    late = F.col("landed_at") > F.col("requested_at") + F.expr("INTERVAL 1 HOUR")
    aggs = [F.count(F.lit(1)).alias("calls"), F.count_if(F.col("reason").isNull()).alias("ok")]
    aggs += [F.count_if(F.col("reason") == F.lit(r)).alias(r) for r in REASONS]
    aggs += [F.count_if(late).alias("late_landings")]
    out = p.groupBy("endpoint", utc_date("requested_at").alias("request_date")).agg(*aggs)
    return out.withColumn("failure_rate", (F.col("calls") - F.col("ok")) / F.col("calls"))


def distinct_locations_approx(responses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Good responses and a HyperLogLog++ estimate of distinct postal codes per day and endpoint."""
    r = with_reason(responses).select("response_id", "requested_at", "endpoint", "postal_code", "reason").distinct()
    loaded = F.col("reason").isNull()  # as a condition of the aggregates: a filter on it would parse each body again
    found = r.groupBy(utc_date("requested_at").alias("request_date"), "endpoint").agg(
        F.count_if(loaded).alias("responses"), F.approx_count_distinct(F.when(loaded, F.col("postal_code")), rsd).alias("locations"))
    return found.where("responses > 0")


def temperature_quantiles_approx(merged: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile temperature per province and UTC month."""
    t = merged.where(F.col("temperature").isNotNull())
    q = F.percentile_approx("temperature", [0.5, 0.9], accuracy)
    return (t.groupBy("province", utc_month("reading_at").alias("month"))
             .agg(F.count(F.lit(1)).alias("readings"), q.alias("_q"))
             .select("province", "month", "readings", F.col("_q")[0].cast(TEMPERATURE).alias("p50"),
                     F.col("_q")[1].cast(TEMPERATURE).alias("p90")))


def climate_profiles(merged: DataFrame) -> DataFrame:
    """Per postal code: temperature level and spread, and how often and how much it rains or snows."""
    wet = (F.coalesce(F.col("rain_1h"), F.lit(0.0)) + F.coalesce(F.col("snow_1h"), F.lit(0.0)))
    return merged.groupBy("postal_code").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg(F.col("temperature").cast("double")).alias("mean_temperature"),
        F.coalesce(F.stddev_pop(F.col("temperature").cast("double")), F.lit(0.0)).alias("temperature_spread"),
        F.avg(F.when(wet > 0, 1.0).otherwise(0.0)).alias("wet_share"),
        F.avg(wet).alias("mean_precipitation"),
        F.avg(F.coalesce(F.col("snow_1h"), F.lit(0.0))).alias("mean_snow"))


def climate_clusters(merged: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster postal codes by their climate profile with Spark MLlib's k-means.

    Features are standardised so that degrees and millimetres weigh alike.
    Codes without a temperature reading are left out.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    features = ["mean_temperature", "temperature_spread", "wet_share", "mean_precipitation", "mean_snow"]
    profiles = climate_profiles(merged).where(F.col("mean_temperature").isNotNull())
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=features, outputCol="_raw"),
        StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
        KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed),
    ])
    model = pipeline.fit(profiles)
    return model.transform(profiles).select("postal_code", F.col("cluster").cast("int"), "readings", *features)


# ---------------------------------------------------------------- jobs on a data folder

def responses_table(spark, data_dir):
    """The landed replies; the session clock is pinned to UTC, in which request days are defined."""
    use_utc(spark)
    return read_table(spark, data_dir, "weather_responses")


def _merged(spark, data_dir):
    return merged_history(responses_table(spark, data_dir))


def run_current_load(spark, data_dir, out_dir: str | None = None):
    out_dir = out_dir or new_run_dir(spark, "weather_current_load")
    return load_endpoint(responses_table(spark, data_dir), "current", out_dir)


def run_forecast_load(spark, data_dir, out_dir: str | None = None):
    out_dir = out_dir or new_run_dir(spark, "weather_forecast_load")
    return load_endpoint(responses_table(spark, data_dir), "forecast", out_dir)


def run_history_load(spark, data_dir, out_dir: str | None = None):
    out_dir = out_dir or new_run_dir(spark, "weather_history_load")
    return load_endpoint(responses_table(spark, data_dir), "history", out_dir)


def run_response_rejects(spark, data_dir, out_dir: str | None = None):
    """Write the rejects with their bodies for inspection; return them without the body."""
    out_dir = out_dir or new_run_dir(spark, "weather_response_rejects")
    append_typed(rejects(responses_table(spark, data_dir), with_body=True), f"{out_dir}/weather_rejects",
                 REJECTS_TABLE)
    return spark.read.parquet(f"{out_dir}/weather_rejects").drop("body", "error")


def run_history_merge(spark, data_dir, out_dir: str | None = None):
    out_dir = out_dir or new_run_dir(spark, "weather_history_merge")
    table = f"{out_dir}/weather_history_merged"
    return upsert_history(responses_table(spark, data_dir), table).select(*MERGED_COLUMNS)


def run_latest_current(spark, data_dir):
    return latest_current(responses_table(spark, data_dir))


def run_daily_summary(spark, data_dir):
    return daily_summary(_merged(spark, data_dir))


def run_condition_frequency(spark, data_dir):
    return condition_frequency(_merged(spark, data_dir))


def run_forecast_accuracy(spark, data_dir):
    r = responses_table(spark, data_dir)
    return forecast_accuracy(r, merged_history(r))


def run_forecast_latest_per_hour(spark, data_dir):
    return forecast_latest_per_hour(responses_table(spark, data_dir))


def run_province_daily_extremes(spark, data_dir):
    r = responses_table(spark, data_dir)
    return province_daily_extremes(daily_summary(merged_history(r)), postal_provinces(r))


def run_rolling_temperature(spark, data_dir):
    return rolling_temperature(_merged(spark, data_dir))


def run_missing_hours(spark, data_dir):
    return missing_hours(_merged(spark, data_dir))


def run_precipitation_episodes(spark, data_dir):
    return precipitation_episodes(_merged(spark, data_dir))


def run_api_health(spark, data_dir):
    return api_health(responses_table(spark, data_dir))


def run_distinct_locations_approx(spark, data_dir):
    return distinct_locations_approx(responses_table(spark, data_dir))


def run_temperature_quantiles_approx(spark, data_dir):
    return temperature_quantiles_approx(_merged(spark, data_dir))


def run_climate_clusters(spark, data_dir):
    return climate_clusters(_merged(spark, data_dir))


def observation_lag(responses: DataFrame) -> DataFrame:
    """How old current observations are when polled: per UTC request day, mean and max lag, and stale replies.

    The lag is ``requested_at`` minus the observation instant, in seconds;
    a reply is stale when its observation is more than one hour old.
    """
    r = readings(responses, "current").select("response_id", "requested_at", "reading_at").distinct()
    lag = (F.unix_seconds("requested_at") - F.unix_seconds("reading_at")).cast("long")
    return r.groupBy(utc_date("requested_at").alias("request_date")).agg(
        F.count(F.lit(1)).alias("responses"), F.avg(lag.cast("double")).alias("mean_lag_seconds"),
        F.max(lag).alias("max_lag_seconds"), F.count_if(lag > 3600).alias("stale"))


def run_nearest_observation(spark, data_dir):
    r = responses_table(spark, data_dir)
    return nearest_observation(read_table(spark, data_dir, "postal_locations"), daily_summary(merged_history(r)), postal_places(r))


def run_observation_lag(spark, data_dir):
    return observation_lag(responses_table(spark, data_dir))
