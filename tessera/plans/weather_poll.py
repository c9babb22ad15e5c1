"""The weather poll, run after run: call the API, land every raw reply, then load what was landed.

All runs share the tables of one folder, and each run only adds to them:

- ``weather_replies`` has every reply as it came, failed ones too;
- ``weather_current``, ``weather_forecast`` and ``weather_history`` have the readings,
  with rows of over-long text and rejected replies in tables beside them;
- ``weather_loaded_replies`` has the replies that have been loaded, and is written last.

A run that was landed but not loaded, because the job was stopped in between, is
loaded by the next one without another call. What a stopped load left behind is
never read: readers take one whole attempt of each finished load.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.plans import weather
from tessera.plans.weather_fetch import RESPONSE_COLUMNS
from tessera.sources.http import Caller
from tessera.sources.sinks import part_names
from tessera.streaming.common import ATTEMPT, EPOCH, committed, write_epoch

REPLIES = "weather_replies"
RUN = "run"
# A reply's id holds the number of its run, of the task that landed it and of its row there.
TASK_BITS, ROW_BITS = 16, 24


def _reply_id(run: int) -> Column:
    task, row = F.shiftright(F.monotonically_increasing_id(), 33), F.monotonically_increasing_id() % (1 << 33)
    fits = (task < 1 << TASK_BITS) & (row < 1 << ROW_BITS)
    number = F.lit(run << (TASK_BITS + ROW_BITS)) + F.shiftleft(task, ROW_BITS) + row
    return F.when(fits, number).otherwise(F.raise_error(F.lit("too many replies for one run: land them in several")).cast("long"))


def land_replies(requests: DataFrame, call: Caller, folder: str) -> int:
    """Make the calls and append every reply with its location's columns; returns the number of the run.

    ``requests`` has the location, the ``endpoint``, the run clock ``requested_at``
    and whatever else ``call`` needs. The calls are made by the write itself, so no
    later step can repeat them. Runs of one folder follow each other.
    """
    spark = requests.sparkSession
    run = max((int(name) for name in part_names(spark, f"{folder}/{REPLIES}", RUN, finished=False)), default=0) + 1
    replies = call(requests).withColumns({"response_id": _reply_id(run), "landed_at": F.col("fetched_at")})
    replies.select(*RESPONSE_COLUMNS).write.mode("errorifexists").parquet(f"{folder}/{REPLIES}/{RUN}={run}")
    return run


def _loaded_runs(spark: SparkSession, folder: str) -> set[int]:
    return {int(name) for name in part_names(spark, f"{folder}/{weather.LOADED_REPLIES}", EPOCH, below=f"{ATTEMPT}=*")}


def load_landed(spark: SparkSession, folder: str, tz: str = "UTC", horizon_hours: int = 25) -> list[int]:
    """Load every run that is landed and not loaded yet; returns their numbers."""
    landed = {int(name) for name in part_names(spark, f"{folder}/{REPLIES}", RUN)}
    pending = sorted(landed - _loaded_runs(spark, folder))
    for run in pending:
        # Each body is parsed once; all tables are written from the flat rows.
        flat = weather.flatten(spark.read.parquet(f"{folder}/{REPLIES}/{RUN}={run}")).checkpoint(eager=True)
        weather.load_all(flat, lambda rows, table: write_epoch(rows, f"{folder}/{table}", run), tz, horizon_hours)
    return pending


def poll(requests: DataFrame, call: Caller, folder: str, tz: str = "UTC", horizon_hours: int = 25) -> int:
    """One run of the poll: call, land and load. Returns the number of the run."""
    run = land_replies(requests, call, folder)
    load_landed(requests.sparkSession, folder, tz, horizon_hours)
    return run


def landed_replies(spark: SparkSession, folder: str, run: int | None = None) -> DataFrame:
    """The raw replies of all finished runs, or of one, with the number of their ``run``."""
    runs = part_names(spark, f"{folder}/{REPLIES}", RUN) if run is None else [run]
    return spark.read.option("basePath", f"{folder}/{REPLIES}").parquet(*[f"{folder}/{REPLIES}/{RUN}={r}" for r in runs])


def loaded_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """The rows that finished loads appended to a table, with the number of their ``run``."""
    finished = spark.createDataFrame([(run,) for run in _loaded_runs(spark, folder)], f"{EPOCH} int")
    return committed(spark, f"{folder}/{table}").join(finished, EPOCH, "left_semi").withColumnRenamed(EPOCH, RUN)


def poll_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and endpoint, counted in the tables: replies landed, loaded and rejected, and rows appended.

    ``started_at`` is the earliest run clock of the run.
    """
    keys = [RUN, "endpoint"]
    landed = landed_replies(spark, folder).groupBy(*keys).agg(F.min("requested_at").alias("started_at"), F.count("*").alias("landed"))
    loaded = loaded_table(spark, folder, weather.LOADED_REPLIES).where("reason is null").groupBy(*keys).agg(F.count("*").alias("loaded"))
    rejected = loaded_table(spark, folder, "weather_rejects").groupBy(*keys).agg(F.count("*").alias("rejected"))
    rows = reduce(DataFrame.unionByName, [loaded_table(spark, folder, f"weather_{endpoint}").groupBy(RUN).agg(F.count("*").alias("rows_loaded"))
                                          .withColumn("endpoint", F.lit(endpoint)) for endpoint in weather.TABLES])
    return reduce(lambda a, b: a.join(b, keys, "left"), [landed, loaded, rejected, rows]).fillna(0, ["loaded", "rejected", "rows_loaded"])
