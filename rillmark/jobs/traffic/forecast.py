"""An online forecast of each traffic light's next reading.

The model is the sensor's mean count for the hour of the day, shrunk towards its overall mean when
that hour has few readings. It needs only counts and sums, so it is trained as a running
aggregate and a high-volume sensor is distributed across many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, pmod, try_divide, unix_millis

from rillmark.functions.times import HOUR_MS, bucket_number
from rillmark.jobs.folders import ArchiveRun
from rillmark.jobs.traffic.readings import LINES, get_valid_readings
from rillmark.operators.measures import count, total
from rillmark.sinks import Sink
from rillmark.streaming.ordered import OrderedBatch, start_ordered
from rillmark.streaming.running import RunningState
from rillmark.streaming.runs import Run, StreamJob

MAX_VEHICLES = 1000
# Weight of the prior (the overall mean) in each hourly mean, as a number of readings.
PRIOR_READINGS = 1.5


def start_forecast(
    lines: DataFrame, sink: Sink, run: Run, *, most_vehicles: int = MAX_VEHICLES
) -> StreamJob:
    """Append every reading between 0 and ``most_vehicles`` with a ``forecast`` based on the preceding readings."""
    spark = lines.sparkSession
    vehicles = col("vehicles")
    hour = pmod(bucket_number(unix_millis("arrival_ts"), HOUR_MS), 24).alias("hour")
    in_range_readings = get_valid_readings(lines).where(
        vehicles.between(0, most_vehicles)
    )
    readings = in_range_readings.select("seq", "sensor_id", hour, "vehicles")

    def create_state(name: str, keys: list[str]) -> RunningState:
        measures = {f"{name}_count": count(), f"{name}_sum": total(vehicles)}
        return RunningState(spark, run.state_path(name), keys, ["seq"], measures)

    overall_state = create_state("overall", ["sensor_id"])
    hourly_state = create_state("hourly", ["sensor_id", "hour"])
    # The running aggregates include the current reading, so subtract it before predicting.
    prior = try_divide(col("overall_sum") - vehicles, col("overall_count") - 1)
    forecast = (col("hourly_sum") - vehicles + PRIOR_READINGS * prior) / (
        col("hourly_count") - 1 + PRIOR_READINGS
    )

    def process_batch(batch: OrderedBatch) -> None:
        running_totals = hourly_state.continued(batch, overall_state.continued(batch))
        forecasts = running_totals.select(
            "seq", "sensor_id", "vehicles", forecast.alias("forecast")
        )
        batch.write(
            (sink, forecasts), overall_state.update(batch), hourly_state.update(batch)
        )

    return start_ordered(readings, process_batch, run, keys=["sensor_id"])


def traffic_online_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every in-range reading with its forecast, which is null for a sensor's first reading."""
    archive_run = ArchiveRun(spark, data_dir, "traffic-forecast")
    forecasts = archive_run.append_table(
        "forecasts", "seq bigint, sensor_id string, vehicles int, forecast double"
    )
    archive_run.replay(LINES, ["arrival_ts", "raw_line"], start_forecast, forecasts)
    return forecasts.read()
