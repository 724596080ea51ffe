"""Batch reports over a data folder, one function per report.

Each takes ``(spark, folder)``, reads the named tables of ``folder`` and
returns the report as a DataFrame (nothing is collected).  Reports over the
log use the canonical reading set: messages parsed and flattened, one row per
reading id.  Reports over the warehouse use its distinct rows with an id.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rivulet import configure
from rivulet.session import materialize
from rivulet import tables as T
from rivulet.operators import clock, devices, logaudit, motion, privacy, sketches, timeline, warehouse
from rivulet.operators.readings import distinct_rows, readings, warehouse_readings


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    """The log's canonical readings, for reports that scan them once."""
    return readings(_messages(spark, folder))


def _stored_readings(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """The given columns of the readings, parsed and deduplicated once for reports with several branches."""
    return materialize(_readings(spark, folder).select(*columns or "*"))


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return T.load(spark, folder, T.HUB_MESSAGES)


def _warehouse(spark: SparkSession, folder: str) -> DataFrame:
    configure(spark)
    return warehouse_readings(T.load(spark, folder, T.FLAT_READINGS))


# Reports over the warehouse table.

def axis_stats_by_activity(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.axis_stats_by_activity(_warehouse(spark, folder))


def readings_by_geo_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.readings_by_geo_rollup(_warehouse(spark, folder))


def model_mix_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return warehouse.model_mix_by_country(_warehouse(spark, folder))


def kmeans_motion_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return motion.kmeans(motion.kmeans_points(_warehouse(spark, folder)), k=7, max_rounds=100)


def share_anonymous_readings(spark: SparkSession, folder: str, secret: bytes | None = None, k: int = 5) -> DataFrame:
    """The warehouse for research; without a ``secret``, codes can't be matched with any other release."""
    configure(spark)
    return privacy.share_anonymous(T.load(spark, folder, T.FLAT_READINGS), secret or secrets.token_bytes(32), k)


def reconcile_warehouse_with_log(spark: SparkSession, folder: str) -> DataFrame:
    """Readings that the warehouse table lacks, has changed, holds twice, or alone holds."""
    log = readings(_messages(spark, folder))
    return warehouse.reconcile(log, T.load(spark, folder, T.FLAT_READINGS))


# Reports over the readings of the log.

def motion_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return motion.motion_outliers(_stored_readings(spark, folder))


def exact_distinct_devices_by_country(spark: SparkSession, folder: str) -> DataFrame:
    return devices.exact_distinct_devices_by_country(_readings(spark, folder))


def index_gaps_per_device(spark: SparkSession, folder: str) -> DataFrame:
    return devices.index_gaps_per_device(_stored_readings(spark, folder, "Device", "Index"))


def index_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return devices.index_conflicts(_stored_readings(spark, folder, "Device", "Index", "id"))


def clock_skew_by_device(spark: SparkSession, folder: str) -> DataFrame:
    return devices.clock_skew_by_device(_stored_readings(spark, folder, "Device", "arrival_ms", "creation_ns"))


def arrival_latency_by_model(spark: SparkSession, folder: str) -> DataFrame:
    return devices.arrival_latency_by_model(_readings(spark, folder))


def geo_null_report(spark: SparkSession, folder: str) -> DataFrame:
    return devices.geo_null_report(_readings(spark, folder))


def device_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    return devices.device_daily_summary(_readings(spark, folder))


def top_devices_per_day(spark: SparkSession, folder: str) -> DataFrame:
    return devices.top_devices_per_day(_readings(spark, folder), k=10)


def user_device_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return devices.user_device_pairs(_readings(spark, folder))


def device_latest_state_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return devices.device_latest_state(_readings(spark, folder))


def activity_counts_per_minute_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.activity_counts_per_minute(_readings(spark, folder))


def sliding_motion_by_user(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.sliding_motion_by_user(_readings(spark, folder))


def activity_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.activity_sessions(_stored_readings(spark, folder, "User", "Device", "gt", "creation_ns", "id"))


def activity_segments(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.activity_segments(_stored_readings(spark, folder, "Device", "gt", "creation_ns", "Index", "id"))


def activity_transitions(spark: SparkSession, folder: str) -> DataFrame:
    return timeline.activity_transitions(_stored_readings(spark, folder, "Device", "gt", "creation_ns", "Index", "id"))


def resample_to_common_clock(spark: SparkSession, folder: str) -> DataFrame:
    return clock.resample(_readings(spark, folder))


def approx_users_per_country_hour(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_users_per_country_hour(_readings(spark, folder))


def approx_latency_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.approx_latency_quantiles(_readings(spark, folder))


# Reports over the raw log.

def frequent_devices(spark: SparkSession, folder: str) -> DataFrame:
    return sketches.frequent_devices(_messages(spark, folder))


def partition_key_skew(spark: SparkSession, folder: str) -> DataFrame:
    return logaudit.partition_key_skew(_messages(spark, folder))


def partition_throughput_hourly(spark: SparkSession, folder: str) -> DataFrame:
    return logaudit.partition_throughput_hourly(_messages(spark, folder))


def offset_sequence_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return logaudit.offset_sequence_gaps(_messages(spark, folder))


def late_readings_report(spark: SparkSession, folder: str) -> DataFrame:
    return logaudit.late_readings_report(_messages(spark, folder))


def schema_drift_fields(spark: SparkSession, folder: str) -> DataFrame:
    return logaudit.schema_drift_fields(_messages(spark, folder))


def recover_drifted_messages(spark: SparkSession, folder: str) -> DataFrame:
    from rivulet.operators.drift import recover_drifted

    return recover_drifted(_messages(spark, folder))


# Reports over the landed lines.

def file_ingest_audit(spark: SparkSession, folder: str) -> DataFrame:
    from rivulet.operators import lines

    configure(spark)
    return lines.file_ingest_audit(T.load(spark, folder, T.ACTIVITY_LINES))


def quarantine_bad_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Land the good lines as a table, write the bad ones to a quarantine table, and return that."""
    import os

    from rivulet import run_dir
    from rivulet.functions.jsonlines import rows_of
    from rivulet.functions.schemas import ACTIVITY_DDL
    from rivulet.operators import lines
    from rivulet.plans.ingest import landed

    configure(spark)
    out, rows = run_dir(spark, "quarantine_bad_lines"), T.load(spark, folder, T.ACTIVITY_LINES)
    landed(lines.good_lines(rows).select(F.inline(rows_of(F.col("line"), ACTIVITY_DDL)))).write.parquet(os.path.join(out, "landed"))
    lines.quarantine_lines(rows).write.parquet(os.path.join(out, "quarantine"))
    return spark.read.parquet(os.path.join(out, "quarantine"))


# Reading the log from a position.

def hub_to_flat_exact_times(spark: SparkSession, folder: str) -> DataFrame:
    from rivulet.operators.readings import flatten_messages

    return flatten_messages(_messages(spark, folder), exact_times=True)


def median_positions(messages: DataFrame, kind: str) -> dict[int, int]:
    """Lower median of ``kind`` per partition (one small row per partition)."""
    rows = devices.lower_median(messages, ["partition"], kind, "s", bucket=1 << 20).collect()
    return {int(r.partition): int(r.s) for r in rows}


def read_hub_from_position(spark: SparkSession, folder: str, kind: str = "offset", inclusive: bool = True) -> DataFrame:
    """The log from each partition's lower-median position of ``kind``."""
    from rivulet.sources.eventlog import StartPosition, read_log

    msgs = _messages(spark, folder)
    start = StartPosition(kind=kind, per_partition=median_positions(msgs, kind), default=None, inclusive=inclusive)
    return read_log(spark, T.path_of(folder, T.HUB_MESSAGES), start).select(
        "partition", "offset", "sequence_number", "enqueued_time", "body"
    )


def read_hub_from_time(spark: SparkSession, folder: str, instant: str = "2024-03-11T00:00:00Z", inclusive: bool = True) -> DataFrame:
    """The log from an enqueue instant, across all partitions."""
    from rivulet.sources.eventlog import StartPosition, read_log

    configure(spark)
    start = StartPosition.at_time(instant, inclusive=inclusive)
    return read_log(spark, T.path_of(folder, T.HUB_MESSAGES), start).select(
        "partition", "offset", "sequence_number", "enqueued_time", "body"
    )


# Activity models.

def _fit_reading_model(spark: SparkSession, folder: str):
    import os

    from pyspark.sql import functions as F
    from pyspark.storagelevel import StorageLevel

    from rivulet import run_dir
    from rivulet.operators import classify

    feats = classify.reading_features(_stored_readings(spark, folder)).persist(StorageLevel.MEMORY_AND_DISK)
    train_rows = feats.where(F.col("gt").isNotNull() & ~classify.held_out_reading(F.col("id")))
    model = classify.train(train_rows, classify.READING_FEATURES)
    path = os.path.join(run_dir(spark, "activity_model"), "model")
    model.write().save(path)
    return feats, model, path


def activity_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Train on labelled readings whose id does not end in f; predict those that do."""
    from pyspark.sql import functions as F

    from rivulet.operators import classify

    feats, model, _ = _fit_reading_model(spark, folder)
    held = feats.where(F.col("gt").isNotNull() & classify.held_out_reading(F.col("id")))
    return classify.predict(model, held).select("id", "predicted_gt")


def label_unlabeled_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the saved activity model to readings that arrived without a label."""
    from pyspark.ml import PipelineModel
    from pyspark.sql import functions as F

    from rivulet.operators import classify

    feats, _, path = _fit_reading_model(spark, folder)
    model = PipelineModel.load(path)
    return classify.predict(model, feats.where(F.col("gt").isNull())).select("id", "Device", "predicted_gt")


def window_activity_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Classify two-second device windows; train on devices not ending in 0, 1 or 2."""
    import os

    from pyspark.sql import functions as F
    from pyspark.storagelevel import StorageLevel

    from rivulet import run_dir
    from rivulet.operators import classify

    wins = classify.window_features(_stored_readings(spark, folder)).where(F.col("gt").isNotNull())
    wins = wins.persist(StorageLevel.MEMORY_AND_DISK)
    names = classify.window_feature_names(wins)
    model = classify.train(wins.where(~classify.held_out_device(F.col("Device"))), names)
    model.write().save(os.path.join(run_dir(spark, "window_activity_model"), "model"))
    held = wins.where(classify.held_out_device(F.col("Device")))
    return classify.predict(model, held).select("Device", "window_start", "predicted_gt")


def export_flat_to_warehouse(spark: SparkSession, folder: str, appends: int = 2) -> DataFrame:
    """Append the stored flat table to a new warehouse table ``appends`` times; read it back."""
    import os

    from rivulet import run_dir
    from rivulet.functions.schemas import FLAT_COLUMNS
    from rivulet.plans import export

    configure(spark)
    where = run_dir(spark, "export_flat_to_warehouse")
    table = "wh_" + os.path.basename(where).replace("-", "_")
    source = T.load(spark, folder, T.FLAT_READINGS)
    for _ in range(appends):
        export.append_to_warehouse(source, table, location=os.path.join(where, "warehouse"))
    return export.read_warehouse(spark, table).select(*FLAT_COLUMNS)
