"""Device traffic reports over the access logs.

Rows are the valid access-log lines (see ``logflow.sources.ingest``); repeated lines count again.
Traffic sums are 64-bit; a sum that does not fit is null, so one corrupt counter cannot fail a
report.  The ranking of devices compares true 64-bit values: upload descending (null last),
download descending, first-seen time descending, device id ascending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logflow.functions.columns import epoch_millis_to_ts
from logflow.operators.ranking import add_global_position
from logflow.session import new_output_dir
from logflow.sources.files import read_lines, write_lines
from logflow.sources.ingest import (
    ACCESS_LOG_ROWS_SQL,
    access_log_rows,
)
from logflow.sources.tables import read_table

MILLIS_PER_DAY = 86_400_000
LAST_DAY = 2_932_896  # 9999-12-31 as days since 1970



def device_order() -> list:
    """The ranking: upload, download and first-seen time descending, then device id."""
    return [F.desc("up_traffic"), F.desc("down_traffic"), F.desc("first_ts_ms"),
            F.asc("device_id")]


def device_totals(rows: DataFrame) -> DataFrame:
    """Per device: upload and download sums, earliest ``ts_ms`` and number of lines.

    One partial aggregation per task before the shuffle, so a device holding a large share of the
    lines sends one row per task.
    """
    return rows.groupBy("device_id").agg(
        F.try_sum("up_traffic").alias("up_traffic"),
        F.try_sum("down_traffic").alias("down_traffic"),
        F.min("ts_ms").alias("first_ts_ms"),
        F.count(F.lit(1)).alias("lines"),
    )


def top_devices(rows: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` first devices in the ranking (a top-k: no full sort of all devices)."""
    return (device_totals(rows).orderBy(*device_order()).limit(k)
            .select("device_id", "up_traffic", "down_traffic", "first_ts_ms"))


def device_traffic_summary(rows: DataFrame) -> DataFrame:
    """Every device with its totals and its 1-based rank in the ranking."""
    ranked = add_global_position(device_totals(rows), device_order(), "rank")
    return ranked.select("device_id", "up_traffic", "down_traffic", "first_ts_ms", "lines",
                         F.col("rank").cast("int").alias("rank"))


def device_daily_traffic(rows: DataFrame) -> DataFrame:
    """Per device and UTC day of ``ts_ms``: lines, traffic sums, first and last ``ts_ms``.

    The day of a time after the year 9999 is null.
    """
    days = F.expr(f"ts_ms div {MILLIS_PER_DAY}")
    day = F.date_from_unix_date(F.when(days <= LAST_DAY, days).cast("int"))
    return rows.groupBy("device_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.try_sum("up_traffic").alias("up_traffic"),
        F.try_sum("down_traffic").alias("down_traffic"),
        F.min("ts_ms").alias("first_ts_ms"),
        F.max("ts_ms").alias("last_ts_ms"),
    )


def device_hourly_peak(rows: DataFrame) -> DataFrame:
    """Per device and UTC day: the hour with the most traffic and its share of the day's traffic.

    Of hours with equal traffic the earliest counts.  Sums are decimals, so they stay exact beyond 64
    bits.  Lines after the year 9999 have no day and are left out; a day without traffic has a null
    share.
    """
    hours = F.expr(f"ts_ms div {MILLIS_PER_DAY // 24}")
    traffic = F.col("up_traffic").cast("decimal(38,0)") + F.col("down_traffic").cast("decimal(38,0)")
    per_hour = (rows.where(hours < (LAST_DAY + 1) * 24).groupBy("device_id", hours.alias("_hour"))
                .agg(F.sum(traffic.cast("decimal(38,0)")).cast("decimal(38,0)").alias("_traffic")))
    peak = F.max(F.struct("_traffic", (-F.col("_hour")).alias("_before")))
    per_day = per_hour.groupBy("device_id", F.expr("_hour div 24").cast("int").alias("_day")).agg(
        peak.alias("_peak"), F.sum("_traffic").cast("decimal(38,0)").alias("day_traffic"))
    share = F.col("peak_traffic").cast("double") / F.nullif(F.col("day_traffic"), F.lit(0)).cast("double")
    return per_day.select(
        "device_id", F.date_from_unix_date("_day").alias("day"),
        F.pmod(-F.col("_peak._before"), F.lit(24)).cast("int").alias("peak_hour"),
        F.col("_peak._traffic").alias("peak_traffic"), "day_traffic").withColumn("peak_share", share)


def total_traffic(rows: DataFrame) -> DataFrame:
    """One row: number of valid lines and the two traffic sums (null when there are none)."""
    return rows.agg(
        F.count(F.lit(1)).alias("lines"),
        F.try_sum("up_traffic").alias("up_traffic"),
        F.try_sum("down_traffic").alias("down_traffic"),
    )


def access_line_totals(rows: DataFrame) -> DataFrame:
    """Per valid line: device, event time (UTC, millisecond precision) and total traffic."""
    return rows.select(
        "file_name", "line_no", "device_id",
        epoch_millis_to_ts(F.col("ts_ms")).alias("event_ts"),
        F.try_add(F.col("up_traffic"), F.col("down_traffic")).alias("total_traffic"),
    )


def large_transfer_lines(rows: DataFrame, threshold: int = 150_000) -> DataFrame:
    """Lines whose upload plus download reaches ``threshold``; the sum is exact (decimal)."""
    total = F.col("up_traffic").cast("decimal(20,0)") + F.col("down_traffic").cast("decimal(20,0)")
    return rows.where(total >= F.lit(threshold)).select(
        "file_name", "line_no", "device_id", "ts_ms", "up_traffic", "down_traffic")


def upload_lines(rows: DataFrame) -> DataFrame:
    """One text line per device: ``device_id<TAB>upload sum``."""
    totals = rows.groupBy("device_id").agg(F.sum(F.col("up_traffic").cast("decimal(38,0)")).alias("up"))
    return totals.select(F.concat_ws("\t", "device_id", F.col("up").cast("string")).alias("value"))


def export_uploads(rows: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write :func:`upload_lines` as text files under ``path`` and return the lines read back."""
    write_lines(upload_lines(rows), "value", path, mode)
    return read_lines(rows.sparkSession, path)


def _rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return access_log_rows(read_table(spark, data_dir, "access_log"))


def run_top_devices(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return top_devices(_rows(spark, data_dir), k)


def run_device_traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_traffic_summary(_rows(spark, data_dir))


def run_device_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_daily_traffic(_rows(spark, data_dir))


def run_device_hourly_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    return device_hourly_peak(_rows(spark, data_dir))


def run_total_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return total_traffic(_rows(spark, data_dir))


def run_access_line_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return access_line_totals(_rows(spark, data_dir))


def run_large_transfer_lines(spark: SparkSession, data_dir: str,
                             threshold: int = 150_000) -> DataFrame:
    return large_transfer_lines(_rows(spark, data_dir), threshold)


def run_text_export(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    mode: str = "errorifexists") -> DataFrame:
    """Export per-device upload totals as text under ``out_dir`` (a new folder by default)."""
    path = out_dir or new_output_dir(spark, "upload-totals")
    return export_uploads(_rows(spark, data_dir), path, mode)


_ROWS = f"access_rows AS ({ACCESS_LOG_ROWS_SQL})"

_DEVICE_TOTALS_SQL = f"""
WITH {_ROWS}
SELECT device_id, sum(up_traffic)::BIGINT AS up_traffic, sum(down_traffic)::BIGINT AS down_traffic,
       min(ts_ms) AS first_ts_ms, count(*)::BIGINT AS lines
FROM access_rows GROUP BY device_id
"""

TOP_DEVICES_SQL = f"""
SELECT device_id, up_traffic, down_traffic, first_ts_ms FROM ({_DEVICE_TOTALS_SQL})
ORDER BY up_traffic DESC, down_traffic DESC, first_ts_ms DESC, device_id LIMIT 10
"""

DEVICE_TRAFFIC_SUMMARY_SQL = f"""
SELECT device_id, up_traffic, down_traffic, first_ts_ms, lines,
       row_number() OVER (ORDER BY up_traffic DESC, down_traffic DESC, first_ts_ms DESC,
                          device_id)::INTEGER AS rank
FROM ({_DEVICE_TOTALS_SQL})
"""

DEVICE_DAILY_TRAFFIC_SQL = f"""
WITH {_ROWS}
SELECT device_id, (DATE '1970-01-01' + (ts_ms // {MILLIS_PER_DAY})::INTEGER) AS day,
       count(*)::BIGINT AS lines, sum(up_traffic)::BIGINT AS up_traffic,
       sum(down_traffic)::BIGINT AS down_traffic, min(ts_ms) AS first_ts_ms, max(ts_ms) AS last_ts_ms
FROM access_rows GROUP BY ALL
"""

DEVICE_HOURLY_PEAK_SQL = f"""
WITH {_ROWS},
hours AS (SELECT device_id, ts_ms // 3600000 AS hour,
                 sum(up_traffic::HUGEINT + down_traffic::HUGEINT) AS traffic
          FROM access_rows GROUP BY ALL),
days AS (SELECT *, hour // 24 AS day_no, sum(traffic) OVER (PARTITION BY device_id, hour // 24) AS total
         FROM hours)
SELECT device_id, DATE '1970-01-01' + day_no::INTEGER AS day, (hour % 24)::INTEGER AS peak_hour,
       traffic::DECIMAL(38,0) AS peak_traffic, total::DECIMAL(38,0) AS day_traffic,
       traffic::DOUBLE / nullif(total, 0)::DOUBLE AS peak_share
FROM days QUALIFY row_number() OVER (PARTITION BY device_id, day_no ORDER BY traffic DESC, hour) = 1
"""

TOTAL_TRAFFIC_SQL = f"""
WITH {_ROWS}
SELECT count(*)::BIGINT AS lines, sum(up_traffic)::BIGINT AS up_traffic,
       sum(down_traffic)::BIGINT AS down_traffic
FROM access_rows
"""

ACCESS_LINE_TOTALS_SQL = f"""
WITH {_ROWS}
SELECT file_name, line_no, device_id, make_timestamp(ts_ms * 1000) AS event_ts,
       (up_traffic + down_traffic)::BIGINT AS total_traffic
FROM access_rows
"""

LARGE_TRANSFER_LINES_SQL = f"""
WITH {_ROWS}
SELECT file_name, line_no, device_id, ts_ms, up_traffic, down_traffic FROM access_rows
WHERE up_traffic::HUGEINT + down_traffic::HUGEINT >= 150000
"""

TEXT_EXPORT_SQL = f"""
WITH {_ROWS}
SELECT device_id || chr(9) || sum(up_traffic)::BIGINT::VARCHAR AS value
FROM access_rows GROUP BY device_id
"""
