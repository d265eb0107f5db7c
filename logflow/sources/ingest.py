"""Parsing of the five raw log formats into typed rows, with a quarantine for unusable input.

Each ``parse_*`` function adds the typed fields and a ``reject_reason`` column (null when the
record is valid) in a single projection, so the same expressions serve batch tables and streams.
Feed records can be delivered more than once with the same (topic, partition, offset); the
``*_rows`` functions keep valid records only and, for feeds, one row per offset.

Field rules of the formats:

* news feed value   - ``date ts_ms user_id page_id section action``, exactly six fields on single
  spaces; ``null`` in any case means a missing user, page or section.
* search feed value - ``user keyword `` on single spaces, trailing empty fields dropped.
* search log line   - ``date\\tuser\\tkeyword\\tcity\\tplatform\\tversion``, one trailing CR removed,
  trailing empty fields dropped, extra fields ignored.
* access log line   - ``ts_ms\\tdevice_id\\tup_traffic\\tdown_traffic``, trailing empties dropped,
  extra fields ignored.
* ad click line     - ``yyyyMMdd user`` on single spaces, trailing empties dropped.

The ``*_SQL`` constants state the same rules in DuckDB SQL; tests use them as independent oracles.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from logflow.functions.columns import (
    MAX_EPOCH_MILLIS,
    date_or_null,
    digits_as_long,
    epoch_millis_to_ts,
    field,
    null_text,
    split_fields,
    utc_date,
)
from logflow.sources.tables import FEED_KEYS, SCHEMAS

REASON = "reject_reason"

NEWS_EVENT_COLUMNS = [
    "topic", "kafka_partition", "msg_offset", "arrival_ts",
    "event_date", "event_ts", "user_id", "page_id", "section", "action",
]
SEARCH_FEED_COLUMNS = ["topic", "kafka_partition", "msg_offset", "arrival_ts", "user_name", "keyword"]
SEARCH_LOG_COLUMNS = [
    "file_name", "line_no", "search_date", "user_name", "keyword", "city", "platform", "app_version",
]
ACCESS_LOG_COLUMNS = ["file_name", "line_no", "ts_ms", "device_id", "up_traffic", "down_traffic"]
AD_CLICK_COLUMNS = ["recv_seq", "arrival_ts", "click_date", "user_name"]

# Folders of an ingest: records by status, and the batches of an archive.
STATUS, VALID, REJECTED = "status", "valid", "rejected"
BATCH = "batch_id"


def computed_once(df: DataFrame, columns: list[Column | str]) -> DataFrame:
    """Project ``columns`` so that a later filter on them does not evaluate them again.

    Catalyst pushes a filter below the projection that defines its columns and inlines their
    expressions, and a filter shares no common subexpressions: a validity check over parsed
    fields would split the text once per reference.  Unpacking the projected row through
    ``inline`` - a generator, which filters do not cross - keeps one evaluation per row with the
    shared ``split`` computed once, all inside one generated-code stage.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in columns]
    return df.select(F.inline(F.array(F.struct(*cols))))


def _first_reason(*checks: tuple[Column, str]) -> Column:
    expr = None
    for failed, reason in checks:
        expr = F.when(failed, F.lit(reason)) if expr is None else expr.when(failed, F.lit(reason))
    return expr


# --------------------------------------------------------------------------- news feed

RAW_FEED_COLUMNS = ("arrival_ts", "value")


def parse_news_log(feed: DataFrame, carry: Sequence[str] = RAW_FEED_COLUMNS) -> DataFrame:
    """News feed records with typed event fields and a reject reason.

    ``carry`` names the raw columns (of ``arrival_ts`` and ``value``) passed through besides the
    record key; a report that needs neither leaves them out, so the scan does not read
    ``arrival_ts`` at all.
    """
    carry = [c for c in RAW_FEED_COLUMNS if c in carry]
    p = F.split(F.col("value"), " ", -1)
    fields = feed.select(
        *FEED_KEYS, *carry,
        F.size(p).alias("_n"),
        *[field(p, i).alias(f"_f{i}") for i in range(6)],
    )
    user_txt, page_txt, section_txt = (null_text(F.col(c)) for c in ("_f2", "_f3", "_f4"))
    typed = fields.select(
        *FEED_KEYS, *carry, "_n", "_f5",
        user_txt.alias("_user_txt"), page_txt.alias("_page_txt"),
        date_or_null(F.col("_f0"), "yyyy-MM-dd").alias("event_date"),
        digits_as_long(F.col("_f1")).alias("_ts_ms"),
        digits_as_long(user_txt).alias("user_id"),
        digits_as_long(page_txt).alias("page_id"),
        section_txt.alias("section"),
        F.col("_f5").alias("action"),
    )
    reason = _first_reason(
        (F.col("_n") != 6, "field count"),
        (F.col("event_date").isNull(), "bad date"),
        (F.col("_ts_ms").isNull() | (F.col("_ts_ms") > MAX_EPOCH_MILLIS), "bad ts_ms"),
        (F.col("_user_txt").isNotNull() & F.col("user_id").isNull(), "bad user_id"),
        (F.col("_page_txt").isNotNull() & F.col("page_id").isNull(), "bad page_id"),
        (~F.col("action").isin("view", "register"), "bad action"),
    )
    return computed_once(typed, [
        *FEED_KEYS, *carry, "event_date",
        epoch_millis_to_ts(F.col("_ts_ms")).alias("event_ts"),
        "user_id", "page_id", "section", "action",
        reason.alias(REASON),
    ])


def _with_keys(columns: list[str] | None, all_columns: list[str]) -> list[str]:
    if columns is None:
        return list(all_columns)
    return FEED_KEYS + [c for c in columns if c not in FEED_KEYS]


def news_events(feed: DataFrame, columns: list[str] | None = None,
                tasks: int | None = None) -> DataFrame:
    """Valid news events, one per feed record (batch): the typed event table.

    Copies of a record are identical rows, so a ``distinct`` over the record key plus any event
    columns keeps exactly one row per record.  Passing only the ``columns`` a report needs keeps
    the de-duplication shuffle narrow; the key columns are always included.  With ``tasks``, so
    many tasks share the de-duplication of a large feed.
    """
    wanted = _with_keys(columns, NEWS_EVENT_COLUMNS)
    valid = parse_news_log(feed, [c for c in RAW_FEED_COLUMNS if c in wanted])
    valid = valid.where(F.col(REASON).isNull()).select(*wanted)
    return (valid.repartition(tasks, *FEED_KEYS) if tasks else valid).distinct()


# --------------------------------------------------------------------------- search feed

def parse_search_feed(feed: DataFrame) -> DataFrame:
    """Search feed records with user and keyword and a reject reason."""
    p = split_fields(F.col("value"), " ")
    fields = feed.select(
        *FEED_KEYS, "arrival_ts", "value", F.size(p).alias("_n"),
        field(p, 0).alias("user_name"), field(p, 1).alias("keyword"),
    )
    reason = _first_reason(
        (F.col("_n") < 2, "too few fields"),
        (F.col("user_name") == "", "empty user"),
        (F.col("keyword") == "", "empty keyword"),
    )
    return computed_once(fields, [*FEED_KEYS, "arrival_ts", "value", "user_name", "keyword",
                                  reason.alias(REASON)])


def search_feed_rows(feed: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Valid live searches, one per feed record (batch); see :func:`news_events` on ``columns``."""
    valid = parse_search_feed(feed).where(F.col(REASON).isNull())
    return valid.select(*_with_keys(columns, SEARCH_FEED_COLUMNS)).distinct()


# --------------------------------------------------------------------------- search log

def parse_search_log(lines: DataFrame) -> DataFrame:
    """Search log lines with the six typed fields and a reject reason."""
    no_cr = F.regexp_replace(F.col("line"), "\r\\z", "")
    p = split_fields(no_cr, "\t")
    fields = lines.select(
        "file_name", "line_no", "line", F.size(p).alias("_n"),
        date_or_null(field(p, 0), "yyyy-MM-dd").alias("search_date"),
        field(p, 1).alias("user_name"), field(p, 2).alias("keyword"),
        field(p, 3).alias("city"), field(p, 4).alias("platform"),
        field(p, 5).alias("app_version"),
    )
    reason = _first_reason(
        (F.col("_n") < 6, "too few fields"),
        (F.col("search_date").isNull(), "bad date"),
        (F.col("user_name") == "", "empty user"),
        (F.col("keyword") == "", "empty keyword"),
    )
    return computed_once(fields, [*SEARCH_LOG_COLUMNS, "line", reason.alias(REASON)])


def search_log_rows(lines: DataFrame) -> DataFrame:
    """Valid search rows, one per valid line; repeated line text stays repeated."""
    return parse_search_log(lines).where(F.col(REASON).isNull()).select(*SEARCH_LOG_COLUMNS)


# --------------------------------------------------------------------------- access log

def parse_access_log(lines: DataFrame) -> DataFrame:
    """Access log lines with typed traffic fields and a reject reason."""
    p = split_fields(F.col("line"), "\t")
    fields = lines.select(
        "file_name", "line_no", "line", F.size(p).alias("_n"),
        digits_as_long(field(p, 0)).alias("ts_ms"),
        field(p, 1).alias("device_id"),
        digits_as_long(field(p, 2)).alias("up_traffic"),
        digits_as_long(field(p, 3)).alias("down_traffic"),
    )
    reason = _first_reason(
        (F.col("_n") < 4, "too few fields"),
        (F.col("ts_ms").isNull(), "bad ts_ms"),
        (F.col("device_id") == "", "empty device"),
        (F.col("up_traffic").isNull(), "bad up_traffic"),
        (F.col("down_traffic").isNull(), "bad down_traffic"),
    )
    return computed_once(fields, [*ACCESS_LOG_COLUMNS, "line", reason.alias(REASON)])


def access_log_rows(lines: DataFrame) -> DataFrame:
    """Valid access rows, one per valid line; repeated line text stays repeated."""
    return parse_access_log(lines).where(F.col(REASON).isNull()).select(*ACCESS_LOG_COLUMNS)


# --------------------------------------------------------------------------- ad clicks

def parse_ad_clicks(lines: DataFrame) -> DataFrame:
    """Ad click lines with click date and user and a reject reason."""
    p = split_fields(F.col("line"), " ")
    fields = lines.select(
        "recv_seq", "arrival_ts", "line", F.size(p).alias("_n"),
        date_or_null(field(p, 0), "yyyyMMdd").alias("click_date"),
        field(p, 1).alias("user_name"),
    )
    reason = _first_reason(
        (F.col("_n") < 2, "too few fields"),
        (F.col("click_date").isNull(), "bad date"),
        (F.col("user_name") == "", "empty user"),
    )
    return computed_once(fields, [*AD_CLICK_COLUMNS, "line", reason.alias(REASON)])


def ad_click_rows(lines: DataFrame, keep_line: bool = False) -> DataFrame:
    """Valid ad clicks, one per received line (``recv_seq`` is unique)."""
    cols = AD_CLICK_COLUMNS + (["line"] if keep_line else [])
    return parse_ad_clicks(lines).where(F.col(REASON).isNull()).select(*cols)


# --------------------------------------------------------------------------- ingest jobs

@dataclass(frozen=True)
class IngestFormat:
    """How one raw source is parsed, de-duplicated and laid out on output.

    ``text`` is the raw column that quarantined records keep.  ``day`` names the partition column
    of the typed rows and the expression that fills it.
    """

    parse: Callable[[DataFrame], DataFrame]
    typed_columns: list[str]
    text: str
    dedupe_keys: list[str] | None = None
    day: tuple[str, Callable[[], Column]] | None = None


FORMATS = {
    "news_log": IngestFormat(parse_news_log, NEWS_EVENT_COLUMNS, "value", FEED_KEYS,
                             ("event_date", lambda: F.col("event_date"))),
    "search_feed": IngestFormat(parse_search_feed, SEARCH_FEED_COLUMNS, "value", FEED_KEYS,
                                ("arrival_date", lambda: utc_date(F.col("arrival_ts")))),
    "search_log": IngestFormat(parse_search_log, SEARCH_LOG_COLUMNS, "line"),
    "access_log": IngestFormat(parse_access_log, ACCESS_LOG_COLUMNS, "line"),
    "ad_click_lines": IngestFormat(parse_ad_clicks, AD_CLICK_COLUMNS, "line"),
}


@dataclass(frozen=True)
class IngestCounts:
    source: str
    records: int
    valid: int
    invalid: int


def ingest_records(raw: DataFrame, source: str) -> DataFrame:
    """Every record of ``raw`` once: typed columns, raw text, reject reason and ``status``.

    Only rejected records keep their raw text.  Copies of a feed record are identical rows, so a
    distinct keeps one row per record and shuffles no text of valid ones.
    """
    fmt = FORMATS[source]
    valid = F.col(REASON).isNull()
    day = {fmt.day[0]: F.when(valid, fmt.day[1]())} if fmt.day else {}
    rows = fmt.parse(raw).withColumns({
        **day,
        fmt.text: F.when(~valid, F.col(fmt.text)),
        STATUS: F.when(valid, VALID).otherwise(REJECTED),
    })
    rows = rows.select(*dict.fromkeys([*fmt.typed_columns, *day, fmt.text, REASON, STATUS]))
    return rows.distinct() if fmt.dedupe_keys else rows


def write_records(records: DataFrame, source: str, out_dir: str, mode: str) -> None:
    """Write the result of :func:`ingest_records`, split into folders by status and day."""
    day = FORMATS[source].day
    records.write.mode(mode).partitionBy(STATUS, *(day[:1] if day else [])).parquet(out_dir)


def read_records(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """All records written below ``out_dir``, by an ingest or by the batches of an archive."""
    empty = spark.createDataFrame([], SCHEMAS[source])
    schema = ingest_records(empty, source).schema.add(BATCH, "long")
    return spark.read.schema(schema).parquet(out_dir)


def read_typed(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """The typed rows of the valid records below ``out_dir``."""
    records = read_records(spark, source, out_dir)
    return records.where(F.col(STATUS) == VALID).select(*FORMATS[source].typed_columns)


def read_quarantine(spark: SparkSession, source: str, out_dir: str) -> DataFrame:
    """The rejected records below ``out_dir``, with their raw text and the reason."""
    raw = spark.createDataFrame([], SCHEMAS[source]).columns
    records = read_records(spark, source, out_dir)
    return records.where(F.col(STATUS) == REJECTED).select(*raw, REASON)


def ingest(raw: DataFrame, source: str, out_dir: str | None = None,
           mode: str = "errorifexists") -> IngestCounts:
    """Parse ``raw``, write typed rows and quarantined records to ``out_dir``, and count both.

    One pass over ``raw`` does it all: records are split into folders by validity, and an
    ``Observation`` counts them on the way.  Without ``out_dir`` they are only counted.
    """
    fmt = FORMATS[source]
    if out_dir is not None:
        records = ingest_records(raw, source)
    else:
        records = fmt.parse(raw).select(*(fmt.dedupe_keys or []), REASON)
        records = records.distinct() if fmt.dedupe_keys else records
    obs = Observation(f"ingest_{source}")
    is_valid = F.col(REASON).isNull()
    observed = records.observe(
        obs,
        F.count(F.lit(1)).alias("records"),
        F.count_if(is_valid).alias("valid"),
        F.count_if(~is_valid).alias("invalid"),
    )
    if out_dir is not None:
        write_records(observed, source, out_dir, mode)
    else:
        observed.write.format("noop").mode("overwrite").save()
    return _counts(source, obs)


def _counts(source: str, obs: Observation) -> IngestCounts:
    metrics = obs.get
    return IngestCounts(source, int(metrics["records"]), int(metrics["valid"]),
                        int(metrics["invalid"]))


# --------------------------------------------------------------------------- DuckDB oracles

# DuckDB expression: split text on a literal separator, dropping trailing empty fields.
def _duck_split(text: str, sep_sql: str, sep_re: str) -> str:
    trimmed = f"regexp_replace({text}, '({sep_re})+$', '')"
    return (f"CASE WHEN {text} <> '' AND {trimmed} = '' THEN []::VARCHAR[] "
            f"ELSE string_split({trimmed}, {sep_sql}) END")


def _duck_digits(text: str) -> str:
    return f"CASE WHEN regexp_full_match({text}, '[0-9]+') THEN TRY_CAST({text} AS BIGINT) END"


def _duck_date(text: str, layout_re: str, fmt: str) -> str:
    return (f"CASE WHEN regexp_full_match({text}, '{layout_re}') "
            f"THEN CAST(try_strptime({text}, '{fmt}') AS DATE) END")


def _duck_null_text(text: str) -> str:
    return f"CASE WHEN lower({text}) <> 'null' THEN {text} END"


NEWS_RECORDS_SQL = f"""
SELECT DISTINCT topic, kafka_partition, msg_offset, arrival_ts, value, event_date,
       CASE WHEN ts_ms <= {MAX_EPOCH_MILLIS} THEN make_timestamp(ts_ms * 1000) END AS event_ts,
       user_id, page_id, section, action,
       CASE WHEN len(p) <> 6 THEN 'field count'
            WHEN event_date IS NULL THEN 'bad date'
            WHEN ts_ms IS NULL OR ts_ms > {MAX_EPOCH_MILLIS} THEN 'bad ts_ms'
            WHEN user_txt IS NOT NULL AND user_id IS NULL THEN 'bad user_id'
            WHEN page_txt IS NOT NULL AND page_id IS NULL THEN 'bad page_id'
            WHEN action NOT IN ('view', 'register') THEN 'bad action' END AS reject_reason
FROM (
  SELECT *, {_duck_date('p[1]', '[0-9]{4}-[0-9]{2}-[0-9]{2}', '%Y-%m-%d')} AS event_date,
         {_duck_digits('p[2]')} AS ts_ms,
         {_duck_digits('user_txt')} AS user_id,
         {_duck_digits('page_txt')} AS page_id,
         {_duck_null_text('p[5]')} AS section,
         p[6] AS action
  FROM (
    SELECT topic, kafka_partition, msg_offset, timezone('UTC', arrival_ts) AS arrival_ts, value,
           string_split(value, ' ') AS p,
           {_duck_null_text("string_split(value, ' ')[3]")} AS user_txt,
           {_duck_null_text("string_split(value, ' ')[4]")} AS page_txt
    FROM news_log))
"""

NEWS_EVENTS_SQL = f"""
SELECT {', '.join(NEWS_EVENT_COLUMNS)} FROM ({NEWS_RECORDS_SQL}) WHERE reject_reason IS NULL
"""

SEARCH_FEED_RECORDS_SQL = f"""
SELECT DISTINCT topic, kafka_partition, msg_offset, arrival_ts, value,
       p[1] AS user_name, p[2] AS keyword,
       CASE WHEN len(p) < 2 THEN 'too few fields' WHEN p[1] = '' THEN 'empty user'
            WHEN p[2] = '' THEN 'empty keyword' END AS reject_reason
FROM (SELECT topic, kafka_partition, msg_offset, timezone('UTC', arrival_ts) AS arrival_ts, value,
             {_duck_split('value', "' '", ' ')} AS p
      FROM search_feed)
"""

SEARCH_FEED_ROWS_SQL = f"""
SELECT {', '.join(SEARCH_FEED_COLUMNS)} FROM ({SEARCH_FEED_RECORDS_SQL})
WHERE reject_reason IS NULL
"""

SEARCH_LOG_PARSED_SQL = f"""
SELECT file_name, line_no, line,
       {_duck_date('p[1]', '[0-9]{4}-[0-9]{2}-[0-9]{2}', '%Y-%m-%d')} AS search_date,
       p[2] AS user_name, p[3] AS keyword, p[4] AS city, p[5] AS platform, p[6] AS app_version,
       len(p) AS n_fields
FROM (SELECT file_name, line_no, line,
             {_duck_split("regexp_replace(line, '\\r$', '')", 'chr(9)', '\\t')} AS p
      FROM search_log)
"""

SEARCH_LOG_ROWS_SQL = f"""
SELECT {', '.join(SEARCH_LOG_COLUMNS)} FROM ({SEARCH_LOG_PARSED_SQL})
WHERE n_fields >= 6 AND search_date IS NOT NULL AND user_name <> '' AND keyword <> ''
"""

ACCESS_LOG_PARSED_SQL = f"""
SELECT file_name, line_no, line, {_duck_digits('p[1]')} AS ts_ms, p[2] AS device_id,
       {_duck_digits('p[3]')} AS up_traffic, {_duck_digits('p[4]')} AS down_traffic,
       len(p) AS n_fields
FROM (SELECT file_name, line_no, line, {_duck_split('line', 'chr(9)', '\\t')} AS p
      FROM access_log)
"""

ACCESS_LOG_ROWS_SQL = f"""
SELECT {', '.join(ACCESS_LOG_COLUMNS)} FROM ({ACCESS_LOG_PARSED_SQL})
WHERE n_fields >= 4 AND ts_ms IS NOT NULL AND device_id <> '' AND up_traffic IS NOT NULL
  AND down_traffic IS NOT NULL
"""

AD_CLICK_PARSED_SQL = f"""
SELECT recv_seq, timezone('UTC', arrival_ts) AS arrival_ts, line,
       {_duck_date('p[1]', '[0-9]{8}', '%Y%m%d')} AS click_date, p[2] AS user_name,
       len(p) AS n_fields
FROM (SELECT *, {_duck_split('line', "' '", ' ')} AS p FROM ad_click_lines)
"""

AD_CLICK_ROWS_SQL = f"""
SELECT recv_seq, arrival_ts, click_date, user_name, line FROM ({AD_CLICK_PARSED_SQL})
WHERE n_fields >= 2 AND click_date IS NOT NULL AND user_name <> ''
"""
