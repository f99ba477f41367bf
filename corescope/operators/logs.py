"""Network-function logs and host syslog: parsing, severity, signatures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corescope.functions.text import message_signature, nf_level_severity
from corescope.functions.timecols import MICROS_PER_DAY, parse_rfc3339, utc_hour

# Colour codes: the ESC byte or the six characters \u001b, then '[' digits 'm'.
COLOUR_CODE = r"(?:\x1b|\\u001b)\[[0-9]+m"
# '<time> [LEVEL][NF][MODULE] <message>' once colour codes are gone: the
# header pattern, and the separators that cut it into five parts.
NF_LOG_HEADER = r"^\S+ \[[^\]]*\]\[[^\]]*\]\[[^\]]*\] "
NF_LOG_SEPARATORS = r" \[|\]\[|\] "
# '| status | client ip | METHOD | path |' with padding.
ACCESS_LINE = r"^\|([^|]*)\|([^|]*)\|([^|]*)\|([^|]*)\|\s*$"


def parse_nf_logs(logs: DataFrame) -> DataFrame:
    """Split NF log text into time, level, function, module and message, and
    the status, client IP, method and path of HTTP access lines.

    The layout is checked once with an anchored pattern on the header; the
    fields then come from one split, so a multi-kilobyte panic dump is
    scanned a fixed number of times."""
    clean = F.regexp_replace(F.col("log"), COLOUR_CODE, "")
    staged = logs.select("topic", "partition", "offset", "container_name", "timestamp", clean.alias("_clean"))
    staged = staged.select(
        "*",
        F.col("_clean").rlike(NF_LOG_HEADER).alias("_fits"),
        F.split(F.col("_clean"), NF_LOG_SEPARATORS, 5).alias("_parts"),
    )
    part = lambda i: F.get(F.col("_parts"), i)
    log_time = parse_rfc3339(part(0))
    fits = F.col("_fits") & log_time.isNotNull()
    parsed = staged.select(
        "topic", "partition", "offset", "container_name", "timestamp",
        F.when(fits, log_time).alias("log_time"),
        F.when(fits, F.upper(F.trim(part(1)))).alias("level"),
        F.when(fits, part(2)).alias("nf"),
        F.when(fits, part(3)).alias("module"),
        F.when(fits, part(4)).alias("message"),
    )
    cells = F.split(F.col("message"), r"\|")
    cell = lambda i: F.trim(F.get(cells, i))
    is_access = F.col("message").rlike(ACCESS_LINE) & cell(1).rlike(r"^[0-9]+$")
    return parsed.select(
        "topic", "partition", "offset", "container_name", "log_time", "level", "nf", "module", "message",
        F.when(is_access, cell(1).try_cast("int")).alias("status"),
        F.when(is_access, cell(2)).alias("client_ip"),
        F.when(is_access, cell(3)).alias("method"),
        F.when(is_access, cell(4)).alias("path"),
        F.col("timestamp").alias("bus_ts"),
    )


def access_log_status(parsed: DataFrame) -> DataFrame:
    """HTTP requests per network function, UTC hour and status code, with the
    share of 5xx answers in that function's hour."""
    rows = parsed.where(F.col("status").isNotNull() & F.col("log_time").isNotNull())
    counts = rows.groupBy("nf", utc_hour(F.col("log_time")).alias("hour"), "status").agg(
        F.count(F.lit(1)).alias("requests")
    )
    w = Window.partitionBy("nf", "hour")
    errors = F.sum(F.when(F.col("status") >= 500, F.col("requests")).otherwise(0)).over(w)
    return counts.select("nf", "hour", "status", "requests", (errors / F.sum("requests").over(w)).alias("error_share"))


def with_severity(parsed: DataFrame) -> DataFrame:
    return parsed.withColumn("severity", nf_level_severity(F.col("level")))


def log_signature_counts(parsed: DataFrame, at_most: int = 4) -> DataFrame:
    """Warning-or-worse NF log lines grouped by masked message signature."""
    rows = with_severity(parsed).where(F.col("severity") <= at_most)
    return rows.groupBy("container_name", "severity", message_signature(F.col("message")).alias("signature")).agg(
        F.count(F.lit(1)).alias("n"), F.min("log_time").alias("first_ts"), F.max("log_time").alias("last_ts")
    )


MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
# RFC 3164: optional <PRI>, 'Mmm d hh:mm:ss', host, program[pid]: message.
SYSLOG_LAYOUT = (
    r"^(?:<([0-9]{1,3})>)?(" + "|".join(MONTHS) + r") +([0-9]{1,2}) +([0-9]{2}):([0-9]{2}):([0-9]{2}) +"
    r"(\S+) +([^\s\[\]:]+)(?:\[([0-9]+)\])?: ?(.*)$"
)


def parse_syslog_lines(lines: DataFrame) -> DataFrame:
    """Parse raw RFC 3164 lines into facility, severity, time, host, program,
    pid and message. The line has no year: take the year of arrival, or the
    year before when that would put the time over a day after arrival. Lines
    in no known layout keep their text as the message."""
    text = F.regexp_replace(F.col("line"), r"[\r ]+$", "")
    staged = lines.select("received_at", "relay", "line", text.alias("_t"))
    g = lambda i: F.regexp_extract(F.col("_t"), SYSLOG_LAYOUT, i)
    fits = F.col("_t").rlike(SYSLOG_LAYOUT)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), g(2)).cast("int")
    year = F.year(F.date_from_unix_date(F.floor(F.unix_micros(F.col("received_at")) / MICROS_PER_DAY).cast("int")))

    def stamp(y):
        return F.try_make_timestamp(
            y, month, g(3).cast("int"), g(4).cast("int"), g(5).cast("int"), g(6).cast("decimal(16,6)"), F.lit("UTC")
        )

    this_year = stamp(year)
    ahead = F.unix_micros(this_year) - F.unix_micros(F.col("received_at")) > MICROS_PER_DAY
    ts = F.when(ahead, stamp(year - 1)).otherwise(this_year)
    ok = fits & this_year.isNotNull()
    pri = F.when(g(1) != "", g(1).cast("int"))
    return staged.select(
        "received_at", "relay",
        F.when(ok, F.floor(pri / 8).cast("int")).alias("facility"),
        F.when(ok, (pri % 8).cast("int")).alias("severity"),
        F.when(ok, ts).alias("ts"),
        F.when(ok, g(7)).alias("host"),
        F.when(ok, g(8)).alias("program"),
        F.when(ok & (g(9) != ""), g(9).try_cast("int")).alias("pid"),
        F.when(ok, g(10)).otherwise(F.col("_t")).alias("message"),
        F.col("line").alias("_line"),
    )


def filter_severity(parsed_nf: DataFrame, parsed_syslog: DataFrame, at_most: int = 4) -> DataFrame:
    """NF log lines and syslog lines at ``at_most`` severity or worse, on one
    numeric syslog scale (0 emergency to 7 debug)."""
    nf = with_severity(parsed_nf).where(F.col("severity") <= at_most).select(
        F.lit("nf_log").alias("source"), F.col("log_time").alias("ts"), F.col("container_name").alias("origin"),
        "severity", "message",
    )
    sl = parsed_syslog.where(F.col("severity") <= at_most).select(
        F.lit("syslog").alias("source"), "ts", F.col("host").alias("origin"), "severity", "message"
    )
    return nf.unionByName(sl)


def publish_json(parsed_syslog: DataFrame) -> DataFrame:
    """Bus records for raw syslog lines: parsed lines go to 'syslog-messages'
    at their own time, keyed by host, as {host, ident, message}; the rest go
    to 'syslog-unparsed' at arrival time as {line}."""
    ok = F.col("ts").isNotNull()
    parsed_value = F.to_json(F.struct(F.col("host"), F.col("program").alias("ident"), F.col("message")), {"ignoreNullFields": "false"})
    raw_value = F.to_json(F.struct(F.col("_line").alias("line")), {"ignoreNullFields": "false"})
    return parsed_syslog.select(
        F.when(ok, F.lit("syslog-messages")).otherwise(F.lit("syslog-unparsed")).alias("topic"),
        F.when(ok, F.col("ts")).otherwise(F.col("received_at")).alias("timestamp"),
        F.when(ok, F.col("host")).alias("key"),
        F.when(ok, parsed_value).otherwise(raw_value).alias("value"),
    )
