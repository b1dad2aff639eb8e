"""Feed quality: rows that break the feed's rules, and where the data disagrees.

Checks run as column expressions and joins against the keys that a table
lacks. Small tables are grouped into distinct rows first, each weighted by its
count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from transitloom.functions import is_valid_day, sequence_number, service_seconds
from transitloom.operators.selection import DEFAULT_PERIOD
from transitloom.operators.timetable import STOP_TIME_COLUMNS, call_order
from transitloom.session import written

# Quarantine rules for stop time rows, in the order they are checked.
STOP_TIME_RULES = ("null_trip", "unknown_trip", "null_stop", "unknown_stop", "bad_sequence", "bad_time")


def _flag_unknown(df: DataFrame, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """Flag the rows of df whose key is null or not among the keys, without moving them.

    The unknown keys are found first. They are few in a usable feed, so the
    lookup broadcasts them, however many known ones there are.
    """
    used = df.select(key).where(F.col(key).isNotNull()).distinct()
    unknown = written(used.join(keys.select(key), key, "left_anti"), "unknown-ids").withColumn(flag, F.lit(True))
    return df.join(unknown, key, "left").withColumn(flag, F.col(key).isNull() | F.coalesce(F.col(flag), F.lit(False)))


def stop_time_checks(stop_times: DataFrame, trips: DataFrame, stops: DataFrame) -> DataFrame:
    """Stop time rows, all columns kept, with one boolean per rule in ``STOP_TIME_RULES``."""
    rows = _flag_unknown(stop_times, trips, "trip_id", "unknown_trip")
    rows = _flag_unknown(rows, stops, "stop_id", "unknown_stop")
    return rows.select(
        *stop_times.columns,
        F.col("trip_id").isNull().alias("null_trip"),
        "unknown_trip",
        F.col("stop_id").isNull().alias("null_stop"),
        "unknown_stop",
        sequence_number("stop_sequence").isNull().alias("bad_sequence"),
        (F.col("departure_time").isNotNull() & service_seconds("departure_time").isNull()).alias("bad_time"),
    )


def first_broken_rule(rules: tuple[str, ...]) -> Column:
    """The first rule whose flag column is true, else null."""
    reason = F.lit(None).cast("string")
    for rule in reversed(rules):
        reason = F.when(F.col(rule), F.lit(rule)).otherwise(reason)
    return reason


def quarantine_stop_times(stop_times: DataFrame, trips: DataFrame, stops: DataFrame) -> DataFrame:
    """Every stop time row with ``reason``, the first rule it breaks, or null.

    Rows with a null reason are the clean table; together the two parts are
    exactly the input rows, repeats included.
    """
    checked = stop_time_checks(stop_times.select(*STOP_TIME_COLUMNS), trips, stops)
    return checked.select(*STOP_TIME_COLUMNS, first_broken_rule(STOP_TIME_RULES).alias("reason"))


def _rule_counts(table: str, counts: DataFrame, rules: list[str]) -> DataFrame:
    """Turn one row of per-rule counts into ``tbl, rule, n_rows`` rows."""
    pairs = ", ".join(f"'{r}', CAST({r} AS BIGINT)" for r in rules)
    return counts.selectExpr(f"'{table}' AS tbl", f"stack({len(rules)}, {pairs}) AS (rule, n_rows)")


def _grouped_rows(df: DataFrame) -> DataFrame:
    """Distinct rows with ``n``, their number of occurrences."""
    return df.groupBy(*df.columns).agg(F.count("*").alias("n"))


def _repeats(table: str, df: DataFrame) -> DataFrame:
    """The rows of df beyond the first of each set of identical rows, as a row of the report.

    Rows are compared by two 64-bit checksums of their values and of which
    ones are null, so that a long table is not shuffled in full width.
    """
    nulls = F.concat(*[F.col(c).isNull().cast("int").cast("string") for c in df.columns])
    alike = df.select(*[F.xxhash64(F.lit(k), nulls, *df.columns).alias(f"h{k}") for k in (1, 2)]).groupBy("h1", "h2").agg(F.count("*").alias("n"))
    return _rule_counts(table, alike.agg(F.sum(F.col("n") - 1).alias("repeated_row")), ["repeated_row"])


def feed_validation_report(
    stop_times: DataFrame,
    trips: DataFrame,
    stops: DataFrame,
    calendar_dates: DataFrame,
    stop_aliases: DataFrame,
    period: tuple[str, str] = DEFAULT_PERIOD,
) -> DataFrame:
    """Rows breaking each rule of each table: ``tbl, rule, n_rows``.

    Every rule of every table appears, with 0 when nothing breaks it; a row
    counts under every rule it breaks. Stop times and trips are checked where
    they lie.
    """
    n = F.col("n")
    calls = stop_times.select(*STOP_TIME_COLUMNS)
    st_counts = stop_time_checks(calls, trips, stops).agg(*[F.count_if(r).alias(r) for r in STOP_TIME_RULES])

    tr_counts = _flag_unknown(trips, calendar_dates, "service_id", "unknown").agg(
        F.count_if(F.col("route_id").isNull()).alias("null_route"),
        F.count_if(F.col("service_id").isNull()).alias("null_service"),
        F.count_if(F.col("service_id").isNotNull() & F.col("unknown")).alias("unknown_service"),
    )

    first, last = period
    cal = _grouped_rows(calendar_dates).withColumn("valid", is_valid_day("date"))
    cal_counts = cal.agg(
        F.sum(F.when(~F.col("valid"), n).otherwise(0)).alias("bad_date"),
        F.sum(F.when(F.col("valid") & ((F.col("date") < first) | (F.col("date") > last)), n).otherwise(0)).alias(
            "outside_period"
        ),
        F.sum(n - 1).alias("repeated_row"),
    )

    names = stop_aliases.groupBy("network", "stop_id").agg(F.countDistinct("stop").alias("n_names"))
    al = _grouped_rows(stop_aliases).join(names, ["network", "stop_id"], "left")
    al_counts = al.agg(
        F.sum(n - 1).alias("repeated_row"),
        F.sum(F.when(F.col("n_names") > 1, n).otherwise(0)).alias("multi_name_id"),
    )

    parts = [
        _rule_counts("stop_times", st_counts, list(STOP_TIME_RULES)),
        _repeats("stop_times", calls),
        _rule_counts("trips", tr_counts, ["null_route", "null_service", "unknown_service"]),
        _repeats("trips", trips),
        _rule_counts("calendar_dates", cal_counts, ["bad_date", "outside_period", "repeated_row"]),
        _rule_counts("stop_aliases", al_counts, ["repeated_row", "multi_name_id"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("tbl", "rule", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"))


def trips_without_calls(trips: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Trips of the trips table with no stop time row at all."""
    called = stop_times.select("trip_id").where(F.col("trip_id").isNotNull()).distinct()
    listed = trips.select("trip_id", "route_id", "service_id").where(F.col("trip_id").isNotNull()).distinct()
    return listed.join(called, "trip_id", "left_anti")


def unknown_stop_references(stop_times: DataFrame, stops: DataFrame) -> DataFrame:
    """Stop ids used by stop times that no stop row defines, with their use.

    The anti join against the (small) stop table filters the fact table
    before any shuffle; only the rare unknown ids are aggregated.
    """
    used = stop_times.select("stop_id", "trip_id").where(F.col("stop_id").isNotNull())
    unknown = used.join(stops.select("stop_id"), "stop_id", "left_anti")
    return unknown.groupBy("stop_id").agg(
        F.count("*").alias("n_rows"), F.countDistinct("trip_id").alias("n_trips")
    )


def alias_conflicts(stop_aliases: DataFrame) -> DataFrame:
    """Stop ids with two or more distinct names in one network."""
    grouped = stop_aliases.groupBy("network", "stop_id").agg(F.array_sort(F.collect_set("stop")).alias("names"))
    return grouped.where(F.size("names") >= 2).select(
        "network", "stop_id", "names", F.element_at("names", 1).alias("chosen")
    )


def normalized_name(c: str | Column) -> Column:
    """A name trimmed, with inner white space runs made one space, lower-cased."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(F.regexp_replace(col, r"\s+", " "), r"^ | $", ""))


def stop_name_variants(stop_aliases: DataFrame) -> DataFrame:
    """Names that differ only in case or white space, grouped per network."""
    grouped = stop_aliases.withColumn("norm", normalized_name("stop")).groupBy("network", "norm").agg(
        F.array_sort(F.collect_set("stop")).alias("variants"),
        F.countDistinct("stop_id").alias("n_ids"),
    )
    return grouped.where(F.size("variants") >= 2)


def time_regressions(stop_times: DataFrame) -> DataFrame:
    """Calls that depart earlier than the previous timed call of their trip."""
    rows = stop_times.select(*STOP_TIME_COLUMNS).where(F.col("trip_id").isNotNull()).repartition("trip_id").distinct()
    timed = rows.select(
        "trip_id",
        sequence_number("stop_sequence").alias("seq"),
        "stop_id",
        "departure_time",
        service_seconds("departure_time").alias("dep_s"),
    ).where(F.col("dep_s").isNotNull())
    prev = F.lag("dep_s").over(Window.partitionBy("trip_id").orderBy(*call_order()))
    return (
        timed.withColumn("prev_dep_s", prev)
        .where(F.col("dep_s") < F.col("prev_dep_s"))
        .select("trip_id", "seq", "stop_id", "dep_s", "prev_dep_s")
    )


def sequence_conflicts(stop_times: DataFrame) -> DataFrame:
    """``(trip_id, seq)`` pairs whose rows differ in stop or departure."""
    typed = stop_times.select(
        "trip_id", sequence_number("stop_sequence").alias("seq"), "stop_id", "departure_time"
    ).where(F.col("trip_id").isNotNull() & F.col("seq").isNotNull())
    grouped = typed.groupBy("trip_id", "seq").agg(
        F.count("*").alias("n_rows"),
        F.size(F.collect_set(F.struct("stop_id", "departure_time"))).alias("n_variants"),
        F.array_sort(F.collect_set("stop_id")).alias("stop_ids"),
    )
    return grouped.where(F.col("n_variants") > 1).select("trip_id", "seq", "n_rows", "stop_ids")


def calendar_anomalies(calendar_dates: DataFrame, period: tuple[str, str] = DEFAULT_PERIOD) -> DataFrame:
    """Distinct calendar rows with a bad date, a date outside the period, a
    bad exception type, or repeats; one row each with all flags."""
    first, last = period
    grouped = calendar_dates.groupBy("service_id", "date", "exception_type").agg(F.count("*").alias("n_rows"))
    valid = is_valid_day("date")
    flagged = grouped.select(
        "service_id",
        "date",
        "exception_type",
        (~valid).alias("bad_date"),
        (valid & ((F.col("date") < first) | (F.col("date") > last))).alias("outside_period"),
        (~F.coalesce(F.col("exception_type").isin("1", "2"), F.lit(False))).alias("bad_type"),
        (F.col("n_rows") > 1).alias("repeated"),
        "n_rows",
    )
    return flagged.where(F.col("bad_date") | F.col("outside_period") | F.col("bad_type") | F.col("repeated"))


def timetable_entry_issues(entries: DataFrame, stop_axes: DataFrame) -> DataFrame:
    """Problems of each published entry, one row per entry and issue.

    Issues: ``null_trip``, ``no_calls``, ``one_call``, ``bad_time``,
    ``unknown_stop``, ``backwards``, ``two_networks``; ``call_count`` is the
    number of calls concerned (0 for entry-level issues). Repeated entries
    are each reported. Checks within an entry use array functions on the
    row itself; only the two-network check needs a join on the trip id.
    """
    axis = F.broadcast(stop_axes.groupBy("network").agg(F.collect_set("stop").alias("axis_stops")))
    networks = (
        entries.where(F.col("trip_id").isNotNull())
        .groupBy("trip_id")
        .agg(F.countDistinct("network").alias("n_networks"))
        .where(F.col("n_networks") > 1)
        .select("trip_id", F.lit(True).alias("two_networks"))
    )
    e = entries.join(axis, "network", "left").join(networks, "trip_id", "left")
    times = F.transform("stops", lambda c: service_seconds(c["time"]))
    parsed = F.filter(times, lambda t: t.isNotNull())
    n = F.coalesce(F.size("stops"), F.lit(0))
    bad_time = F.size(F.filter(times, lambda t: t.isNull()))
    unknown = F.size(
        F.filter("stops", lambda c: ~F.coalesce(F.array_contains(F.coalesce(F.col("axis_stops"), F.array()), c["stop"]), F.lit(False)))
    )
    backwards = F.size(
        F.filter(F.sequence(F.lit(2), F.greatest(F.size(parsed), F.lit(2))),
                 lambda i: (i <= F.size(parsed)) & (F.try_element_at(parsed, i) < F.try_element_at(parsed, i - 1)))
    )
    issue = F.struct

    def when_issue(cond: Column, name: str, count: Column) -> Column:
        return F.when(cond, issue(F.lit(name).alias("issue"), count.cast("int").alias("call_count")))

    candidates = F.array(
        when_issue(F.col("trip_id").isNull(), "null_trip", F.lit(0)),
        when_issue(n <= 0, "no_calls", F.lit(0)),
        when_issue(n == 1, "one_call", F.lit(0)),
        when_issue(F.coalesce(bad_time, F.lit(0)) > 0, "bad_time", bad_time),
        when_issue(F.coalesce(unknown, F.lit(0)) > 0, "unknown_stop", unknown),
        when_issue(F.coalesce(backwards, F.lit(0)) > 0, "backwards", backwards),
        when_issue(F.coalesce(F.col("two_networks"), F.lit(False)), "two_networks", F.lit(0)),
    )
    found = e.select("network", "trip_id", F.explode(F.filter(candidates, lambda x: x.isNotNull())).alias("i"))
    return found.select("network", "trip_id", "i.issue", "i.call_count")


def unaliased_stop_ids(day_calls: DataFrame, stop_aliases: DataFrame, network: str) -> DataFrame:
    """Stop ids called on the day that the network's aliases do not name."""
    named = stop_aliases.where(F.col("network") == F.lit(network)).select("stop_id")
    calls = day_calls.select("stop_id", "trip_id").where(F.col("stop_id").isNotNull())
    return calls.join(named, "stop_id", "left_anti").groupBy("stop_id").agg(
        F.count("*").alias("n_calls"), F.countDistinct("trip_id").alias("n_trips")
    )
