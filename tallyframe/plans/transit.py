"""Timetable (stop departure) analyses.

A row of ``stop_times`` is one departure.  A route is an integer route when
its short name, blanks trimmed, is an optional minus sign and digits in
32-bit range; routes below 5 are trams, above 4 buses.  Stop names are
compared exactly (case, accents and trailing blanks matter).  Repeated rows
count each time unless a function says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions.labels import band
from tallyframe.functions.parsing import hour_of_time, parse_int, seconds_of_time
from tallyframe.functions.sql_text import sql_hms, sql_route
from tallyframe.operators.aggregates import row_count
from tallyframe.operators.graph import connected_components
from tallyframe.operators.ranking import top_k
from tallyframe.operators.relational import count_classes_by
from tallyframe.session import shared_root
from tallyframe.sources.tables import STOP_TIMES, read_table

TRAM_MAX_ROUTE = 4
DEFAULT_STOP = "PÔLE CENTRAL"


def _stop_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, STOP_TIMES)


def with_route(stop_times: DataFrame) -> DataFrame:
    """Rows with an integer route, as column ``route``."""
    return (stop_times.withColumn("route", parse_int("route_short_name"))
            .where(F.col("route").isNotNull()))


def condensed_stop_times(stop_times: DataFrame) -> DataFrame:
    """Departures counted once per stop, route and hour, as ``n_rows``, for
    analyses that look no closer.  A valid departure time reads as its hour;
    others stay as written.  Stored, so that the timetable is read once."""
    shared_root(stop_times.sparkSession)
    on_the_hour = F.concat(F.substring_index("departure_time", ":", 1), F.lit(":00:00"))
    time = F.when(hour_of_time("departure_time", 47).isNotNull(), on_the_hour).otherwise(F.col("departure_time"))
    return (stop_times.groupBy("stop_name", "route_short_name", time.alias("departure_time"))
            .agg(F.count(F.lit(1)).alias("n_rows")).checkpoint())


def _busiest(stop_times: DataFrame, k, route_filter=None) -> DataFrame:
    rows = with_route(stop_times)
    if route_filter is not None:
        rows = rows.where(route_filter)
    counts = rows.groupBy("stop_name").agg(row_count(rows).alias("n"))
    return top_k(counts, "n", k, ["stop_name"])


def busiest_stops(stop_times: DataFrame, k=10) -> DataFrame:
    """The k stops with the most departures over all integer routes."""
    return _busiest(stop_times, k)


def busiest_bus_stops(stop_times: DataFrame, k=10, max_tram_route: int = TRAM_MAX_ROUTE) -> DataFrame:
    """The k stops with the most bus departures."""
    return _busiest(stop_times, k, F.col("route") > max_tram_route)


def busiest_tram_stops(stop_times: DataFrame, k=10, max_tram_route: int = TRAM_MAX_ROUTE) -> DataFrame:
    """The k stops with the most tram departures (zero and negative routes
    included)."""
    return _busiest(stop_times, k, F.col("route") <= max_tram_route)


def stop_mode_counts(stop_times: DataFrame, max_tram_route: int = TRAM_MAX_ROUTE) -> DataFrame:
    """Bus and tram departures per stop, in one pass of conditional counts."""
    return count_classes_by(with_route(stop_times), ["stop_name"],
                            {"n_bus": F.col("route") > max_tram_route,
                             "n_tram": F.col("route") <= max_tram_route})


def stop_route_matrix(stop_times: DataFrame) -> DataFrame:
    """Departures per (stop, integer route)."""
    return (with_route(stop_times).groupBy("stop_name", "route")
            .agg(F.count(F.lit(1)).alias("n")))


def stop_hourly_profile(stop_times: DataFrame, stop: str = DEFAULT_STOP) -> DataFrame:
    """Departures per (route, hour) at one stop, from the raw text: the
    route as written and the hour as the text before the first ':'."""
    return (stop_times.where(F.col("stop_name") == stop)
            .groupBy(F.col("route_short_name").alias("route"),
                     F.substring_index("departure_time", ":", 1).alias("hour"))
            .agg(row_count(stop_times).alias("n")))


def stop_traffic_levels(stop_times: DataFrame, compat: bool = False,
                        max_tram_route: int = TRAM_MAX_ROUTE) -> DataFrame:
    """Tram and bus departures and their traffic level per (stop, hour of a
    valid 0-23 time).  ``compat`` counts only route 1 as a tram and every
    other integer route as a bus."""
    rows = (with_route(stop_times)
            .withColumn("hour", hour_of_time("departure_time", 23))
            .where(F.col("hour").isNotNull()))
    is_tram = (F.col("route") == 1) if compat else (F.col("route") <= max_tram_route)
    is_bus = (F.col("route") != 1) if compat else (F.col("route") > max_tram_route)
    counts = rows.groupBy("stop_name", "hour").agg(
        row_count(rows, is_tram).alias("n_tram"), row_count(rows, is_bus).alias("n_bus"))
    return counts.select("stop_name", F.col("hour").cast("int"), "n_tram", "n_bus",
                         band(F.col("n_tram")).alias("tram_level"),
                         band(F.col("n_bus")).alias("bus_level"))


def network_hourly_departures(stop_times: DataFrame, max_tram_route: int = TRAM_MAX_ROUTE) -> DataFrame:
    """Network-wide tram and bus departures and active stops per hour of
    the service day (hours 24-47 mean after midnight and stay as such).
    Counts are first taken per (hour, stop), so the distinct stops of an
    hour are the rows of that first aggregate: two plain aggregates, no
    row expansion for the distinct count."""
    rows = (with_route(stop_times)
            .withColumn("service_hour", hour_of_time("departure_time", 47))
            .where(F.col("service_hour").isNotNull()))
    per_stop = rows.groupBy("service_hour", "stop_name").agg(
        F.count_if(F.col("route") <= max_tram_route).alias("_tram"),
        F.count_if(F.col("route") > max_tram_route).alias("_bus"))
    return (per_stop.groupBy("service_hour")
            .agg(F.sum("_tram").cast("long").alias("n_tram"), F.sum("_bus").cast("long").alias("n_bus"),
                 F.count(F.lit(1)).alias("n_stops"))
            .select(F.col("service_hour").cast("int"), "n_tram", "n_bus", "n_stops"))


def stop_route_headways(stop_times: DataFrame) -> DataFrame:
    """Mean minutes between departures per (stop, route, direction), from
    the distinct departure seconds of the group (so repeated rows change
    nothing); groups with fewer than two departures are left out."""
    rows = (with_route(stop_times)
            .withColumn("_sec", seconds_of_time("departure_time", 47))
            .where(F.col("_sec").isNotNull())
            .select("stop_name", "route", "direction_id", "_sec").distinct())
    return (rows.groupBy("stop_name", "route", "direction_id")
            .agg(F.count(F.lit(1)).alias("n_departures"),
                 (F.try_divide(F.max("_sec") - F.min("_sec"), F.count(F.lit(1)) - 1) / 60)
                 .alias("mean_headway_min"))
            .where(F.col("n_departures") >= 2))


def connection_waits(stop_times: DataFrame) -> DataFrame:
    """How long passengers who change lines wait: per stop, line they arrive
    on and line and direction they leave with, the number of distinct arrival
    times, how many of them have a later or equal departure that day, and the
    mean minutes until the earliest one.

    Each stop's times meet the departures of a line in one sorted pass, so no
    arrival is paired with more than one departure; a pass is as long as a
    timetable has distinct seconds."""
    calls = (with_route(stop_times).withColumn("at", seconds_of_time("departure_time", 47))
             .where(F.col("at").isNotNull()).select("stop_id", "route", "direction_id", "at").distinct())
    leaving = calls.select("stop_id", F.col("route").alias("to_route"), F.col("direction_id").alias("to_direction"), "at")
    lines = leaving.select("stop_id", "to_route", "to_direction").distinct()
    asked = calls.select("stop_id", F.col("route").alias("from_route"), "at").distinct().join(lines, "stop_id").where(
        "from_route != to_route")
    both = asked.withColumn("departs", F.lit(None).cast("int")).unionByName(
        leaving.select("*", F.lit(None).cast("int").alias("from_route"), F.col("at").alias("departs")))
    from_here_on = Window.partitionBy("stop_id", "to_route", "to_direction").orderBy(F.desc("at")).rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    waits = both.withColumn("wait", F.min("departs").over(from_here_on) - F.col("at")).where("from_route IS NOT NULL")
    return waits.groupBy("stop_id", "from_route", "to_route", "to_direction").agg(
        F.count("*").alias("n_arrivals"), F.count("wait").alias("n_connections"), (F.avg("wait") / 60).alias("mean_wait_min"))


def stop_network_components(stop_times: DataFrame) -> DataFrame:
    """Connected groups of stops, two stops being linked when one vehicle
    run (course) serves both.  Each stop gets its group's smallest stop id
    and the group's size."""
    links = stop_times.select("stop_id", "course").where(
        F.col("stop_id").isNotNull() & F.col("course").isNotNull()).distinct()
    nodes = stop_times.select("stop_id").where(F.col("stop_id").isNotNull()).distinct()
    labels = connected_components(nodes, links, node="stop_id", via="course")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component").select("stop_id", "component", "component_size")


def stop_delay_by_route(stop_times: DataFrame) -> DataFrame:
    """Punctuality of live observations (``is_theorical`` = 0) per integer
    route and direction: observations with a delay, mean and largest delay
    in seconds, and the share of observations more than five minutes late.
    Repeated rows count each time."""
    live = with_route(stop_times).where((F.col("is_theorical") == 0) & F.col("delay_sec").isNotNull())
    return (live.groupBy("route", "direction_id")
            .agg(F.count(F.lit(1)).alias("n_observed"),
                 F.avg("delay_sec").alias("avg_delay_sec"),
                 F.max("delay_sec").alias("max_delay_sec"),
                 (F.count_if(F.col("delay_sec") > 300) / F.count(F.lit(1))).alias("share_late_5min")))


def _st(spark, tables_dir):
    return _stop_times(spark, tables_dir)


def busiest_stops_job(spark, tables_dir):
    return busiest_stops(_st(spark, tables_dir))


def busiest_bus_stops_job(spark, tables_dir):
    return busiest_bus_stops(_st(spark, tables_dir))


def busiest_tram_stops_job(spark, tables_dir):
    return busiest_tram_stops(_st(spark, tables_dir))


def stop_mode_counts_job(spark, tables_dir):
    return stop_mode_counts(_st(spark, tables_dir))


def stop_route_matrix_job(spark, tables_dir):
    return stop_route_matrix(_st(spark, tables_dir))


def stop_hourly_profile_job(spark, tables_dir):
    return stop_hourly_profile(_st(spark, tables_dir))


def stop_traffic_levels_job(spark, tables_dir):
    return stop_traffic_levels(_st(spark, tables_dir))


def stop_traffic_levels_compat_job(spark, tables_dir):
    return stop_traffic_levels(_st(spark, tables_dir), compat=True)


def network_hourly_departures_job(spark, tables_dir):
    return network_hourly_departures(_st(spark, tables_dir))


def stop_route_headways_job(spark, tables_dir):
    return stop_route_headways(_st(spark, tables_dir))


def connection_waits_job(spark, tables_dir):
    return connection_waits(_st(spark, tables_dir))


def stop_delay_by_route_job(spark, tables_dir):
    return stop_delay_by_route(_st(spark, tables_dir))


def stop_network_components_job(spark, tables_dir):
    return stop_network_components(_st(spark, tables_dir))


# Reference SQL (DuckDB) stating what each analysis returns.

_ROUTE = sql_route()


def _busiest_sql(cond: str) -> str:
    return (f"SELECT stop_name, count(*) AS n FROM stop_times WHERE {_ROUTE} IS NOT NULL {cond} "
            f"GROUP BY 1 ORDER BY n DESC, stop_name LIMIT 10")


BUSIEST_STOPS_SQL = _busiest_sql("")
BUSIEST_BUS_STOPS_SQL = _busiest_sql(f"AND {_ROUTE} > 4")
BUSIEST_TRAM_STOPS_SQL = _busiest_sql(f"AND {_ROUTE} <= 4")
STOP_MODE_COUNTS_SQL = (f"SELECT stop_name, count(*) FILTER (WHERE {_ROUTE} > 4) AS n_bus, "
                        f"count(*) FILTER (WHERE {_ROUTE} <= 4) AS n_tram FROM stop_times "
                        f"WHERE {_ROUTE} IS NOT NULL GROUP BY 1")
STOP_ROUTE_MATRIX_SQL = (f"SELECT stop_name, {_ROUTE} AS route, count(*) AS n FROM stop_times "
                         f"WHERE {_ROUTE} IS NOT NULL GROUP BY 1, 2")
STOP_HOURLY_PROFILE_SQL = ("SELECT route_short_name AS route, split_part(departure_time, ':', 1) AS hour, "
                           "count(*) AS n FROM stop_times WHERE stop_name = 'PÔLE CENTRAL' GROUP BY 1, 2")
_H23 = sql_hms("departure_time", 23)[0]


def _levels_sql(tram: str, bus: str) -> str:
    level = ("CASE WHEN {c} >= 10 THEN 'Fort' WHEN {c} >= 5 THEN 'Moyen' WHEN {c} >= 1 THEN 'Faible' END")
    return (f"WITH c AS (SELECT stop_name, {_H23} AS hour, count(*) FILTER (WHERE {tram}) AS n_tram, "
            f"count(*) FILTER (WHERE {bus}) AS n_bus FROM stop_times "
            f"WHERE {_ROUTE} IS NOT NULL AND {_H23} IS NOT NULL GROUP BY 1, 2) "
            f"SELECT stop_name, hour, n_tram, n_bus, {level.format(c='n_tram')} AS tram_level, "
            f"{level.format(c='n_bus')} AS bus_level FROM c")


STOP_TRAFFIC_LEVELS_SQL = _levels_sql(f"{_ROUTE} <= 4", f"{_ROUTE} > 4")
STOP_TRAFFIC_LEVELS_ROUTE_ONE_TRAM_SQL = _levels_sql(f"{_ROUTE} = 1", f"{_ROUTE} <> 1")
_H47 = sql_hms("departure_time", 47)
NETWORK_HOURLY_DEPARTURES_SQL = (
    f"SELECT {_H47[0]} AS service_hour, count(*) FILTER (WHERE {_ROUTE} <= 4) AS n_tram, "
    f"count(*) FILTER (WHERE {_ROUTE} > 4) AS n_bus, count(DISTINCT stop_name) AS n_stops "
    f"FROM stop_times WHERE {_ROUTE} IS NOT NULL AND {_H47[0]} IS NOT NULL GROUP BY 1")
STOP_ROUTE_HEADWAYS_SQL = (
    f"WITH d AS (SELECT DISTINCT stop_name, {_ROUTE} AS route, direction_id, "
    f"{_H47[0]} * 3600 + {_H47[1]} * 60 + {_H47[2]} AS sec FROM stop_times "
    f"WHERE {_ROUTE} IS NOT NULL AND {_H47[0]} IS NOT NULL) "
    f"SELECT stop_name, route, direction_id, count(*) AS n_departures, "
    f"(max(sec) - min(sec)) / (count(*) - 1) / 60 AS mean_headway_min FROM d GROUP BY 1, 2, 3 "
    f"HAVING count(*) >= 2")
STOP_DELAY_BY_ROUTE_SQL = (
    f"SELECT {_ROUTE} AS route, direction_id, count(*) AS n_observed, avg(delay_sec) AS avg_delay_sec, "
    f"max(delay_sec) AS max_delay_sec, count(*) FILTER (WHERE delay_sec > 300) / count(*) AS share_late_5min "
    f"FROM stop_times WHERE {_ROUTE} IS NOT NULL AND is_theorical = 0 AND delay_sec IS NOT NULL GROUP BY 1, 2")
CONNECTION_WAITS_SQL = (
    f"WITH c AS (SELECT DISTINCT stop_id, {_ROUTE} AS route, direction_id, "
    f"{_H47[0]} * 3600 + {_H47[1]} * 60 + {_H47[2]} AS sec FROM stop_times "
    f"WHERE {_ROUTE} IS NOT NULL AND {_H47[0]} IS NOT NULL), "
    f"a AS (SELECT DISTINCT stop_id, route, sec FROM c), l AS (SELECT DISTINCT stop_id, route, direction_id FROM c) "
    f"SELECT a.stop_id, a.route AS from_route, l.route AS to_route, l.direction_id AS to_direction, "
    f"count(*) AS n_arrivals, count(c.sec) AS n_connections, avg(c.sec - a.sec) / 60 AS mean_wait_min "
    f"FROM a JOIN l ON a.stop_id = l.stop_id AND a.route != l.route "
    f"ASOF LEFT JOIN c ON c.stop_id = l.stop_id AND c.route = l.route AND c.direction_id = l.direction_id "
    f"AND a.sec <= c.sec GROUP BY 1, 2, 3, 4")
