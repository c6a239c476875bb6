"""Report queries over the star schema: cross-tabs, rankings, route views and joins.

They serve dashboards and ad-hoc analysis. Each aggregates before it joins
or sorts, so joins touch one row per group and top-k views sort only
aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.functions.columns import count_when, r2, round_to
from contrail.operators.joins import bounded_broadcast
from contrail.plans.layers import FlightLayers
from contrail.plans.marts import share_of_total

EARTH_RADIUS_MILES = 3958.8


def reason_carrier_matrix(fact: DataFrame) -> DataFrame:
    """One row per carrier with cancellations, one count column per reason."""
    reason = F.col("cancellation_reason")
    return (
        fact.where(F.col("is_cancelled"))
        .groupBy("carrier_code")
        .agg(
            count_when(reason == "Carrier").alias("carrier"),
            count_when(reason == "Weather").alias("weather"),
            count_when(reason == "National Air System").alias("national_air_system"),
            count_when(reason == "Security").alias("security"),
            count_when(reason.isNull()).alias("unknown"),
        )
    )


def origin_hour_departures(fact: DataFrame) -> DataFrame:
    """Departures per origin, day and scheduled hour, over departed flights with a known delay."""
    departed = fact.where(~F.col("is_cancelled") & F.col("dep_delay_min").isNotNull())
    return departed.groupBy(
        "origin_airport", "flight_date", F.hour("scheduled_departure_ts").alias("dep_hour")
    ).agg(F.count(F.lit(1)).alias("scheduled_departures_hour"))


def flights_by_airport(fact: DataFrame, airports: DataFrame, role: str = "origin") -> DataFrame:
    """Flights per airport in the origin or destination role."""
    if role not in ("origin", "dest"):
        raise ValueError("role must be 'origin' or 'dest'")
    key = "origin_airport_key" if role == "origin" else "dest_airport_key"
    counts = fact.groupBy(F.col(key).alias("airport_key")).agg(F.count(F.lit(1)).alias("flights"))
    dims = bounded_broadcast(airports.select("airport_key", "airport_code", "airport_name", "city", "state"))
    return counts.join(dims, "airport_key", "inner").select(
        "airport_code", "airport_name", "city", "state", F.lit(role).alias("role"), "flights"
    )


def route_filter(routes: DataFrame, origin: str | None = None, dest: str | None = None,
                 min_flights: int = 100) -> DataFrame:
    cond = F.col("total_flights") >= min_flights
    if origin is not None:
        cond = cond & (F.col("origin_airport") == origin)
    if dest is not None:
        cond = cond & (F.col("dest_airport") == dest)
    return routes.where(cond)


def _numbered(df: DataFrame, order: list[Column], limit: int, name: str = "position") -> DataFrame:
    """Top ``limit`` rows in ``order`` with 1-based positions.

    ``orderBy().limit()`` runs as a distributed top-k; the numbering window
    then sees at most ``limit`` rows.
    """
    top = df.orderBy(*order).limit(limit)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def worst_routes_top25(filtered: DataFrame, k: int = 25) -> DataFrame:
    order = [F.col("avg_arr_delay_min").desc(), F.col("total_flights").desc(), F.col("route").asc()]
    top = _numbered(filtered.where(F.col("avg_arr_delay_min").isNotNull()), order, k)
    return top.select(
        "position", "route", "origin_airport", "dest_airport", "total_flights",
        "avg_arr_delay_min", "on_time_pct", "cancellation_pct",
    )


def busiest_routes_banded(filtered: DataFrame, k: int = 500) -> DataFrame:
    top = filtered.orderBy(F.col("total_flights").desc(), F.col("route").asc()).limit(k)
    pct = F.col("cancellation_pct")
    band = F.when(pct < 1, 1).when(pct < 2, 2).when(pct < 4, 3).otherwise(4)
    return top.select("route", "total_flights", "avg_arr_delay_min", "cancellation_pct",
                      band.cast("int").alias("cancellation_band"))


def carrier_ranking(kpis: DataFrame) -> DataFrame:
    """Carriers by on-time share (NULL last), then code; one row per carrier."""
    order = [F.col("on_time_pct").desc_nulls_last(), F.col("carrier_code").asc()]
    ranked = kpis.withColumn("position", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("position", "carrier_code", "carrier_name", "on_time_pct", "total_flights")


def daily_causes_long(trends: DataFrame) -> DataFrame:
    """The four daily cause totals as rows (date, cause, minutes), zeros kept."""
    return trends.selectExpr(
        "date_day",
        "stack(4, 'weather', total_weather_delay_min, 'carrier', total_carrier_delay_min, "
        "'nas', total_nas_delay_min, 'late_aircraft', total_late_aircraft_delay_min) as (cause, minutes)",
    ).select("date_day", "cause", F.col("minutes").cast("long").alias("minutes"))


def airport_endpoints(staged_flights: DataFrame, staged_airports: DataFrame) -> DataFrame:
    """Codes served at either end, with roles; partial aggregation absorbs hub skew."""
    ends = staged_flights.select(
        F.explode(
            F.array(
                F.struct(F.col("origin_airport").alias("code"), F.lit(True).alias("o"), F.lit(False).alias("d")),
                F.struct(F.col("dest_airport").alias("code"), F.lit(False).alias("o"), F.lit(True).alias("d")),
            )
        ).alias("e")
    ).select("e.*")
    roles = ends.groupBy(F.col("code").alias("airport_code")).agg(
        F.bool_or("o").alias("is_origin"), F.bool_or("d").alias("is_dest")
    )
    places = bounded_broadcast(staged_airports.select("airport_code", "city", "state"))
    return roles.join(places, "airport_code", "left").select(
        "airport_code", "city", "state", "is_origin", "is_dest"
    )


def distinct_weather(staged_weather: DataFrame) -> DataFrame:
    """One weather row per airport-day (repeated deliveries are identical copies)."""
    return staged_weather.dropDuplicates(["weather_date", "airport_code"])


def flights_with_weather(fact: DataFrame, staged_weather: DataFrame) -> DataFrame:
    """Each flight with its origin's weather of the day; no match gives zeros."""
    weather = bounded_broadcast(
        distinct_weather(staged_weather).select(
            F.col("weather_date").alias("_wd"),
            F.col("airport_code").alias("_wa"),
            F.col("is_severe").alias("_sev"),
            F.col("precipitation_in").alias("_precip"),
        )
    )
    joined = fact.select("flight_id", "flight_date", "origin_airport").join(
        weather,
        (F.col("flight_date") == F.col("_wd")) & (F.col("origin_airport") == F.col("_wa")),
        "left",
    )
    return joined.select(
        "flight_id",
        "flight_date",
        "origin_airport",
        F.when(F.col("_sev"), 1).otherwise(0).cast("int").alias("origin_severe"),
        F.coalesce("_precip", F.lit(0.0)).alias("origin_precip_in"),
        F.col("_wa").isNotNull().alias("weather_matched"),
    )


def measures(fact: DataFrame, *group_by: Column | str) -> DataFrame:
    """The sixteen standard flight measures at any grain."""
    total, cancelled = F.count(F.lit(1)), count_when(F.col("is_cancelled"))
    agg = fact.groupBy(*group_by).agg(
        total.alias("total_flights"),
        cancelled.alias("cancelled_flights"),
        count_when(F.col("is_on_time")).alias("on_time_flights"),
        count_when(F.col("is_delayed")).alias("delayed_flights"),
        F.avg(F.when(~F.col("is_cancelled"), F.col("arr_delay_min"))).alias("avg_arr_delay_min"),
        F.avg(F.when(~F.col("is_cancelled"), F.col("dep_delay_min"))).alias("avg_dep_delay_min"),
        F.sum(F.col("carrier_delay_min").cast("long")).alias("carrier_delay_minutes"),
        F.sum(F.col("weather_delay_min").cast("long")).alias("weather_delay_minutes"),
        F.sum(F.col("nas_delay_min").cast("long")).alias("nas_delay_minutes"),
        F.sum(F.col("security_delay_min").cast("long")).alias("security_delay_minutes"),
        F.sum(F.col("late_aircraft_delay_min").cast("long")).alias("late_aircraft_delay_minutes"),
    )
    completed = F.col("total_flights") - F.col("cancelled_flights")
    keys = [c if isinstance(c, str) else c for c in agg.columns[: len(group_by)]]
    return agg.select(
        *keys,
        "total_flights",
        "cancelled_flights",
        completed.alias("completed_flights"),
        "on_time_flights",
        "delayed_flights",
        F.try_divide(F.col("cancelled_flights").cast("double"), F.col("total_flights")).alias("cancellation_ratio"),
        F.try_divide(completed.cast("double"), F.col("total_flights")).alias("completion_ratio"),
        F.try_divide(F.col("on_time_flights").cast("double"), completed).alias("on_time_ratio"),
        "avg_arr_delay_min",
        "avg_dep_delay_min",
        "carrier_delay_minutes",
        "weather_delay_minutes",
        "nas_delay_minutes",
        "security_delay_minutes",
        "late_aircraft_delay_minutes",
        (
            F.col("carrier_delay_minutes") + F.col("weather_delay_minutes") + F.col("nas_delay_minutes")
            + F.col("security_delay_minutes") + F.col("late_aircraft_delay_minutes")
        ).alias("total_delay_minutes"),
    )


def measures_by_carrier_month(fact: DataFrame) -> DataFrame:
    return measures(fact, "carrier_code", F.trunc("flight_date", "month").alias("month_start"))


def network_overview(kpis: DataFrame, weighting: str = "total") -> DataFrame:
    """Network totals with weighted on-time share and mean arrival delay."""
    total = F.sum("total_flights")
    cancelled = F.sum("cancelled_flights")
    if weighting == "total":
        w = F.col("total_flights")
        denom = F.greatest(total, F.lit(1))
        on_time = F.coalesce(F.sum(F.col("on_time_pct") * w), F.lit(0.0)) / denom
        arr = F.coalesce(F.sum(F.col("avg_arr_delay_min") * w), F.lit(0.0)) / denom
    elif weighting == "completed":
        w = F.greatest(F.col("total_flights") - F.col("cancelled_flights") - F.col("diverted_flights"), F.lit(0))

        def wmean(c: str) -> Column:
            ok = F.col(c).isNotNull() & (w > 0)
            num = F.sum(F.when(ok, F.col(c) * w))
            den = F.sum(F.when(ok, w))
            return F.coalesce(F.try_divide(num, den.cast("double")), F.lit(0.0))

        on_time, arr = wmean("on_time_pct"), wmean("avg_arr_delay_min")
    else:
        raise ValueError("weighting must be 'total' or 'completed'")
    return kpis.agg(
        F.coalesce(total, F.lit(0)).cast("long").alias("total_flights"),
        F.coalesce(cancelled, F.lit(0)).cast("long").alias("cancelled_flights"),
        (F.lit(100.0) * F.coalesce(cancelled, F.lit(0)) / F.greatest(F.coalesce(total, F.lit(0)), F.lit(1))).alias("cancellation_pct"),
        on_time.cast("double").alias("on_time_pct"),
        arr.cast("double").alias("avg_arr_delay_min"),
    )


def cause_totals(cause_fact: DataFrame) -> DataFrame:
    agg = cause_fact.groupBy("delay_cause").agg(
        F.sum(F.col("delay_minutes").cast("long")).alias("delay_minutes"),
        F.count(F.lit(1)).alias("flights"),
    )
    return share_of_total(agg, "delay_minutes", "share_pct")


def cancellation_reason_shares(cancellations: DataFrame) -> DataFrame:
    agg = cancellations.groupBy("cancellation_reason").agg(
        F.sum("cancelled_flights").cast("long").alias("cancelled_flights")
    )
    return share_of_total(agg, "cancelled_flights", "pct_of_all_cancellations")


def delay_bucket_counts(fact: DataFrame) -> DataFrame:
    agg = fact.groupBy("delay_bucket").agg(F.count(F.lit(1)).alias("flights"))
    total = agg.agg(F.sum("flights").alias("_all"))
    return agg.crossJoin(F.broadcast(total)).select(
        "delay_bucket", "flights", (F.col("flights") / F.col("_all")).cast("double").alias("share")
    )


def great_circle_miles(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat, dlon = F.radians(lat2 - lat1), F.radians(lon2 - lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    return F.lit(2 * EARTH_RADIUS_MILES) * F.asin(F.sqrt(h))


def route_distances(staged_flights: DataFrame, staged_airports: DataFrame) -> DataFrame:
    """Great-circle miles of every staged route next to its smallest reported distance."""
    routes = staged_flights.groupBy("origin_airport", "dest_airport").agg(
        F.min("distance_miles").alias("reported_miles")
    )
    coords = bounded_broadcast(staged_airports.select("airport_code", "latitude", "longitude"))
    o = coords.select(F.col("airport_code").alias("_o"), F.col("latitude").alias("lat1"), F.col("longitude").alias("lon1"))
    d = coords.select(F.col("airport_code").alias("_d"), F.col("latitude").alias("lat2"), F.col("longitude").alias("lon2"))
    joined = routes.join(o, F.col("origin_airport") == F.col("_o"), "left").join(
        d, F.col("dest_airport") == F.col("_d"), "left"
    )
    miles = great_circle_miles(F.col("lat1"), F.col("lon1"), F.col("lat2"), F.col("lon2"))
    return joined.select(
        "origin_airport", "dest_airport", round_to(miles, 1).alias("gc_miles"), "reported_miles"
    )


def weather_classes(staged_weather: DataFrame) -> DataFrame:
    """Weather class per airport-day, first match wins, plus a severe flag."""
    w = distinct_weather(staged_weather)
    t, p, wind, vis = (F.col(c) for c in ("temperature_f", "precipitation_in", "wind_speed_mph", "visibility_mi"))
    cls = (
        F.when((t < 34) & (p > 0.05), "Snow")
        .when((p > 0.30) & (t > 55), "Thunderstorm")
        .when(p > 0.05, "Rain")
        .when(wind > 18, "Cloudy")
        .otherwise(F.col("conditions"))
    )
    with_cls = w.select("weather_date", "airport_code", cls.alias("weather_class"), wind, vis)
    severe = (
        F.col("weather_class").isin("Snow", "Thunderstorm")
        | F.coalesce(F.col("wind_speed_mph") > 28, F.lit(False))
        | F.coalesce(F.col("visibility_mi") < 1.5, F.lit(False))
    )
    return with_cls.select("weather_date", "airport_code", "weather_class", F.coalesce(severe, F.lit(False)).alias("severe"))


# Jobs over a landing folder -------------------------------------------------


def cancellation_matrix_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return reason_carrier_matrix(FlightLayers(spark, source_dir).fact_flights)


def origin_hour_departures_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return origin_hour_departures(FlightLayers(spark, source_dir).fact_flights)


def flights_by_airport_job(spark: SparkSession, source_dir: str, role: str = "origin") -> DataFrame:
    layers = FlightLayers(spark, source_dir)
    return flights_by_airport(layers.fact_flights, layers.dim_airport, role)


def route_filter_job(spark: SparkSession, source_dir: str, origin: str | None = None,
                     dest: str | None = None, min_flights: int = 100) -> DataFrame:
    return route_filter(FlightLayers(spark, source_dir).route_performance, origin, dest, min_flights)


def worst_routes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return worst_routes_top25(route_filter(FlightLayers(spark, source_dir).route_performance))


def busiest_routes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return busiest_routes_banded(route_filter(FlightLayers(spark, source_dir).route_performance))


def carrier_ranking_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return carrier_ranking(FlightLayers(spark, source_dir).operational_kpis)


def daily_causes_long_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return daily_causes_long(FlightLayers(spark, source_dir).delay_trends)


def airport_endpoints_job(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = FlightLayers(spark, source_dir)
    return airport_endpoints(layers.stage_flights, layers.stage_airports)


def flights_with_weather_job(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = FlightLayers(spark, source_dir)
    return flights_with_weather(layers.fact_flights, layers.stage_weather)


def carrier_month_measures_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return measures_by_carrier_month(FlightLayers(spark, source_dir).fact_flights)


def network_overview_job(spark: SparkSession, source_dir: str, weighting: str = "total") -> DataFrame:
    return network_overview(FlightLayers(spark, source_dir).operational_kpis, weighting)


def cause_totals_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cause_totals(FlightLayers(spark, source_dir).fact_flight_delays)


def cancellation_reason_shares_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return cancellation_reason_shares(FlightLayers(spark, source_dir).cancellations)


def delay_bucket_counts_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return delay_bucket_counts(FlightLayers(spark, source_dir).fact_flights)


def route_distances_job(spark: SparkSession, source_dir: str) -> DataFrame:
    layers = FlightLayers(spark, source_dir)
    return route_distances(layers.stage_flights, layers.stage_airports)


def weather_classes_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return weather_classes(FlightLayers(spark, source_dir).stage_weather)
