"""Reading the published tables back, with or without a warehouse at hand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.joins import bounded_broadcast
from contrail.operators.storage import Warehouse
from contrail.plans.layers import FlightLayers
from contrail.plans.operations import PUBLIC, public_extract
from contrail.session import new_run_folder


class NothingPublished(RuntimeError):
    pass


def published_tables(warehouse: Warehouse | None, extract: Warehouse | None) -> tuple[str, dict[str, DataFrame]]:
    """The six public tables, all from the warehouse or, if it lacks any of them, all from the extract; and which it was."""
    for source, place in (("warehouse", warehouse), ("extract", extract)):
        if place is not None and all(place.exists(table) for table in PUBLIC):
            return source, {table: place.read(table) for table in PUBLIC}
    raise NothingPublished(f"neither a warehouse nor an extract has the tables {', '.join(PUBLIC)}")


def routes_with_places(source: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Every published route with city and region of both ends, NULL for an airport that isn't listed."""
    routes = tables["route_performance"]
    for end in ("origin", "dest"):
        places = tables["dim_airport"].select(
            F.col("airport_code").alias(f"{end}_airport"), F.col("city").alias(f"{end}_city"), F.col("region").alias(f"{end}_region"))
        routes = routes.join(bounded_broadcast(places), f"{end}_airport", "left")
    return routes.select(
        "origin_airport", "dest_airport", "origin_city", "origin_region", "dest_city", "dest_region", "total_flights", "on_time_pct",
        "avg_arr_delay_min", F.lit(source).alias("source"))


def routes_from_extract_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the extract, then list its routes from the published files alone."""
    target = Warehouse(spark, new_run_folder(spark, "extract"))
    public_extract(spark, FlightLayers(spark, source_dir), target)
    return routes_with_places(*published_tables(None, Warehouse(spark, target.path("public"))))
