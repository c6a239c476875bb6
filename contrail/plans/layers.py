"""Lazy access to every layer built from one landing area.

``FlightLayers`` reads the raw tables of a folder and exposes the staged,
star and mart DataFrames built from them. Nothing runs until an action;
each property is built once per object so a job that needs the fact twice
plans it from one definition.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from contrail.plans import marts, staging, star
from contrail.session import new_run_folder
from contrail.sources.tables import RawLayer, newest_load
from contrail.operators.storage import Warehouse


class FlightLayers:
    def __init__(self, spark: SparkSession, source_dir: str | None = None, warehouse: Warehouse | None = None,
                 raw: RawLayer | None = None):
        self.spark = spark
        self.source_dir = source_dir
        self._warehouse = warehouse
        if raw is not None:  # takes the place of the tables in source_dir
            self.__dict__["raw"] = raw

    @property
    def warehouse(self) -> Warehouse:
        if self._warehouse is None:
            self._warehouse = Warehouse(self.spark, new_run_folder(self.spark, "warehouse"))
        return self._warehouse

    @cached_property
    def raw(self) -> RawLayer:
        return RawLayer.read(self.spark, self.source_dir)

    @cached_property
    def current_carriers_raw(self) -> DataFrame:
        return newest_load(self.raw.carriers)

    @cached_property
    def stage_airports(self) -> DataFrame:
        return staging.stage_airports(self.raw.airports)

    @cached_property
    def stage_carriers(self) -> DataFrame:
        return staging.stage_carriers(self.raw.carriers)

    @cached_property
    def stage_weather(self) -> DataFrame:
        return staging.stage_weather(self.raw.weather)

    @cached_property
    def stage_flights(self) -> DataFrame:
        return staging.stage_flights(self.raw.flights, self.stage_airports)

    @cached_property
    def dim_airline(self) -> DataFrame:
        return star.dim_airline(self.stage_carriers)

    @cached_property
    def dim_airport(self) -> DataFrame:
        return star.dim_airport(self.stage_airports)

    @cached_property
    def dim_date(self) -> DataFrame:
        # The fact holds exactly the staged flights, and is the layer most often persisted.
        return star.dim_date(self.fact_flights)

    @cached_property
    def fact_flights(self) -> DataFrame:
        return star.fact_flights(self.stage_flights)

    @cached_property
    def fact_flight_delays(self) -> DataFrame:
        return star.fact_flight_delays(self.fact_flights)

    @cached_property
    def operational_kpis(self) -> DataFrame:
        return marts.operational_kpis(self.fact_flights, self.dim_airline)

    @cached_property
    def route_performance(self) -> DataFrame:
        return marts.route_performance(self.fact_flights)

    @cached_property
    def delay_trends(self) -> DataFrame:
        return marts.delay_trends(self.fact_flights, self.dim_date)

    @cached_property
    def cancellations(self) -> DataFrame:
        return marts.cancellations_by_reason_carrier(self.fact_flights, self.dim_airline)

    @cached_property
    def daily_ops_summary(self) -> DataFrame:
        return marts.daily_ops_summary(self.fact_flights)

    def persist_work(self, name: str) -> DataFrame:
        """Write layer ``name`` as an intermediate table and use it from then on.

        Used before a layer feeds several jobs (size checks, branches), so its
        lineage runs once instead of once per consumer.
        """
        df = getattr(self, name)
        written = self.warehouse.write(df, f"_work/{name}").select(*df.columns)
        self.__dict__[name] = written
        return written

    def materialize(self, name: str, **write_options) -> DataFrame:
        """Write layer ``name`` to the warehouse, and use the written copy from then on."""
        df = getattr(self, name)
        written = self.warehouse.write(df, name, **write_options).select(*df.columns)
        self.__dict__[name] = written
        return written
