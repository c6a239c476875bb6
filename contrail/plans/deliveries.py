"""Contract tables delivered as CSV files: every value is read as it was written, and all four tables land or none."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from contrail.operators.kept_tables import KeptTables
from contrail.operators.storage import Warehouse
from contrail.plans.ingest import AUDIT_SCHEMA, MissingRequiredColumns, batch_id_of, with_lineage

#: Columns of each delivered table; its file is the table's name with `.csv`.
DELIVERED = {
    "flights": (
        "flight_id long, flight_date date, carrier_code string, flight_number int, tail_number string, origin string, dest string, "
        "scheduled_departure_min int, distance_miles double, scheduled_air_time_min int, dep_delay_min int, arr_delay_min int, "
        "cancelled int, cancellation_code string, diverted int, carrier_delay_min int, weather_delay_min int, nas_delay_min int, "
        "security_delay_min int, late_aircraft_delay_min int"
    ),
    "airports": (
        "airport_code string, airport_name string, city string, state string, latitude double, longitude double, tz_offset int, hub_weight int"
    ),
    "carriers": "carrier_code string, carrier_name string, is_low_cost boolean, fleet_size int, founded_year int",
    "weather": (
        "weather_date date, airport_code string, temperature_f double, precipitation_in double, wind_speed_mph double, "
        "visibility_mi double, conditions string, is_severe int"
    ),
}


class MissingDelivery(RuntimeError):
    pass


def read_delivered_csv(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """A CSV file, or a folder of its parts, with `columns` found by header name and typed.

    Quoted text may hold commas, quotes and line breaks, and keeps outer blanks. An empty field is NULL. A value
    that doesn't fit its type is an error in Spark's ANSI mode, which is the default. Since a line break may be part
    of a value, a file is read by one task; large deliveries should come in several parts.
    """
    text = (
        spark.read.option("header", True).option("multiLine", True).option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path)
    )
    wanted = StructType.fromDDL(columns)
    missing = [name for name in wanted.names if name not in text.columns]
    if missing:
        raise MissingRequiredColumns(f"{path} has no column {', '.join(missing)}")
    return text.select(*[F.when(F.col(f.name) != "", F.col(f.name)).cast(f.dataType).alias(f.name) for f in wanted])


def land_csv_delivery(spark: SparkSession, folder: str, location: str, loaded_at: dt.datetime | None = None) -> DataFrame:
    """Replace the raw tables kept at `location` by the four files in `folder`, and return the landed flights.

    The tables and their audit rows are published together. If a file or a column is missing, or a value can't be
    read, the load fails and readers keep seeing the earlier tables. Landing the same delivery again leaves one copy
    of its rows; audit rows add up.
    """
    delivery = Warehouse(spark, folder)
    missing = [f"{table}.csv" for table in DELIVERED if not delivery.exists(f"{table}.csv")]
    if missing:
        raise MissingDelivery(f"{folder} has no {', '.join(missing)}")
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    audit, landed = [], {}
    with KeptTables(spark, location).change() as change:
        for table, columns in DELIVERED.items():
            file = f"{table}.csv"
            rows = read_delivered_csv(spark, delivery.path(file), columns)
            landed[table] = change.replace(with_lineage(rows, loaded_at, file), table)
            extracted, loaded = rows.count(), landed[table].count()
            status = "OK" if extracted == loaded else "ROW_COUNT_MISMATCH"
            audit.append((batch_id_of(loaded_at), file, table, extracted, loaded, loaded_at, status))
        change.append(spark.createDataFrame(audit, AUDIT_SCHEMA).coalesce(1), "ingestion_audit")
    return landed["flights"]
