"""Land monthly flight files (long 23-column and short 11-column layouts) in the raw contract.

Files are read by header names, so column order may differ per file and an
optional column may be absent (it lands as NULL). A data line is accepted
when it has as many fields as its header and every used field that is
present parses to its type; other lines are rejected and counted per file.
Airports and carriers seen in accepted rows are derived and enriched from
caller-supplied lookups. Every landed table carries the load lineage.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from contrail.functions.columns import hhmm_to_minutes
from contrail.operators.joins import bounded_broadcast
from contrail.operators.storage import Warehouse
from contrail.plans.staging import CAUSE_COLUMNS
from contrail.session import new_run_folder
from contrail.sources import delimited as dl
from contrail.sources.tables import RAW_FILES, newest_load, read_table

SHORT_FOLDER = "inbox/short/"
LONG_FOLDER = "inbox/ontime/"

# Long layout: source column -> (raw column, kind). Kinds: date, text, int, num, hhmm.
LONG_LAYOUT = {
    "FlightDate": ("flight_date", "date"),
    "Reporting_Airline": ("carrier_code", "text"),
    "Flight_Number_Reporting_Airline": ("flight_number", "int"),
    "Tail_Number": ("tail_number", "text"),
    "Origin": ("origin", "text"),
    "OriginCityName": ("origin_city_name", "text"),
    "OriginState": ("origin_state", "text"),
    "Dest": ("dest", "text"),
    "DestCityName": ("dest_city_name", "text"),
    "DestState": ("dest_state", "text"),
    "CRSDepTime": ("scheduled_departure_min", "hhmm"),
    "CRSElapsedTime": ("scheduled_air_time_min", "int"),
    "DepDelay": ("dep_delay_min", "int"),
    "ArrDelay": ("arr_delay_min", "int"),
    "Cancelled": ("cancelled", "int"),
    "CancellationCode": ("cancellation_code", "text"),
    "Diverted": ("diverted", "int"),
    "Distance": ("distance_miles", "num"),
    "CarrierDelay": ("carrier_delay_min", "int"),
    "WeatherDelay": ("weather_delay_min", "int"),
    "NASDelay": ("nas_delay_min", "int"),
    "SecurityDelay": ("security_delay_min", "int"),
    "LateAircraftDelay": ("late_aircraft_delay_min", "int"),
}
LONG_REQUIRED = [
    "FlightDate", "Reporting_Airline", "Flight_Number_Reporting_Airline", "Origin", "Dest",
    "CRSDepTime", "Distance", "Cancelled", "Diverted",
]

SHORT_LAYOUT = {
    "FL_DATE": ("flight_date", "date"),
    "OP_CARRIER": ("carrier_code", "text"),
    "OP_CARRIER_FL_NUM": ("flight_number", "int"),
    "ORIGIN": ("origin", "text"),
    "DEST": ("dest", "text"),
    "CRS_DEP_TIME": ("scheduled_departure_min", "hhmm"),
    "DEP_DELAY": ("dep_delay_min", "int"),
    "ARR_DELAY": ("arr_delay_min", "int"),
    "CANCELLED": ("cancelled", "int"),
    "DIVERTED": ("diverted", "int"),
    "DISTANCE": ("distance_miles", "num"),
}
SHORT_REQUIRED = [c for c in SHORT_LAYOUT if c not in ("DEP_DELAY", "ARR_DELAY")]

RAW_FLIGHT_COLUMNS = [
    "flight_id", "flight_date", "carrier_code", "flight_number", "tail_number", "origin", "dest",
    "scheduled_departure_min", "distance_miles", "scheduled_air_time_min", "dep_delay_min",
    "arr_delay_min", "cancelled", "cancellation_code", "diverted", *CAUSE_COLUMNS,
]


@dataclass(frozen=True)
class Layout:
    name: str
    folder: str
    columns: dict
    required: list
    source_prefix: str


LONG = Layout("ontime", LONG_FOLDER, LONG_LAYOUT, LONG_REQUIRED, "bts/")
SHORT = Layout("short", SHORT_FOLDER, SHORT_LAYOUT, SHORT_REQUIRED, "kaggle/")


def layout_of(path: Column) -> Column:
    return F.when(path.contains(SHORT_FOLDER), F.lit("short")).otherwise(F.lit("ontime"))


def _typed(raw: Column, kind: str) -> tuple[Column, Column]:
    """(typed value, parse failure flag) of one text field."""
    if kind == "text":
        return raw, F.lit(False)
    if kind == "date":
        value = F.to_date(F.try_to_timestamp(raw, F.lit("yyyy-MM-dd")))
    else:
        num = raw.try_cast("double")
        num = F.when(F.abs(num) < float("inf"), num)  # NaN orders above infinity
        if kind == "num":
            value = num
        elif kind == "int":
            value = F.round(num, 0).try_cast("int")
        else:
            value = hhmm_to_minutes(F.round(num, 0).try_cast("int"))
    bad = raw.isNotNull() & value.isNull()
    return value, bad


def parse_layout(lines: DataFrame, layout: Layout) -> DataFrame:
    """Every non-empty data line of the layout's files, typed, with an ``accepted`` flag.

    Columns: file_path, line_no, the layout's raw columns (source names mapped),
    and ``accepted``.
    """
    parsed = dl.data_lines(lines.where(layout_of(F.col("file_path")) == layout.name))
    values = [_typed(dl.field(source), kind)[0].alias(target) for source, (target, kind) in layout.columns.items()]
    return parsed.select("file_path", "line_no", *values, acceptance(layout).alias("accepted"))


def acceptance(layout: Layout) -> Column:
    """A parsed line is accepted when its field count matches and every present typed field parses."""
    any_bad = F.lit(False)
    for source, (_, kind) in layout.columns.items():
        any_bad = any_bad | _typed(dl.field(source), kind)[1]
    return F.col("field_count_ok") & ~any_bad


def source_values(lines: DataFrame, layout: Layout) -> DataFrame:
    """Accepted lines of the layout with fields under their source names, as text."""
    parsed = dl.data_lines(lines.where(layout_of(F.col("file_path")) == layout.name))
    cols = [dl.field(source).alias(source) for source in layout.columns]
    return parsed.where(acceptance(layout)).select("file_path", *cols)


def flight_key_id(*parts: Column) -> Column:
    """Non-negative 60-bit id from the pipe-joined parts (NULL as ''): first 15 hex digits of MD5."""
    text = F.concat_ws("|", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")


def to_raw_flights(accepted: DataFrame, layout: Layout) -> DataFrame:
    """Map accepted typed lines to the raw flight contract."""
    cols = set(accepted.columns)

    def col_or_null(name: str, dtype: str) -> Column:
        return F.col(name) if name in cols else F.lit(None).cast(dtype)

    tail = col_or_null("tail_number", "string")
    tail = F.when(F.trim(tail) == "", F.lit(None).cast("string")).otherwise(tail)
    key_parts = [F.col("flight_date"), F.col("carrier_code"), F.col("flight_number"), F.col("origin"),
                 F.col("scheduled_departure_min")]
    if layout is LONG:
        key_parts.append(tail)
    causes = [
        F.coalesce(col_or_null(c, "int"), F.lit(0)).alias(c) for c in CAUSE_COLUMNS
    ] if layout is LONG else [F.lit(0).alias(c) for c in CAUSE_COLUMNS]
    return accepted.select(
        flight_key_id(*key_parts).alias("flight_id"),
        "flight_date",
        "carrier_code",
        "flight_number",
        tail.alias("tail_number"),
        "origin",
        "dest",
        "scheduled_departure_min",
        "distance_miles",
        col_or_null("scheduled_air_time_min", "int").alias("scheduled_air_time_min"),
        "dep_delay_min",
        "arr_delay_min",
        "cancelled",
        F.coalesce(col_or_null("cancellation_code", "string"), F.lit("")).alias("cancellation_code"),
        "diverted",
        *causes,
        F.concat(F.lit(layout.source_prefix), dl.base_name(F.col("file_path"))).alias("_source_file"),
    )


AIRPORT_COLUMNS = ["airport_code", "airport_name", "city", "state", "latitude", "longitude", "tz_offset", "hub_weight"]


def derive_airports(accepted: DataFrame, lookup: DataFrame, with_places: bool) -> DataFrame:
    """Airports seen at either end of accepted rows, enriched from ``lookup`` (a staged airport list).

    With ``with_places`` the city is the smallest text before the first comma
    of the airport's city names (the code if none) and the state the smallest
    state ('' if none); otherwise both are ''.
    """
    if with_places:
        ends = accepted.select(
            F.explode(F.array(
                F.struct(F.col("origin").alias("code"), F.col("origin_city_name").alias("city"), F.col("origin_state").alias("state")),
                F.struct(F.col("dest").alias("code"), F.col("dest_city_name").alias("city"), F.col("dest_state").alias("state")),
            )).alias("e")
        ).select("e.*")
        seen = ends.where(F.col("code").isNotNull()).groupBy("code").agg(
            F.min(F.split_part(F.col("city"), F.lit(","), F.lit(1))).alias("city"),
            F.min("state").alias("state"),
        ).select(
            "code",
            F.coalesce(F.col("city"), F.col("code")).alias("city"),
            F.coalesce(F.col("state"), F.lit("")).alias("state"),
        )
    else:
        ends = accepted.select(F.explode(F.array(F.col("origin"), F.col("dest"))).alias("code"))
        seen = ends.where(F.col("code").isNotNull()).distinct().select("code", F.lit("").alias("city"), F.lit("").alias("state"))
    ref = bounded_broadcast(lookup.select(
        F.col("airport_code").alias("_lc"), F.col("airport_name").alias("_ln"), F.col("latitude").alias("_lat"),
        F.col("longitude").alias("_lon"), F.col("tz_offset").alias("_tz"), F.col("hub_weight").alias("_hub"),
    ))
    joined = seen.join(ref, F.col("code") == F.col("_lc"), "left")
    known = F.col("_lc").isNotNull()
    return joined.select(
        F.col("code").alias("airport_code"),
        F.when(known, F.col("_ln")).otherwise(F.concat(F.col("code"), F.lit(" Airport"))).alias("airport_name"),
        "city",
        "state",
        F.when(known, F.col("_lat")).cast("double").alias("latitude"),
        F.when(known, F.col("_lon")).cast("double").alias("longitude"),
        F.when(known, F.col("_tz")).otherwise(F.lit(-6)).cast("int").alias("tz_offset"),
        F.when(known, F.col("_hub")).otherwise(F.lit(1)).cast("int").alias("hub_weight"),
    )


CARRIER_COLUMNS = ["carrier_code", "carrier_name", "is_low_cost", "fleet_size", "founded_year"]


def derive_carriers(carrier_codes: DataFrame, lookup: DataFrame) -> DataFrame:
    """Distinct carrier codes enriched from ``lookup`` (the newest carrier load), compared exactly."""
    seen = carrier_codes.where(F.col("carrier_code").isNotNull()).select("carrier_code").distinct()
    ref = bounded_broadcast(lookup.select(
        F.col("carrier_code").alias("_cc"), F.col("carrier_name").alias("_cn"), F.col("is_low_cost").alias("_lc"),
        F.col("fleet_size").alias("_fs"), F.col("founded_year").alias("_fy"),
    ).dropDuplicates(["_cc"]))
    joined = seen.join(ref, F.col("carrier_code") == F.col("_cc"), "left")
    known = F.col("_cc").isNotNull()
    return joined.select(
        "carrier_code",
        F.when(known, F.col("_cn")).otherwise(F.concat(F.lit("Carrier "), F.col("carrier_code"))).alias("carrier_name"),
        F.when(known, F.col("_lc")).otherwise(F.lit(False)).cast("boolean").alias("is_low_cost"),
        F.when(known, F.col("_fs")).otherwise(F.lit(0)).cast("int").alias("fleet_size"),
        F.when(known, F.col("_fy")).otherwise(F.lit(0)).cast("int").alias("founded_year"),
    )


WEATHER_SCHEMA = T.StructType([
    T.StructField("weather_date", T.DateType()),
    T.StructField("airport_code", T.StringType()),
    T.StructField("temperature_f", T.DoubleType()),
    T.StructField("precipitation_in", T.DoubleType()),
    T.StructField("wind_speed_mph", T.DoubleType()),
    T.StructField("visibility_mi", T.DoubleType()),
    T.StructField("conditions", T.StringType()),
    T.StructField("is_severe", T.IntegerType()),
])

AUDIT_SCHEMA = T.StructType([
    T.StructField("batch_id", T.StringType()),
    T.StructField("source_file", T.StringType()),
    T.StructField("target_table", T.StringType()),
    T.StructField("rows_extracted", T.LongType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("status", T.StringType()),
])


def batch_id_of(loaded_at: dt.datetime) -> str:
    return "batch_" + loaded_at.astimezone(dt.timezone.utc).strftime("%Y%m%d_%H%M%S")


def with_lineage(df: DataFrame, loaded_at: dt.datetime, source_file: str | Column | None) -> DataFrame:
    src = source_file if isinstance(source_file, Column) else F.lit(source_file)
    out = df
    if source_file is not None or "_source_file" not in df.columns:
        out = out.withColumn("_source_file", src.cast("string"))
    return out.withColumn("_loaded_at", F.lit(loaded_at).cast("timestamp")).withColumn(
        "_batch_id", F.lit(batch_id_of(loaded_at))
    ).select(*[c for c in df.columns if c not in ("_source_file", "_loaded_at", "_batch_id")],
             "_loaded_at", "_source_file", "_batch_id")


class MissingRequiredColumns(RuntimeError):
    pass


@dataclass
class IngestResult:
    flights: DataFrame
    airports: DataFrame
    carriers: DataFrame
    rejected: DataFrame
    audit: DataFrame


def check_required(lines: DataFrame, layout: Layout) -> None:
    """Fail the load when a required column is absent from every file of the layout."""
    headers = dl.file_headers(lines.where(layout_of(F.col("file_path")) == layout.name))
    present = headers.select(F.explode("header").alias("c")).where(F.col("c").isin(layout.required)).distinct()
    found = {r["c"] for r in present.collect()}
    missing = [c for c in layout.required if c not in found]
    if missing:
        raise MissingRequiredColumns(f"{layout.name}: required columns absent from every file: {missing}")


def ingest_layout(
    spark: SparkSession,
    lines: DataFrame,
    layout: Layout,
    airport_lookup: DataFrame,
    carrier_lookup: DataFrame,
    warehouse: Warehouse,
    loaded_at: dt.datetime,
) -> IngestResult:
    """Land one layout's files: raw flights, derived airports and carriers, empty weather, audit."""
    check_required(lines, layout)
    parsed = parse_layout(lines, layout)
    staged = warehouse.write(parsed, f"_parsed_{layout.name}")
    accepted = staged.where("accepted")
    rejected = staged.where(~F.col("accepted")).groupBy("file_path").agg(F.count(F.lit(1)).alias("rejected_lines"))
    rejected = warehouse.write(rejected, f"raw_{layout.name}/_rejected_lines")

    flights = with_lineage(to_raw_flights(accepted, layout), loaded_at, None)
    airports = with_lineage(derive_airports(accepted, airport_lookup, with_places=layout is LONG), loaded_at, "derived")
    carriers = with_lineage(derive_carriers(accepted, carrier_lookup), loaded_at, "derived")
    weather = with_lineage(spark.createDataFrame([], WEATHER_SCHEMA), loaded_at, "none")

    base = f"raw_{layout.name}"
    # Extracted counts come from the derivations, loaded counts from what landed.
    sources = {"flights": flights, "airports": airports, "carriers": carriers, "weather": weather}
    written = {table: warehouse.write(df, f"{base}/{table}") for table, df in sources.items()}
    extracted = {table: (df.count() if table != "weather" else 0) for table, df in sources.items()}
    flights_w, airports_w, carriers_w = written["flights"], written["airports"], written["carriers"]
    loaded = {table: df.count() for table, df in written.items()}
    batch = batch_id_of(loaded_at)
    rows = [
        (batch, layout.folder if t == "flights" else "derived", t, extracted[t], loaded[t], loaded_at,
         "OK" if extracted[t] == loaded[t] else "ROW_COUNT_MISMATCH")
        for t in ("flights", "airports", "carriers", "weather")
    ]
    audit = warehouse.write(spark.createDataFrame(rows, AUDIT_SCHEMA), f"{base}/_ingestion_audit", mode="append")
    return IngestResult(flights_w, airports_w, carriers_w, rejected, audit)


def _lookups(spark: SparkSession, source_dir: str) -> tuple[DataFrame, DataFrame]:
    from contrail.plans.staging import stage_airports

    airports = stage_airports(read_table(spark, source_dir, "airport_master"))
    carriers = newest_load(read_table(spark, source_dir, "carrier_master"))
    return airports, carriers


def run_ingest(spark: SparkSession, source_dir: str, layout: Layout, loaded_at: dt.datetime | None = None,
               warehouse: Warehouse | None = None) -> IngestResult:
    lines = read_table(spark, source_dir, RAW_FILES)
    airports, carriers = _lookups(spark, source_dir)
    warehouse = warehouse or Warehouse(spark, new_run_folder(spark, f"ingest-{layout.name}"))
    loaded_at = loaded_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    return ingest_layout(spark, lines, layout, airports, carriers, warehouse, loaded_at)


# Jobs -----------------------------------------------------------------------


def _flight_output(result: IngestResult) -> DataFrame:
    return result.flights.select(*RAW_FLIGHT_COLUMNS, "_source_file")


def ingest_ontime_files_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _flight_output(run_ingest(spark, source_dir, LONG))


def ingest_short_files_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return _flight_output(run_ingest(spark, source_dir, SHORT))


def airports_from_ontime_files_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_ingest(spark, source_dir, LONG).airports.select(*AIRPORT_COLUMNS)


def airports_from_short_files_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_ingest(spark, source_dir, SHORT).airports.select(*AIRPORT_COLUMNS)


def carriers_of_both_layouts(spark: SparkSession, source_dir: str, long_rows: DataFrame) -> DataFrame:
    """Carriers in ``long_rows`` and in accepted rows of the short layout, enriched from the newest carrier load."""
    _, carriers = _lookups(spark, source_dir)
    short_rows = parse_layout(read_table(spark, source_dir, RAW_FILES), SHORT).where("accepted")
    return derive_carriers(long_rows.select("carrier_code").unionByName(short_rows.select("carrier_code")), carriers)


def carriers_from_files_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """Carriers seen in accepted rows of both layouts, enriched from the newest carrier load."""
    long_rows = parse_layout(read_table(spark, source_dir, RAW_FILES), LONG).where("accepted")
    return carriers_of_both_layouts(spark, source_dir, long_rows)


def ingestion_audit_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return run_ingest(spark, source_dir, LONG).audit


def file_schema_check(lines: DataFrame) -> DataFrame:
    """Per file and required column absent from its header."""
    headers = dl.file_headers(lines).withColumn("layout", layout_of(F.col("file_path")))
    required = F.when(F.col("layout") == "short", F.array(*[F.lit(c) for c in SHORT_REQUIRED])).otherwise(
        F.array(*[F.lit(c) for c in LONG_REQUIRED])
    )
    return headers.select("file_path", "layout", F.array_except(required, F.col("header")).alias("missing")).select(
        "file_path", "layout", F.explode("missing").alias("missing_column")
    )


def file_schema_check_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return file_schema_check(read_table(spark, source_dir, RAW_FILES))


def file_line_recount(lines: DataFrame) -> DataFrame:
    """Per delivered file: independent line count vs rows landed from it."""
    in_scope = lines.where(F.col("file_path").contains(LONG_FOLDER) | F.col("file_path").contains(SHORT_FOLDER))
    counted = in_scope.groupBy("file_path").agg(
        (F.count_if(F.col("line") != "") - 1).cast("long").alias("file_lines")
    )
    landed = parse_layout(in_scope, LONG).unionByName(parse_layout(in_scope, SHORT), allowMissingColumns=True)
    landed = landed.where("accepted").groupBy("file_path").agg(F.count(F.lit(1)).alias("landed_rows"))
    joined = counted.join(landed, "file_path", "left")
    landed_rows = F.coalesce("landed_rows", F.lit(0)).cast("long")
    return joined.select(
        "file_path", "file_lines", landed_rows.alias("landed_rows"),
        (F.col("file_lines") - landed_rows).alias("rejected_lines"),
        ((F.col("file_lines") - landed_rows) == 0).alias("matches"),
    )


def file_line_recount_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return file_line_recount(read_table(spark, source_dir, RAW_FILES))
