"""Keep staged flights current from the raw flight feed read as a stream.

The feed lands one folder per load. A file-source stream reads it in
micro-batches; ``foreachBatch`` keeps each flight's newest version of the
batch and writes it as that batch's change set (a folder named by batch id,
overwritten on replay, so a batch applied twice still counts once). The
current table is the newest version per flight over all change sets,
compacted into a keyed table and cleaned exactly like staging. Progress is
saved in the stream checkpoint, so a stopped stream resumes where it ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.dedup import latest_by_key
from contrail.operators.joins import key_set, semi_join_known
from contrail.operators.storage import Warehouse
from contrail.plans.staging import clean_flight_columns, stage_airports
from contrail.session import new_run_folder
from contrail.sources.tables import RAW_AIRPORTS, RAW_FLIGHTS, read_table

STREAM_COLUMNS = [
    "flight_id", "flight_date", "carrier_code", "origin_airport", "dest_airport", "dep_delay_min", "arr_delay_min",
    "is_cancelled", "is_diverted", "delay_bucket", "version_loaded_at",
]


def land_feed_by_load(raw_flights: DataFrame, landing: str, loads: list | None = None) -> None:
    """Append the feed's rows (optionally only some loads) as one folder per load."""
    rows = raw_flights if loads is None else raw_flights.where(F.col("_loaded_at").isin(loads))
    rows.repartition("_batch_id").write.mode("append").partitionBy("_batch_id").parquet(landing)


class FeedMaintainer:
    def __init__(self, spark: SparkSession, warehouse: Warehouse, schema, files_per_batch: int = 16):
        self.spark = spark
        self.wh = warehouse
        self.schema = schema
        self.files_per_batch = files_per_batch
        self.changes = warehouse.path("feed_changes")
        self.checkpoint = warehouse.path("_feed_checkpoint")

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        newest = latest_by_key(batch, ["flight_id"])
        newest.write.mode("overwrite").parquet(f"{self.changes}/batch={batch_id}")

    def run_available(self, landing: str) -> None:
        """Process every landed file not yet processed, then stop."""
        stream = (
            self.spark.readStream.schema(self.schema)
            .option("maxFilesPerTrigger", self.files_per_batch)
            .parquet(landing)
        )
        query = (
            stream.writeStream.foreachBatch(self._apply)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def compact(self) -> DataFrame:
        """Fold change sets newer than the last compaction into the keyed table of newest versions.

        Each compaction reads the previous compacted version plus only the new
        change sets and writes a new version folder; a record names the current
        version and the last batch it includes.
        """
        state = self.wh.read_json_record("feed_compaction") or {"upto": -1, "version": 0}
        changes = self.spark.read.parquet(self.changes)
        fresh = changes.where(F.col("batch") > F.lit(state["upto"]))
        upto = fresh.agg(F.max("batch")).collect()[0][0]
        if upto is None:
            return self.wh.read(f"feed_current_raw/v{state['version']}")
        rows = fresh.drop("batch")
        if state["version"] > 0:
            rows = self.wh.read(f"feed_current_raw/v{state['version']}").unionByName(rows)
        version = state["version"] + 1
        compacted = self.wh.write(latest_by_key(rows, ["flight_id"]), f"feed_current_raw/v{version}")
        self.wh.write_json_record("feed_compaction", {"upto": int(upto), "version": version})
        return compacted

    def current(self, airports: DataFrame) -> DataFrame:
        """Newest version per flight (compacted), cleaned and filtered exactly as staging does."""
        compact = self.compact()
        cleaned = clean_flight_columns(compact.withColumnRenamed("_loaded_at", "version_loaded_at"), keep=("version_loaded_at",))
        known = key_set(airports, "airport_code")
        kept = semi_join_known(semi_join_known(cleaned, "origin_airport", known), "dest_airport", known)
        return self.wh.write(kept.select(*STREAM_COLUMNS), "feed_current")


def flight_feed_stream_job(spark: SparkSession, source_dir: str, files_per_batch: int = 16) -> DataFrame:
    """Stream the feed in two sittings (the second resumes from saved progress) and return the current table."""
    raw = read_table(spark, source_dir, RAW_FLIGHTS)
    airports = stage_airports(read_table(spark, source_dir, RAW_AIRPORTS))
    wh = Warehouse(spark, new_run_folder(spark, "feed"))
    landing = wh.path("landing/flights")
    loads = [r[0] for r in raw.select("_loaded_at").distinct().orderBy("_loaded_at").collect()]
    half = len(loads) // 2
    schema = raw.schema
    feed = FeedMaintainer(spark, wh, schema, files_per_batch)
    land_feed_by_load(raw, landing, loads[:half])
    feed.run_available(landing)
    feed.compact()
    land_feed_by_load(raw, landing, loads[half:])
    FeedMaintainer(spark, wh, schema, files_per_batch).run_available(landing)
    return feed.current(airports)
