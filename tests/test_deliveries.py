"""Delivered CSV files, the batch from monthly files and the published extract, against plain Python over the same input."""

import csv
import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from contrail.operators.kept_tables import KeptTables
from contrail.operators.storage import Warehouse
from contrail.plans import deliveries, extract, file_batch
from contrail.sources.tables import read_table

# Made-up names that are hard to carry through CSV.
HARD = ['Plain', ' outer blanks ', '   ', 'comma, "quoted"', 'line\nbreak', 'old\r\nbreak', 'back\\slash"', 'Ωmega é', '#x', "''"]


def write_delivery(folder, names, leave_out=()):
    rows = {
        "flights": ([], []), "weather": ([], []),
        "carriers": (["founded_year", "carrier_code", "carrier_name", "is_low_cost", "fleet_size"], [[1990, f"C{i}", n, i % 2 == 0, ""] for i, n in enumerate(names)]),
        "airports": ([], []),
    }
    folder.mkdir(exist_ok=True)
    for table, (header, lines) in rows.items():
        if table not in leave_out:
            with open(folder / f"{table}.csv", "w", newline="", encoding="utf-8") as out:
                writer = csv.writer(out, lineterminator="\n")
                writer.writerow(header or [c.split()[0] for c in deliveries.DELIVERED[table].split(", ")])
                writer.writerows(lines)


def test_delivered_text_comes_back_as_written_and_a_missing_file_changes_nothing(spark, tmp_path):
    location = f"{tmp_path}/kept"
    kept = KeptTables(spark, location)
    write_delivery(tmp_path / "one", HARD + [""])
    for _ in range(2):
        deliveries.land_csv_delivery(spark, f"{tmp_path}/one", location)
        got = kept.read("carriers").orderBy(F.length("carrier_code"), "carrier_code").collect()
        assert [r["carrier_name"] for r in got] == HARD + [None]
        assert (got[1]["is_low_cost"], got[1]["fleet_size"], got[1]["founded_year"], got[1]["_source_file"]) == (False, None, 1990, "carriers.csv")
    audit = kept.read("ingestion_audit").where("target_table = 'carriers'").collect()
    assert [(r["rows_extracted"], r["rows_loaded"], r["status"]) for r in audit] == [(len(HARD) + 1,) * 2 + ("OK",)] * 2

    before = kept.newest()
    write_delivery(tmp_path / "two", ["Other"], leave_out=["weather"])
    with pytest.raises(deliveries.MissingDelivery):
        deliveries.land_csv_delivery(spark, f"{tmp_path}/two", location)
    assert kept.newest() == before


def number(text):
    value = float(text)
    assert abs(value) < float("inf")
    return value


def flights_in_files(lines):
    """Each flight's last accepted line, as a dict by column name."""
    numbers = [c for c, (_, kind) in file_batch.ingest.LONG_LAYOUT.items() if kind in ("int", "num", "hhmm")]
    headers, found = {}, {}
    for path, _, line in sorted(lines):
        fields = next(csv.reader([line]), [])
        if path not in headers:
            headers[path] = fields
        elif fields and len(fields) == len(headers[path]):
            row = defaultdict(lambda: None, {k: v or None for k, v in zip(headers[path], fields)})
            try:
                row.update({c: number(row[c]) for c in numbers if row[c] is not None})
                if row["FlightDate"]:
                    dt.date.fromisoformat(row["FlightDate"])
            except (ValueError, AssertionError):
                continue
            key = ("FlightDate", "Reporting_Airline", "Flight_Number_Reporting_Airline", "Origin", "CRSDepTime", "Tail_Number")
            found[tuple(row[k] for k in key)] = row
    return found.values()


def test_monthly_files_give_the_scorecard_of_their_flights(spark, sf_small, tmp_path):
    given = read_table(spark, sf_small, "ontime_files").where("file_path LIKE '%inbox/ontime/%'")
    lines = [tuple(r) for r in given.select("file_path", "line_no", "line").collect()]
    expected = defaultdict(lambda: [0, 0, 0, 0])
    for row in flights_in_files(lines):
        if row["Reporting_Airline"] and row["Origin"] and row["Dest"]:
            sums = expected[row["Reporting_Airline"].strip().upper()]
            causes = sum(row[c] or 0 for c in ("CarrierDelay", "WeatherDelay", "NASDelay", "SecurityDelay", "LateAircraftDelay"))
            for i, value in enumerate((1, row["Cancelled"] == 1, row["Diverted"] == 1, causes)):
                sums[i] += value

    airports = file_batch.stage_airports(read_table(spark, sf_small, "airport_master"))
    carriers = file_batch.newest_load(read_table(spark, sf_small, "carrier_master"))
    location = f"{tmp_path}/batch"
    for _ in range(2):  # repeating the batch changes nothing
        got = file_batch.monthly_files_batch(spark, given, airports, carriers, location).collect()
        assert {r["carrier_code"]: [r["total_flights"], r["cancelled_flights"], r["diverted_flights"], r["total_delay_minutes"]] for r in got} == dict(expected)
    kept = KeptTables(spark, location)
    balance = kept.read("reconciliation").first()
    assert balance["delivered_lines"] == balance["rejected_lines"] + balance["repeated_lines"] + balance["raw_rows"]
    assert balance["rejected_lines"] > 0 and balance["repeated_lines"] > 0 and kept.read("check_report").count() == 18
    assert kept.read("rejected_lines").agg(F.sum("rejected_lines")).first()[0] == balance["rejected_lines"]


def test_public_tables_come_from_one_place(spark, tmp_path):
    warehouse, published = Warehouse(spark, f"{tmp_path}/warehouse"), Warehouse(spark, f"{tmp_path}/public")
    with pytest.raises(extract.NothingPublished):
        extract.published_tables(warehouse, published)
    for number, table in enumerate(extract.PUBLIC):
        published.write(spark.range(1), table)
        if number:
            warehouse.write(spark.range(2), table)
    source, tables = extract.published_tables(warehouse, published)
    assert source == "extract" and all(t.count() == 1 for t in tables.values())
    warehouse.write(spark.range(2), extract.PUBLIC[0])
    source, tables = extract.published_tables(warehouse, published)
    assert source == "warehouse" and all(t.count() == 2 for t in tables.values())
