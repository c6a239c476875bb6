"""Tables kept at a lasting location, where a change of any number of them shows at once or not at all.

New rows always go to new folders. A change ends with one small file that lists the folders of every table,
and the newest such file is what readers see. So a stop at any point leaves the tables as they were, a
reader is never shown half a change, and a later session needs to know the location only. Partitions that
a change leaves alone keep their folders. Folders of older states stay until somebody clears them away.
"""

from __future__ import annotations

import copy
import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class ConcurrentChange(RuntimeError):
    """Another change was published since this one began; its tables are unchanged and it can be repeated."""


class KeptTables:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._fs = self._hadoop.Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def folders(self, path: str) -> list[str]:
        """Names in a folder; none if it doesn't exist."""
        place = self._hadoop.Path(path)
        return sorted(s.getPath().getName() for s in self._fs.listStatus(place)) if self._fs.exists(place) else []

    def newest(self) -> tuple[int, dict]:
        """Number and content of the last published state."""
        states = [name for name in self.folders(f"{self.root}/_states") if name.endswith(".json")]
        if not states:
            return 0, {"tables": {}, "notes": {}}
        text = self.spark.read.text(f"{self.root}/_states/{states[-1]}", wholetext=True).first()["value"]
        return int(states[-1].removesuffix(".json")), json.loads(text)

    def publish(self, number: int, state: dict) -> None:
        draft = self._hadoop.Path(f"{self.root}/_states/{uuid.uuid4().hex}.draft")
        out = self._fs.create(draft)
        out.write(json.dumps(state).encode())
        out.close()
        context = self._hadoop.FileContext.getFileContext(self._fs.getUri(), self._fs.getConf())
        rename = self.spark.sparkContext._gateway.new_array(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Options.Rename, 0)
        try:  # fails if the name is taken
            context.rename(draft, self._hadoop.Path(f"{self.root}/_states/{number:012d}.json"), rename)
        except Exception as error:
            raise ConcurrentChange(f"state {number} of {self.root} exists or can't be written") from error

    def rows(self, name: str, state: dict) -> DataFrame | None:
        table = state["tables"].get(name)
        if table is None:
            return None
        schema = StructType.fromJson(table["schema"])
        if not table["folders"]:
            return self.spark.createDataFrame([], schema)
        reader = self.spark.read.schema(schema)
        if table["by"]:
            reader = reader.option("basePath", f"{self.root}/{name}")
        return reader.parquet(*[f"{self.root}/{name}/{folder}" for folder in table["folders"]]).select(*schema.names)

    def read(self, name: str) -> DataFrame | None:
        """A table as last published; None if there is none of that name."""
        return self.rows(name, self.newest()[1])

    def notes(self) -> dict:
        """Small facts published with the tables, such as how far a job has come."""
        return self.newest()[1]["notes"]

    def change(self) -> Change:
        """`with kept.change() as change:` publishes what it wrote at the end, unless an error leaves the block."""
        return Change(self)


class Change:
    def __init__(self, kept: KeptTables):
        self._kept = kept
        self._number, state = kept.newest()
        self._state = copy.deepcopy(state)

    def __enter__(self) -> Change:
        return self

    def __exit__(self, kind, error, trace) -> None:
        if kind is None:
            self._kept.publish(self._number + 1, self._state)

    def read(self, name: str) -> DataFrame | None:
        """A table with what this change wrote so far."""
        return self._kept.rows(name, self._state)

    def note(self, **facts) -> None:
        self._state["notes"].update(facts)

    def drop(self, *names: str) -> None:
        for name in names:
            self._state["tables"].pop(name, None)

    def replace(self, df: DataFrame, name: str) -> DataFrame:
        """`df` becomes the whole table."""
        self.drop(name)
        return self.append(df, name)

    def append(self, df: DataFrame, name: str) -> DataFrame:
        """Add rows to a table of the same columns, or start it."""
        folder = f"version={uuid.uuid4().hex[:12]}"
        df.write.parquet(f"{self._kept.root}/{name}/{folder}")
        table = self._state["tables"].setdefault(name, {"schema": json.loads(df.schema.json()), "by": None, "folders": []})
        table["folders"].append(folder)
        return self.read(name)

    def replace_parts(self, df: DataFrame, name: str, by: str, values: Iterable, spread_by: str,
                      finish: Callable[[DataFrame], DataFrame] = lambda dealt: dealt) -> DataFrame:
        """`df` takes the place of all rows whose `by` is among `values`; other partitions keep their files.

        A value with many rows is written by several tasks, by ranges of `spread_by`. `finish` makes the table's
        columns once rows have been dealt to these tasks, so that what it adds isn't shuffled.
        """
        folder = f"version={uuid.uuid4().hex[:12]}"
        df = finish(df.repartitionByRange(by, spread_by))
        df.write.partitionBy(by).parquet(f"{self._kept.root}/{name}/{folder}")
        table = self._state["tables"].setdefault(name, {"schema": json.loads(df.schema.json()), "by": by, "folders": []})
        gone = {f"{by}={value}" for value in values}
        written = [part for part in self._kept.folders(f"{self._kept.root}/{name}/{folder}") if part.startswith(f"{by}=")]
        kept = [part for part in table["folders"] if part.split("/")[1] not in gone | set(written)]
        table["folders"] = kept + [f"{folder}/{part}" for part in written]
        return self.read(name)
