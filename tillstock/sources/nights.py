"""Extract rows as they landed, the store behind every conformed table.

Nothing in it is ever rewritten.  A load appends the rows of new extract files
under ``rows``, and then one line to ``loads`` that names the files and counts
their rows.  A load without its line was stopped on the way: its rows are not
read, and the next run takes its files again.  Rows that land late are appended
like any others, so they cost no more than themselves.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstock.sources.tables import path_exists

#: One line for each load: what it read, the rows of each date, the last surrogate key in use, and the loads it stands in for.
LOADS_DDL = ("load string, files array<string>, dates array<struct<extract_date:date,rows:long>>, last_key long,"
             " replaces array<string>")


class Nights:
    """The landed rows of one table under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def loads(self) -> list:
        """The line of each load that counts."""
        if not path_exists(self.spark, f"{self.root}/loads"):
            return []
        lines = self.spark.read.schema(LOADS_DDL).parquet(f"{self.root}/loads").collect()
        replaced = {load for line in lines for load in line.replaces}
        return [line for line in lines if line.load not in replaced]

    def landed(self) -> dict:
        """Rows landed for each extract date, repeats included."""
        total = Counter()
        for line in self.loads():
            total.update({date: rows for date, rows in line.dates})
        return dict(total)

    def last_key(self) -> int:
        return max((line.last_key for line in self.loads()), default=0)

    def append(self, tables: dict[str, DataFrame], files: Sequence[str], dates: dict, partition_by: Sequence[str] = (),
               last_key: int = 0, replaces: Sequence[str] = ()) -> None:
        """Write one load: the ``rows`` and whatever other tables go with them, and then its line."""
        load = uuid.uuid4().hex
        for name, table in tables.items():
            table.write.partitionBy(*partition_by if name == "rows" else ()).parquet(f"{self.root}/{name}/load={load}")
        line = self.spark.createDataFrame([(load, list(files), list(dates.items()), last_key, list(replaces))], LOADS_DDL)
        line.coalesce(1).write.mode("append").parquet(f"{self.root}/loads")

    def read(self, name: str = "rows", but: Sequence[str] = ()) -> DataFrame | None:
        """All rows of the loads that count, ``but`` for some; None if there are none."""
        parts = [f"{self.root}/{name}/load={line.load}" for line in self.loads() if line.load not in but]
        parts = [part for part in parts if path_exists(self.spark, part)]
        if not parts:
            return None
        return self.spark.read.option("basePath", f"{self.root}/{name}").parquet(*parts).drop("load")

    def compact(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Put ``rows`` in the place of those of all loads so far, whose files stay for jobs that still read them."""
        loads, members = self.loads(), self.read("members")
        self.append({"rows": rows} | ({"members": members} if members is not None else {}), [file for line in loads for file in line.files],
                    self.landed(), partition_by, self.last_key(), [line.load for line in loads])


def new_rows(extracts: DataFrame, nights: Nights) -> tuple[DataFrame, list[str]]:
    """The rows of ``extracts`` from files that no load has taken yet, and these files."""
    taken = {file for line in nights.loads() for file in line.files}
    files = extracts.inputFiles()
    new = [file for file in files if file not in taken]
    if len(new) == len(files):
        return extracts, new
    # Rows that were already grouped no longer know their file, and count as new.
    return extracts.where(F.input_file_name().isin(*new, "")), new
