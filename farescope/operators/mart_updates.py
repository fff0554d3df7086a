"""Keeping the analysts' fare table up to date, month by month.

Each run folds one month's deliveries and corrections into the table. It writes the
journey months whose fares change into a folder of its own, and leaves the files of all
others alone. The newest run that touched a journey month holds its fares.
"""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farescope.operators.history import month_number
from farescope.operators.mart import MART_COLUMNS, STORED_BY, fare_mart

#: Columns of a fare that the table is made from, besides those that corrections change.
FARE_COLUMNS = ("Airline", "Date_of_Journey", "Source", "Destination", "Dep_Time", "Arrival_Time", "Duration")
#: Up to this many fare_ids are sent to all tasks, about 32 MB.
MOST_SENT = 2_000_000
_NO_VALUE = "__HIVE_DEFAULT_PARTITION__"


def mart_changes(versions: DataFrame, carriers: DataFrame, cities: DataFrame) -> DataFrame:
    """What each month's run changes: run (the month's number), the journey year and month,
    fare_id, change ('added', 'removed' or 'changed') and the fare's new row, null if removed.

    ``versions`` is a version history with ``FARE_COLUMNS``. States that don't last until the
    end of a month are never seen by a run.
    """
    lasting = (versions.withColumns({"begins": month_number("valid_from"), "ends": month_number("valid_to")})
               .where(~F.col("begins").eqNullSafe(F.col("ends"))))
    rows = fare_mart(lasting, carriers, cities, keep=("begins", "ends")).withColumn("fare", F.struct(*MART_COLUMNS))
    order = Window.partitionBy("fare_id").orderBy("begins")
    rows = rows.withColumns({"ended": F.lag("ends").over(order), "before": F.lag("fare").over(order), "next": F.lead("begins").over(order)})
    came = F.when(F.col("ended") == F.col("begins"), F.when(~F.col("before").eqNullSafe(F.col("fare")), "changed")).otherwise("added")
    gone = F.when(F.col("ends").isNotNull() & ~F.col("ends").eqNullSafe(F.col("next")), "removed")
    none = F.lit(None).cast(rows.schema["fare"].dataType)
    steps = F.array(F.struct(F.col("begins").alias("run"), came.alias("change"), F.col("fare").alias("row")),
                    F.struct(F.col("ends").alias("run"), gone.alias("change"), none.alias("row")))
    return rows.select(*STORED_BY, "fare_id", F.inline(steps)).where("change IS NOT NULL")


def count_changes(changes: DataFrame) -> DataFrame:
    """How many fares each run adds, removes and changes in each journey month."""
    return changes.groupBy("run", *STORED_BY).agg(
        *(F.count_if(F.col("change") == change).alias(f"n_{change}") for change in ("added", "removed", "changed")))


def newest_folders(counts: Iterable[Row]) -> dict[tuple[int | None, int | None], str]:
    """Where the fares of each journey month lie after the runs of ``counts``, below the
    folder of all runs. A journey month that has become empty lies nowhere."""
    left, folders = {}, {}
    for row in sorted(counts, key=lambda row: row.run):
        month = (row.journey_year, row.journey_month)
        left[month] = left.get(month, 0) + row.n_added - row.n_removed
        values = (_NO_VALUE if value is None else value for value in month)
        folders[month] = os.path.join(f"run={row.run}", *(f"{name}={value}" for name, value in zip(STORED_BY, values)))
    return {month: folder for month, folder in folders.items() if left[month]}


def read_months(spark: SparkSession, runs_dir: str, folders: Iterable[str], schema: T.StructType) -> DataFrame:
    """The fares in some folders of `newest_folders`."""
    paths = [os.path.join(runs_dir, folder) for folder in folders]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", runs_dir).parquet(*paths).select(*schema.names)


def folded_months(changes: DataFrame, run: int, counts: list[Row], runs_dir: str) -> DataFrame:
    """All fares of the journey months that ``run`` changes, as they are after it.

    ``counts`` are the rows of `count_changes`, a few for each run. Earlier runs must have
    been folded in. Fares that stay are copied from the files of their month without a
    shuffle, unless the run replaces more than ``MOST_SENT`` others.
    """
    changed = changes.where(F.col("run") == run)
    new = changed.where("row IS NOT NULL").select("row.*", *STORED_BY)
    touched = {(row.journey_year, row.journey_month) for row in counts if row.run == run}
    folders = newest_folders(row for row in counts if row.run < run)
    old = read_months(changes.sparkSession, runs_dir, (folder for month, folder in folders.items() if month in touched), new.schema)
    replaced = changed.where("change <> 'added'").select("fare_id")  # an added fare is not in the table yet
    if sum(row.n_removed + row.n_changed for row in counts if row.run == run) <= MOST_SENT:
        replaced = F.broadcast(replaced)
    return old.join(replaced, "fare_id", "left_anti").unionByName(new.hint("rebalance", *(F.col(name) for name in STORED_BY)))


def fold_month(changes: DataFrame, run: int, counts: list[Row], runs_dir: str) -> None:
    """Write the journey months that ``run`` changes, with all their fares."""
    whole = folded_months(changes, run, counts, runs_dir)
    whole.write.mode("errorifexists").partitionBy(*STORED_BY).parquet(os.path.join(runs_dir, f"run={run}"))
