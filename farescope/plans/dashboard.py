"""The whole dashboard refresh: landed fare rows in, the page's data out.

``refresh_fare_dashboard(spark, input_dir, output_dir)`` runs every step the
dashboard needs, writing each kept table under ``output_dir``:

1. ``deduped``     - one copy of every fare (first receipt);
2. ``checked``     - every landed row once, in ``outcome=validated`` or
   ``outcome=quarantine`` (failing rows, with their reasons);
3. ``prepared``    - the prepared fare table (priced rows with features);
4. the fare model  - fitted on the training side only, and saved where the
   scoring jobs load it;
5. ``series``      - the three chart series plus the two model figures.

Each table gets a new version per run (see ``farescope.sources.storage``);
the newest version of ``series`` replaces the previous run's for readers.

Written tables are read back before the next step, so later steps start
from short lineages and a lost executor recomputes from storage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farescope.operators import curation, summaries
from farescope.operators import fare_model as fm
from farescope.operators.prepare import prepare_fares
from farescope.plans.fare_jobs import write_checked_fares
from farescope.plans.model_jobs import models_dir, save_model
from farescope.sources import storage
from farescope.sources.tables import read_table


def refresh_fare_dashboard_to(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Run the refresh from the tables in ``input_dir`` into ``output_dir``."""
    def out(name: str) -> str:
        return os.path.join(output_dir, name)

    fare_rows = read_table(spark, input_dir, "fare_rows")
    write_checked_fares(spark, fare_rows, out("checked"))

    deduped = storage.write_and_reload(curation.dedupe_fare_deliveries(fare_rows), out("deduped"))
    prepared = storage.write_and_reload(
        prepare_fares(deduped.select(*curation.CURATED_COLUMNS)), out("prepared"))

    rows = fm.with_split(curation.usable_for_model(prepared))
    train, test = rows.where(F.col("is_train")), rows.where(~F.col("is_train"))
    model = fm.fit_fare_model(train)
    save_model(spark, model, models_dir(spark, input_dir))
    card = fm.scorecard(train, test, model).first()

    figures = spark.createDataFrame(
        [("scorecard", 1, "rmse", card["rmse"]), ("scorecard", 2, "r2", card["r2"])],
        "panel string, position int, x string, y double")
    series = summaries.dashboard_series(prepared).unionByName(figures)
    return storage.write_and_reload(series, out("series"))


def refresh_fare_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The refresh over ``data_dir``, written below the shared folder."""
    return refresh_fare_dashboard_to(spark, data_dir, storage.job_dir(spark, "dashboard", data_dir))
