"""The whole job: extract to silver, load the lake, report from the lake."""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from vendalake.operators import cleaning, reports
from vendalake.sources import lake

log = logging.getLogger(__name__)


def extract_load_report(
    bronze: DataFrame,
    table: str,
    location: str | None = None,
    namespace_location: str | None = None,
    on: _dt.date | str | None = None,
) -> DataFrame:
    """Clean the extract, append it to the partitioned lake table (created when absent,
    refused whole on any contract breach) and return the monthly report read from the lake.

    Bronze and silver row counts are observed during the load itself and logged.
    """
    spark = bronze.sparkSession
    lake.create_lake_table(spark, table, location, namespace_location)
    bronze_seen, silver_seen = Observation("bronze"), Observation("silver")
    observed = bronze.observe(bronze_seen, F.count(F.lit(1)).alias("rows"))
    silver = cleaning.silver_sales(observed).observe(silver_seen, F.count(F.lit(1)).alias("rows"))
    written = lake.table_append(cleaning.to_lake_rows(silver, on), table)
    log.info(
        "bronze rows %s, silver rows %s, appended %s",
        bronze_seen.get["rows"],
        silver_seen.get["rows"],
        written,
    )
    return reports.monthly_sales(lake.lake_scan(spark, table))
