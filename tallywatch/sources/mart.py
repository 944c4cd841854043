"""Storage for the data mart, which holds six measures per day and segment."""

from pyspark.sql import SparkSession

from tallywatch.sources.inputs import SourceLike, Source, read_input
from tallywatch.sources.schemas import MART
from tallywatch.sources.tables import CatalogTable, DayTable


def open_mart(spark: SparkSession, target: SourceLike) -> DayTable | CatalogTable:
    """Open the mart in the target directory or catalog, creating an empty table if it does not exist."""
    resolved_target = Source.of(target)
    if name := resolved_target.catalog_name(MART):
        return CatalogTable(spark, name, MART).create()
    return DayTable(spark, MART.path(resolved_target.location), MART.schema).create()


def copy_mart(
    spark: SparkSession, source: SourceLike, target: SourceLike
) -> DayTable | CatalogTable:
    """Copy the mart from ``source`` into a date-partitioned mart in ``target``, leaving the source unchanged."""
    mart = open_mart(spark, target)
    mart.upsert_days(read_input(spark, source, MART))
    return mart
