"""Access to the lake's landed datasets by name.

Each landed dataset is one Parquet dataset named ``<name>.parquet`` inside
the lake folder.  Reads are lazy: Catalyst pushes filters and column
pruning down to the scan, so a job touching two columns reads two columns.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

LANDED_TABLES = (
    "providers",
    "catalog_pages",
    "listing_raw",
    "film_details",
    "film_credits",
    "fetch_responses",
    "award_nominations",
)


def table_path(lake: str, name: str) -> str:
    """Location of a landed dataset inside the lake folder."""
    return posixpath.join(lake, f"{name}.parquet")


def read_table(spark: SparkSession, lake: str, name: str) -> DataFrame:
    """Read one landed dataset of the lake."""
    return spark.read.parquet(table_path(lake, name))


class Lake:
    """The landed datasets of one lake folder, read on demand."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    def path(self, name: str) -> str:
        return table_path(self.root, name)

    @property
    def providers(self) -> DataFrame:
        return self.table("providers")

    @property
    def catalog_pages(self) -> DataFrame:
        return self.table("catalog_pages")

    @property
    def listing_raw(self) -> DataFrame:
        return self.table("listing_raw")

    @property
    def film_details(self) -> DataFrame:
        return self.table("film_details")

    @property
    def film_credits(self) -> DataFrame:
        return self.table("film_credits")

    @property
    def fetch_responses(self) -> DataFrame:
        return self.table("fetch_responses")

    @property
    def award_nominations(self) -> DataFrame:
        return self.table("award_nominations")
