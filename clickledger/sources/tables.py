"""Readers for the raw tables stored as Parquet under one folder."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from clickledger.sources import schemas

# Ad platforms and the table each one exports, in the order the feeds are stacked.
AD_FEEDS = (("vk", "vk_ads"), ("ya", "ya_ads"))


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schemas.BY_TABLE[name]).parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


@dataclass
class Tables:
    """Lazily read inputs of one warehouse folder; each table is read once."""

    spark: SparkSession
    base_dir: str
    _cache: dict = field(default_factory=dict, repr=False)

    def _get(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]

    @property
    def sessions(self) -> DataFrame:
        return self._get("sessions")

    @property
    def leads(self) -> DataFrame:
        return self._get("leads")

    @property
    def lead_changes(self) -> DataFrame:
        return self._get("lead_changes")

    @property
    def vk_ads(self) -> DataFrame:
        return self._get("vk_ads")

    @property
    def ya_ads(self) -> DataFrame:
        return self._get("ya_ads")

    def ad_feeds(self) -> list[tuple[str, DataFrame]]:
        """The spend feeds as ``(feed name, DataFrame)`` pairs."""
        return [(feed, self._get(table)) for feed, table in AD_FEEDS]
