"""Read network prefix tables from the CSV files published by IP database vendors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def _read_csv(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.csv(path, header=True, escape='"', mode="FAILFAST")


def read_asn_csv(spark: SparkSession, blocks_path: str) -> DataFrame:
    """Read block files into an ``asn_prefixes`` table. Use a glob to load the IPv4 and IPv6 files together."""
    return _read_csv(spark, blocks_path).selectExpr(
        "network",
        "bigint(autonomous_system_number) AS asn",
        "autonomous_system_organization AS org",
    )


def read_country_csv(
    spark: SparkSession, blocks_path: str, locations_path: str
) -> DataFrame:
    """Build a ``country_prefixes`` table by joining block files to the locations file."""
    countries_df = (
        _read_csv(spark, locations_path)
        .select("geoname_id", "country_iso_code")
        .distinct()
    )
    joined_df = _read_csv(spark, blocks_path).join(countries_df, "geoname_id", "left")
    return joined_df.selectExpr("network", "country_iso_code AS iso_code")
