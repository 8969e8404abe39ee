"""Address -> city -> country chain shared by the customer, store and staff dimensions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def geography(src: Mapping[str, DataFrame]) -> DataFrame:
    """One row per address whose city and country exist, with the names flattened.

    Inner joins, so an address naming a missing city (or a city naming a
    missing country) drops out.  City and country are lookup tables; adaptive
    execution broadcasts them when their measured size is under the threshold.
    """
    address = src["address"].select(
        "address_id", "address", "district", "city_id", "postal_code", "phone", "location")
    city = src["city"].select("city_id", "city", "country_id")
    country = src["country"].select("country_id", "country")
    return address.join(city, "city_id").join(country, "country_id")


def with_geography(df: DataFrame, src: Mapping[str, DataFrame], address_col: str = "address_id") -> DataFrame:
    """Inner-join ``df`` to its address, city and country."""
    geo = geography(src).withColumnRenamed("address_id", "_geo_address_id")
    return df.join(geo, F.col(address_col) == F.col("_geo_address_id")).drop("_geo_address_id")
