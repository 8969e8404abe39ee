"""The star schema: one declaration per table, used by every load.

Each column carries its Spark type, whether it is required (NOT NULL) and, for
text, its declared maximum length in characters.  The full load, the daily
merge, the stream merge and the column checks all read these declarations, so
the star is defined once.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


EPOCH = "1970-01-01 00:00:00"


@dataclass(frozen=True)
class Column_:
    name: str
    dtype: T.DataType
    required: bool = False
    max_length: int | None = None
    default: str | None = None


@dataclass(frozen=True)
class StarTable:
    name: str
    key: str
    natural_key: tuple[str, ...]
    driving_table: str
    columns: tuple[Column_, ...] = field(default_factory=tuple)

    @property
    def column_names(self) -> list[str]:
        return [c.name for c in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, True) for c in self.columns])

    def conform(self, df: DataFrame) -> DataFrame:
        """Cast to the declared types and put columns in declared order, without others."""
        return self.conform_with(df, [])

    def conform_with(self, df: DataFrame, others: list[str]) -> DataFrame:
        """Like :meth:`conform`, followed by some ``others`` of the input's columns.

        A column the input lacks gets its declared default (the epoch for
        change times and dates that have one) or null.
        """
        present = set(df.columns)
        cols = []
        for c in self.columns:
            if c.name in present:
                value = F.col(c.name)
            elif c.default is not None:
                value = F.lit(c.default)
            else:
                value = F.lit(None)
            cols.append(value.cast(c.dtype).alias(c.name))
        return df.select(*cols, *others)


_ID = T.LongType()
_TS = T.TimestampNTZType()
_S = T.StringType()


def _c(name, dtype, required=False, max_length=None, default=None):
    return Column_(name, dtype, required, max_length, default)


DIM_CUSTOMER = StarTable("dim_customer", "customer_key", ("customer_id",), "renter", (
    _c("customer_key", _ID, True),
    _c("customer_last_update", _TS, True, default=EPOCH),
    _c("customer_id", _ID),
    _c("customer_first_name", _S, max_length=45),
    _c("customer_last_name", _S, max_length=45),
    _c("customer_email", _S, max_length=64),
    _c("customer_active", _S, max_length=3),
    _c("customer_address_id", _ID),
    _c("customer_address", _S, max_length=64),
    _c("customer_district", _S, max_length=20),
    _c("customer_city_id", _ID),
    _c("customer_city", _S, max_length=50),
    _c("customer_country_id", _ID),
    _c("customer_country", _S, max_length=50),
    _c("customer_postal_code", _S, max_length=50),
    _c("customer_phone", _S, max_length=20),
    _c("customer_location", T.BinaryType()),
    _c("customer_create_date", _TS, True, default=EPOCH),
))

DIM_STORE = StarTable("dim_store", "store_key", ("store_id",), "store", (
    _c("store_key", _ID, True),
    _c("store_last_update", _TS, True, default=EPOCH),
    _c("store_id", _ID),
    _c("store_address_id", _ID),
    _c("store_address", _S, max_length=64),
    _c("store_district", _S, max_length=20),
    _c("store_city_id", _ID),
    _c("store_city", _S, max_length=50),
    _c("store_country_id", _ID),
    _c("store_country", _S, max_length=50),
    _c("store_manager_staff_id", _ID),
    _c("store_manager_first_name", _S, max_length=45),
    _c("store_manager_last_name", _S, max_length=45),
))

DIM_STAFF = StarTable("dim_staff", "staff_key", ("staff_id",), "staff", (
    _c("staff_key", _ID, True),
    _c("staff_last_update", _TS, True, default=EPOCH),
    _c("staff_id", _ID),
    _c("staff_first_name", _S, max_length=45),
    _c("staff_last_name", _S, max_length=45),
    _c("staff_address_id", _ID),
    _c("staff_address", _S, max_length=64),
    _c("staff_district", _S, max_length=20),
    _c("staff_city_id", _ID),
    _c("staff_city", _S, max_length=50),
    _c("staff_country_id", _ID),
    _c("staff_country", _S, max_length=50),
    _c("staff_picture", T.BinaryType()),
    _c("staff_email", _S, max_length=50),
    _c("staff_username", _S, max_length=16),
    _c("staff_password", _S, max_length=40),
    _c("staff_store_id", _ID),
    _c("staff_active", _S, max_length=3),
))

DIM_FILM = StarTable("dim_film", "film_key", ("film_id", "film_category_id"), "film", (
    _c("film_key", _ID, True),
    _c("film_last_update", _TS, True),
    _c("film_id", _ID, True),
    _c("film_title", _S, True, 64),
    _c("film_description", _S, True),
    _c("film_release_year", T.ShortType(), True),
    _c("film_language_id", _ID, True),
    _c("film_language_name", _S, True, 20),
    _c("film_rental_duration", T.ByteType()),
    _c("film_rental_rate", T.DecimalType(4, 2)),
    _c("film_duration", _ID),
    _c("film_replacement_cost", T.DecimalType(5, 2)),
    _c("film_rating_text", _S, max_length=30),
    _c("film_special_features", _S, max_length=64),
    _c("film_category_id", _ID, True),
    _c("film_category_name", _S, max_length=30),
))

FACT_TRANSACTION = StarTable(
    "fact_transaction", "transaction_key", ("rental_id", "payment_id", "film_key"), "rental", (
        _c("transaction_key", _ID, True),
        _c("rental_id", _ID, True),
        _c("rental_last_update", _TS, True),
        _c("customer_key", _ID, True),
        _c("staff_key", _ID, True),
        _c("film_key", _ID, True),
        _c("store_key", _ID, True),
        _c("inventory_id", _ID, True),
        _c("rental_date", _TS, True, default=EPOCH),
        _c("return_date", _TS, False, default=EPOCH),
        _c("payment_id", _ID),
        _c("payment_date", _TS, True, default=EPOCH),
        _c("payment_amount", T.DecimalType(5, 2)),
    ))

DIMENSIONS: tuple[StarTable, ...] = (DIM_CUSTOMER, DIM_STORE, DIM_STAFF, DIM_FILM)
STAR_TABLES: tuple[StarTable, ...] = DIMENSIONS + (FACT_TRANSACTION,)
BY_NAME: dict[str, StarTable] = {t.name: t for t in STAR_TABLES}
