"""Building the star from the shop's extracts.

Each ``*_rows`` function is the lazy plan of one star table without its
surrogate key; the ``build_*`` functions add keys with
:func:`reelstar.operators.keys.assign_surrogate_keys`.  Dimensions are keyed in
natural-id order; the fact in (rental_id, payment_id, film_key) order.

Joins are inner, as in the legacy warehouse: a customer, store or staff
member without a full address chain, a film without a genre, an unpaid rental
or a payment without a rental does not reach the star.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelstar.operators.geography import with_geography
from reelstar.operators.keys import assign_surrogate_keys
from reelstar.plans.star_schema import DIM_CUSTOMER, DIM_FILM, DIM_STAFF, DIM_STORE, FACT_TRANSACTION, StarTable
from reelstar.sources.versions import as_of, current_rentals, current_renters

Sources = Mapping[str, DataFrame]


def sources_as_of(src: Sources, moment) -> dict[str, DataFrame]:
    """The extracts as they stood just before ``moment``.

    The driving tables (renter, store, staff, film, rental) keep only rows
    changed before ``moment``; the other tables are taken whole.
    """
    out = dict(src)
    for name in ("renter", "store", "staff", "film", "rental"):
        out[name] = as_of(src[name], None, moment)
    return out


def dim_customer_rows(src: Sources, renters: DataFrame | None = None) -> DataFrame:
    """Current customers with their geography; ``renters`` overrides the driving rows."""
    r = current_renters(src["renter"]) if renters is None else renters
    rows = with_geography(r, src)
    return rows.select(
        F.col("last_update").alias("customer_last_update"),
        "customer_id",
        F.col("first_name").alias("customer_first_name"),
        F.col("last_name").alias("customer_last_name"),
        F.col("email").alias("customer_email"),
        F.col("active").cast("int").cast("string").alias("customer_active"),
        F.col("address_id").alias("customer_address_id"),
        F.col("address").alias("customer_address"),
        F.col("district").alias("customer_district"),
        F.col("city_id").alias("customer_city_id"),
        F.col("city").alias("customer_city"),
        F.col("country_id").alias("customer_country_id"),
        F.col("country").alias("customer_country"),
        F.col("postal_code").alias("customer_postal_code"),
        F.col("phone").alias("customer_phone"),
        F.col("location").alias("customer_location"),
        F.col("create_date").alias("customer_create_date"),
    )


def dim_store_rows(src: Sources, stores: DataFrame | None = None, staff: DataFrame | None = None) -> DataFrame:
    """Stores with geography and their manager's name."""
    s = src["store"] if stores is None else stores
    managers = (src["staff"] if staff is None else staff).select(
        F.col("staff_id").alias("_manager_id"),
        F.col("first_name").alias("store_manager_first_name"),
        F.col("last_name").alias("store_manager_last_name"))
    rows = with_geography(s, src).join(managers, F.col("manager_staff_id") == F.col("_manager_id"))
    return rows.select(
        F.col("last_update").alias("store_last_update"),
        "store_id",
        F.col("address_id").alias("store_address_id"),
        F.col("address").alias("store_address"),
        F.col("district").alias("store_district"),
        F.col("city_id").alias("store_city_id"),
        F.col("city").alias("store_city"),
        F.col("country_id").alias("store_country_id"),
        F.col("country").alias("store_country"),
        F.col("manager_staff_id").alias("store_manager_staff_id"),
        "store_manager_first_name",
        "store_manager_last_name",
    )


def dim_staff_rows(src: Sources, staff: DataFrame | None = None, include_password: bool = False) -> DataFrame:
    """Staff with geography, picture and login; the password only on request."""
    s = src["staff"] if staff is None else staff
    password = F.col("password") if include_password else F.lit(None).cast("string")
    rows = with_geography(s, src)
    return rows.select(
        F.col("last_update").alias("staff_last_update"),
        "staff_id",
        F.col("first_name").alias("staff_first_name"),
        F.col("last_name").alias("staff_last_name"),
        F.col("address_id").alias("staff_address_id"),
        F.col("address").alias("staff_address"),
        F.col("district").alias("staff_district"),
        F.col("city_id").alias("staff_city_id"),
        F.col("city").alias("staff_city"),
        F.col("country_id").alias("staff_country_id"),
        F.col("country").alias("staff_country"),
        F.col("picture").alias("staff_picture"),
        F.col("email").alias("staff_email"),
        F.col("username").alias("staff_username"),
        password.alias("staff_password"),
        F.col("store_id").alias("staff_store_id"),
        F.col("active").cast("int").cast("string").alias("staff_active"),
    )


def dim_film_rows(src: Sources, films: DataFrame | None = None) -> DataFrame:
    """One row per film and genre (bridge row whose film and category exist)."""
    f = src["film"] if films is None else films
    bridge = src["film_category"].select("film_id", "category_id")
    category = src["category"].select("category_id", F.col("name").alias("film_category_name"))
    rows = bridge.join(f.withColumnRenamed("last_update", "film_last_update"), "film_id") \
        .join(category, "category_id")
    return rows.select(
        "film_last_update",
        "film_id",
        F.col("title").alias("film_title"),
        F.col("description").alias("film_description"),
        F.col("release_year").alias("film_release_year"),
        F.col("language_id").alias("film_language_id"),
        F.col("language_name").alias("film_language_name"),
        F.col("rental_duration").alias("film_rental_duration"),
        F.col("rental_rate").alias("film_rental_rate"),
        F.col("length").cast("bigint").alias("film_duration"),
        F.col("replacement_cost").alias("film_replacement_cost"),
        F.col("rating").alias("film_rating_text"),
        F.col("special_features").alias("film_special_features"),
        F.col("category_id").alias("film_category_id"),
        "film_category_name",
    )


def fact_rows(src: Sources, dims: Mapping[str, DataFrame], rentals: DataFrame | None = None,
              dated: bool = False) -> DataFrame:
    """Fact rows (no transaction_key): one per payment of a current rental per genre row.

    The large tables move as seldom as possible: payments meet current rentals
    on rental_id, and since copies of a payment share it, they are dropped right
    there.  Shop copies get their store and film keys before the rentals meet
    them, so the rows then move once for the copy and once for the customer.
    ``rentals`` overrides the current
    rentals (a day's changes, a stream batch).  If they are ``dated``, each has the time
    ``since`` to ``until`` in which it counts, which its fact rows keep, and is joined to
    the dimension rows that count when it begins.
    """
    r = current_rentals(src["rental"]) if rentals is None else rentals
    pay = src["payment"].where(F.col("rental_id").isNotNull()).select(
        "payment_id", "rental_id", "payment_date", F.col("amount").alias("payment_amount"))
    times = ["since", "until"] if dated else []
    rental = r.select("rental_id", F.col("last_update").alias("rental_last_update"), "customer_id",
                      "staff_id", "inventory_id", "rental_date", "return_date", *times)

    def keys(name: str, natural: str, alias: str, key: str) -> DataFrame:
        span = [F.col(time).alias(f"{alias.removesuffix('_id')}_{time}") for time in times]
        return dims[name].select(F.col(natural).alias(alias), key, *span)

    def counts(alias: str) -> Column:
        """Whether a dimension row counts when the rental begins to."""
        return (F.col(f"{alias}_since") <= F.col("since")) & (F.col("since") < F.col(f"{alias}_until")) if dated else F.lit(True)

    same_film = F.col("_copy_film_id") == F.col("_f_id")
    if dated:
        same_film = same_film & (F.col("_f_since") < F.col("_st_until")) & (F.col("_st_since") < F.col("_f_until"))
    copies = (src["inventory"].select(F.col("inventory_id").alias("_copy_id"), F.col("film_id").alias("_copy_film_id"),
                                      F.col("store_id").alias("_copy_store_id"))
              .join(keys("dim_store", "store_id", "_st_id", "store_key"), F.col("_copy_store_id") == F.col("_st_id"))
              .join(keys("dim_film", "film_id", "_f_id", "film_key"), same_film)
              .drop("_copy_film_id", "_copy_store_id"))
    joined = (pay.join(rental, "rental_id").dropDuplicates(["rental_id", "payment_id", *times])
              .join(copies, (F.col("inventory_id") == F.col("_copy_id")) & counts("_st") & counts("_f"))
              .join(keys("dim_customer", "customer_id", "_c_id", "customer_key"), (F.col("customer_id") == F.col("_c_id")) & counts("_c"))
              .join(keys("dim_staff", "staff_id", "_s_id", "staff_key"), (F.col("staff_id") == F.col("_s_id")) & counts("_s")))
    return joined.select(*[c for c in FACT_TRANSACTION.column_names if c != "transaction_key"], *times)


def _keyed(table: StarTable, rows: DataFrame, start=0) -> DataFrame:
    keyed = assign_surrogate_keys(rows, table.key, list(table.natural_key), start)
    return table.conform(keyed)


def build_dim_customer(src: Sources) -> DataFrame:
    return _keyed(DIM_CUSTOMER, dim_customer_rows(src))


def build_dim_store(src: Sources) -> DataFrame:
    return _keyed(DIM_STORE, dim_store_rows(src))


def build_dim_staff(src: Sources, include_password: bool = False) -> DataFrame:
    return _keyed(DIM_STAFF, dim_staff_rows(src, include_password=include_password))


def build_dim_film(src: Sources) -> DataFrame:
    return _keyed(DIM_FILM, dim_film_rows(src))


def build_dimensions(src: Sources, include_password: bool = False) -> dict[str, DataFrame]:
    return {
        "dim_customer": build_dim_customer(src),
        "dim_store": build_dim_store(src),
        "dim_staff": build_dim_staff(src, include_password),
        "dim_film": build_dim_film(src),
    }


def build_fact_transaction(src: Sources, dims: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """The keyed fact; dimensions are built from ``src`` unless given (e.g. read back from storage)."""
    dims = build_dimensions(src) if dims is None else dims
    return _keyed(FACT_TRANSACTION, fact_rows(src, dims))


def star_for_reports(src: Sources) -> dict[str, DataFrame]:
    """Keyed dimensions plus the fact rows without transaction_key.

    Reports join the fact to dimensions on the dimension keys but never read
    transaction_key, so this skips the fact's key pass.
    """
    dims = build_dimensions(src)
    return {**dims, "fact_transaction": fact_rows(src, dims)}


# Expected-result SQL (DuckDB dialect) stating what the builders return, over the
# extracts registered as views under their own names.  Keys are numbered in
# natural-key order, as assign_surrogate_keys numbers them.
STAR_SQL = """
WITH cur_renter AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY last_update DESC) AS rn FROM renter)
  WHERE rn = 1
),
cur_rental AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS rn FROM rental)
  WHERE rn = 1
),
pay AS (SELECT DISTINCT * FROM payment),
geo AS (
  SELECT a.address_id, a.address, a.district, a.city_id, a.postal_code, a.phone, a.location,
         ci.city, ci.country_id, co.country
  FROM address a JOIN city ci ON a.city_id = ci.city_id JOIN country co ON ci.country_id = co.country_id
),
dim_customer AS (
  SELECT row_number() OVER (ORDER BY r.customer_id) AS customer_key,
         r.last_update AS customer_last_update, r.customer_id,
         r.first_name AS customer_first_name, r.last_name AS customer_last_name,
         r.email AS customer_email, CAST(CAST(r.active AS INTEGER) AS VARCHAR) AS customer_active,
         r.address_id AS customer_address_id, g.address AS customer_address,
         g.district AS customer_district, g.city_id AS customer_city_id, g.city AS customer_city,
         g.country_id AS customer_country_id, g.country AS customer_country,
         g.postal_code AS customer_postal_code, g.phone AS customer_phone,
         g.location AS customer_location, r.create_date AS customer_create_date
  FROM cur_renter r JOIN geo g ON r.address_id = g.address_id
),
dim_store AS (
  SELECT row_number() OVER (ORDER BY s.store_id) AS store_key,
         s.last_update AS store_last_update, s.store_id, s.address_id AS store_address_id,
         g.address AS store_address, g.district AS store_district, g.city_id AS store_city_id,
         g.city AS store_city, g.country_id AS store_country_id, g.country AS store_country,
         s.manager_staff_id AS store_manager_staff_id,
         m.first_name AS store_manager_first_name, m.last_name AS store_manager_last_name
  FROM store s JOIN geo g ON s.address_id = g.address_id JOIN staff m ON s.manager_staff_id = m.staff_id
),
dim_staff AS (
  SELECT row_number() OVER (ORDER BY s.staff_id) AS staff_key,
         s.last_update AS staff_last_update, s.staff_id, s.first_name AS staff_first_name,
         s.last_name AS staff_last_name, s.address_id AS staff_address_id, g.address AS staff_address,
         g.district AS staff_district, g.city_id AS staff_city_id, g.city AS staff_city,
         g.country_id AS staff_country_id, g.country AS staff_country, s.picture AS staff_picture,
         s.email AS staff_email, s.username AS staff_username, CAST(NULL AS VARCHAR) AS staff_password,
         s.store_id AS staff_store_id, CAST(CAST(s.active AS INTEGER) AS VARCHAR) AS staff_active
  FROM staff s JOIN geo g ON s.address_id = g.address_id
),
dim_film AS (
  SELECT row_number() OVER (ORDER BY f.film_id, fc.category_id) AS film_key,
         f.last_update AS film_last_update, f.film_id, f.title AS film_title,
         f.description AS film_description, f.release_year AS film_release_year,
         f.language_id AS film_language_id, f.language_name AS film_language_name,
         f.rental_duration AS film_rental_duration, f.rental_rate AS film_rental_rate,
         CAST(f.length AS BIGINT) AS film_duration, f.replacement_cost AS film_replacement_cost,
         f.rating AS film_rating_text, f.special_features AS film_special_features,
         fc.category_id AS film_category_id, c.name AS film_category_name
  FROM film_category fc JOIN film f ON fc.film_id = f.film_id JOIN category c ON fc.category_id = c.category_id
),
fact_rows AS (
  SELECT r.rental_id, r.last_update AS rental_last_update, dc.customer_key, ds.staff_key,
         df.film_key, dst.store_key, r.inventory_id, r.rental_date, r.return_date,
         p.payment_id, p.payment_date, p.amount AS payment_amount
  FROM pay p
  JOIN cur_rental r ON p.rental_id = r.rental_id
  JOIN inventory i ON r.inventory_id = i.inventory_id
  JOIN dim_customer dc ON r.customer_id = dc.customer_id
  JOIN dim_staff ds ON r.staff_id = ds.staff_id
  JOIN dim_store dst ON i.store_id = dst.store_id
  JOIN dim_film df ON i.film_id = df.film_id
),
fact_transaction AS (
  SELECT row_number() OVER (ORDER BY rental_id, payment_id, film_key) AS transaction_key, *
  FROM fact_rows
)
"""

CURRENT_RENTERS_SQL = STAR_SQL + "SELECT * FROM cur_renter"
CURRENT_RENTALS_SQL = STAR_SQL + "SELECT * FROM cur_rental"
BUILD_DIM_CUSTOMER_SQL = STAR_SQL + "SELECT * FROM dim_customer"
BUILD_DIM_STORE_SQL = STAR_SQL + "SELECT * FROM dim_store"
BUILD_DIM_STAFF_SQL = STAR_SQL + "SELECT * FROM dim_staff"
BUILD_DIM_FILM_SQL = STAR_SQL + "SELECT * FROM dim_film"
BUILD_FACT_TRANSACTION_SQL = STAR_SQL + "SELECT * FROM fact_transaction"
