"""Films that the same customers rented.

Counting pairs of films per customer is quick while a customer rents some
hundred films. A house account that rents nearly the whole catalogue would make
a row for every pair of films. Such customers are counted another way: films
that the same active customers rented form a group, and only groups are paired.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelstar.sources.versions import current_rentals

#: Customers with more films than this are counted by groups of films.
MANY_FILMS = 1_000

#: Pairs outgrow the rentals they come from, so each task gets customers who make about this many.
PAIRS_IN_A_TASK = 500_000


def rented_films(src: Mapping[str, DataFrame]) -> DataFrame:
    """Each customer_id with each film_id they rented, once."""
    copies = src["inventory"].select("inventory_id", "film_id").join(src["film"].select("film_id"), "film_id", "left_semi")
    rental = src["rental"].select("rental_id", "customer_id", "inventory_id", "last_update")
    return current_rentals(rental).join(copies, "inventory_id").select("customer_id", "film_id").distinct()


def _best(rows: DataFrame, of: list[str], k: int) -> DataFrame:
    """The ``k`` other films with the highest count for each value of ``of``; smaller ids win ties."""
    order = Window.partitionBy(*of).orderBy(F.desc("shared_customers"), "other_film_id")
    return rows.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def _pairs(rented: DataFrame) -> DataFrame:
    """For both directions of each pair of films, how many customers rented both, and the other film's group."""
    other = rented.withColumnsRenamed({"film_id": "other_film_id", "film_group": "other_group"})
    once = (rented.join(other, "customer_id").where("film_id < other_film_id")
            .groupBy("film_id", "film_group", "other_film_id", "other_group").agg(F.count("*").alias("shared_customers")))
    return (once.drop("film_group")
            .unionByName(once.select(F.col("other_film_id").alias("film_id"), F.col("film_id").alias("other_film_id"),
                                     F.col("film_group").alias("other_group"), "shared_customers")))


def _best_by_group(groups: DataFrame, k: int) -> DataFrame:
    """The ``k`` best other films of each film, counting only the customers in ``groups``.

    Of films with the same customers those with the smallest ids come first, so
    each group puts forward k + 1 films (one may be the film itself).
    """
    first = Window.partitionBy("customers").orderBy("film_id")
    forward = groups.withColumn("at", F.row_number().over(first)).where(F.col("at") <= k + 1)
    member = groups.select("customers").distinct().select("customers", F.explode("customers").alias("customer_id"))
    both = (member.join(member.withColumnRenamed("customers", "others"), "customer_id")
            .groupBy("customers", "others").agg(F.count("*").alias("shared_customers")))
    offered = both.join(forward.select(F.col("customers").alias("others"), F.col("film_id").alias("other_film_id")), "others")
    chosen = _best(offered.drop("others"), ["customers"], k + 1).drop("place")
    return groups.join(chosen, "customers").where("film_id != other_film_id").select("film_id", "other_film_id", "shared_customers")


def films_rented_together(src: Mapping[str, DataFrame], k: int = 5, many_films: int = MANY_FILMS) -> DataFrame:
    """For each film the ``k`` others that most of its customers rented too: film_id, place, other_film_id, shared_customers.

    Every customer counts once for a pair, however often they rented. Ties go to
    the smaller film_id; films without a common customer are not listed.
    """
    # Read several times below; the customers' film counts decide how each one is counted.
    rented = rented_films(src).checkpoint(eager=True)
    films = rented.groupBy("customer_id").agg(F.count("*").alias("films"))
    active = films.where(F.col("films") > many_films).select("customer_id")
    groups = (rented.join(active, "customer_id", "left_semi")
              .groupBy("film_id").agg(F.array_sort(F.collect_list("customer_id")).alias("customers"))
              .withColumn("film_group", F.min("film_id").over(Window.partitionBy("customers")))).checkpoint(eager=True)
    usual = rented.join(active, "customer_id", "left_anti").join(groups.select("film_id", "film_group"), "film_id", "left")
    catalogue = src["film"].count()
    if catalogue * (catalogue - 1) / 2 > PAIRS_IN_A_TASK:  # else a task can count every pair there is, whoever its customers are
        made = films.where(F.col("films") <= many_films).agg(F.sum(F.expr("films * (films - 1) / 2"))).first()[0] or 0
        tasks = max(rented.sparkSession.sparkContext.defaultParallelism, math.ceil(made / PAIRS_IN_A_TASK))
        usual = usual.repartition(tasks, "customer_id")
    # The active customers add the same to all films of a group, so only the k best of each group can be among the k best.
    pairs = _best(_pairs(usual), ["film_id", "other_group"], k).withColumnRenamed("shared_customers", "n")
    groups = groups.drop("film_group")
    other = groups.select(F.col("film_id").alias("other_film_id"), F.col("customers").alias("others"))
    both = F.coalesce(F.size(F.array_intersect("customers", "others")), F.lit(0))
    counted = (pairs.join(groups, "film_id", "left").join(other, "other_film_id", "left")
               .select("film_id", "other_film_id", (F.col("n") + F.greatest(both, F.lit(0))).alias("shared_customers")))
    # A pair found both ways has its full count in the first; the films put forward by groups are enough for the rest.
    found = (counted.unionByName(_best_by_group(groups, k))
             .groupBy("film_id", "other_film_id").agg(F.max("shared_customers").alias("shared_customers")))
    return _best(found, ["film_id"], k).select("film_id", "place", "other_film_id", "shared_customers")


# Expected result (DuckDB dialect), over the extracts registered as views under their own names.
FILMS_RENTED_TOGETHER_SQL = """
WITH newest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY rental_id ORDER BY last_update DESC) AS version FROM rental)
                WHERE version = 1),
rented AS (SELECT DISTINCT r.customer_id, f.film_id FROM newest r JOIN inventory i USING (inventory_id) JOIN film f ON f.film_id = i.film_id),
pairs AS (SELECT a.film_id, b.film_id AS other_film_id, count(*) AS shared_customers
          FROM rented a JOIN rented b ON a.customer_id = b.customer_id AND a.film_id <> b.film_id GROUP BY ALL)
SELECT film_id, CAST(place AS INTEGER) AS place, other_film_id, shared_customers
FROM (SELECT *, row_number() OVER (PARTITION BY film_id ORDER BY shared_customers DESC, other_film_id) AS place FROM pairs)
WHERE place <= 5
"""
