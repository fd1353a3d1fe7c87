"""Catalog and sales views.

Bridge tables (film_actor, film_category) are reduced to distinct pairs before
any join. Text lists are built per film or per actor with ``listagg``, whose
partial aggregation runs map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentflow.functions.expressions import group_concat, recase_word
from rentflow.operators.rentals import film_categories, paid_rentals
from rentflow.operators.reports import CURRENT_RENTALS_CTE, MONEY, UNIQUE_PAYMENTS_CTE


def _cast_pairs(film_actor: DataFrame) -> DataFrame:
    return film_actor.select("actor_id", "film_id").dropDuplicates(["actor_id", "film_id"])


def actor_info(
    actor: DataFrame, film_actor: DataFrame, film_category: DataFrame, film: DataFrame
) -> DataFrame:
    """Each actor's filmography as 'Cat: T1, T2, Cat2: T3'; NULL without categorized films."""
    titled = _cast_pairs(film_actor).join(film.select("film_id", "title"), "film_id")
    parts = (
        titled.join(film_categories(film_category), "film_id")
        .groupBy("actor_id", "category_id")
        .agg(F.min("name").alias("name"), group_concat("title").alias("titles"))
        .select("actor_id", F.concat(F.col("name"), F.lit(": "), F.col("titles")).alias("part"))
    )
    info = parts.groupBy("actor_id").agg(group_concat("part", distinct=True).alias("film_info"))
    return actor.select("actor_id", "first_name", "last_name").join(info, "actor_id", "left")


ACTOR_INFO_SQL = """
WITH fa AS (SELECT DISTINCT actor_id, film_id FROM film_actor),
fc AS (SELECT DISTINCT film_id, category_id, name FROM film_category),
parts AS (
  SELECT fa.actor_id, fc.category_id,
         MIN(fc.name) || ': ' || string_agg(f.title, ', ' ORDER BY f.title) AS part
  FROM fa JOIN film f ON f.film_id = fa.film_id JOIN fc ON fc.film_id = fa.film_id
  GROUP BY fa.actor_id, fc.category_id
),
info AS (SELECT actor_id, string_agg(DISTINCT part, ', ' ORDER BY part) AS film_info FROM parts GROUP BY actor_id)
SELECT a.actor_id, a.first_name, a.last_name, i.film_info
FROM actor a LEFT JOIN info i ON i.actor_id = a.actor_id
"""


def _film_list(
    film: DataFrame,
    film_category: DataFrame,
    film_actor: DataFrame,
    actor: DataFrame,
    entry: F.Column,
) -> DataFrame:
    cast = (
        _cast_pairs(film_actor)
        .join(actor.select("actor_id", "first_name", "last_name"), "actor_id")
        .select("film_id", entry.alias("_entry"))
        .groupBy("film_id")
        .agg(group_concat("_entry").alias("actors"))
    )
    cats = film_category.select("film_id", F.col("name").alias("category")).distinct()
    return (
        film.select("film_id", "title", "description", "rental_rate", "length", "rating")
        .join(cats, "film_id")
        .join(cast, "film_id")
        .select(
            F.col("film_id").alias("fid"),
            "title",
            "description",
            "category",
            F.col("rental_rate").alias("price"),
            "length",
            "rating",
            "actors",
        )
    )


def film_list(
    film: DataFrame, film_category: DataFrame, film_actor: DataFrame, actor: DataFrame
) -> DataFrame:
    """One row per film and category name with price, length, rating and cast."""
    entry = F.concat(F.col("first_name"), F.lit(" "), F.col("last_name"))
    return _film_list(film, film_category, film_actor, actor, entry)


def film_list_formatted(
    film: DataFrame, film_category: DataFrame, film_actor: DataFrame, actor: DataFrame
) -> DataFrame:
    """The catalog with cast names recased and run together: 'MARY ANN' 'LEE' -> 'Mary annLee'."""
    entry = F.concat(recase_word("first_name"), recase_word("last_name"))
    return _film_list(film, film_category, film_actor, actor, entry)


_FILM_LIST_SQL = """
WITH fa AS (SELECT DISTINCT actor_id, film_id FROM film_actor),
cast_ AS (
  SELECT fa.film_id, string_agg({entry}, ', ' ORDER BY {entry}) AS actors
  FROM fa JOIN actor a ON a.actor_id = fa.actor_id GROUP BY fa.film_id
),
cats AS (SELECT DISTINCT film_id, name FROM film_category)
SELECT f.film_id AS fid, f.title, f.description, c.name AS category, f.rental_rate AS price,
       f.length, f.rating, ca.actors
FROM film f JOIN cats c ON c.film_id = f.film_id JOIN cast_ ca ON ca.film_id = f.film_id
"""
FILM_LIST_SQL = _FILM_LIST_SQL.format(entry="a.first_name || ' ' || a.last_name")
FILM_LIST_FORMATTED_SQL = _FILM_LIST_SQL.format(
    entry="upper(substr(a.first_name, 1, 1)) || lower(substr(a.first_name, 2)) || "
    "upper(substr(a.last_name, 1, 1)) || lower(substr(a.last_name, 2))"
)


def customer_list(renter: DataFrame, address: DataFrame) -> DataFrame:
    """Customer directory; notes is 'active' or '' from activebool."""
    return renter.join(address, "address_id").select(
        F.col("customer_id").alias("id"),
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("name"),
        "address",
        F.col("postal_code").alias("zip code"),
        "phone",
        "city",
        "country",
        F.when(F.col("activebool"), F.lit("active")).otherwise(F.lit("")).alias("notes"),
        F.col("store_id").alias("sid"),
    )


def staff_list(staff: DataFrame, address: DataFrame) -> DataFrame:
    """Staff directory, inactive staff included."""
    return staff.join(address, "address_id").select(
        F.col("staff_id").alias("id"),
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("name"),
        "address",
        F.col("postal_code").alias("zip code"),
        "phone",
        "city",
        "country",
        F.col("store_id").alias("sid"),
    )


CUSTOMER_LIST_SQL = """
SELECT r.customer_id AS id, r.first_name || ' ' || r.last_name AS name, a.address,
       a.postal_code AS "zip code", a.phone, a.city, a.country,
       CASE WHEN r.activebool THEN 'active' ELSE '' END AS notes, r.store_id AS sid
FROM renter r JOIN address a ON a.address_id = r.address_id
"""

STAFF_LIST_SQL = """
SELECT s.staff_id AS id, s.first_name || ' ' || s.last_name AS name, a.address,
       a.postal_code AS "zip code", a.phone, a.city, a.country, s.store_id AS sid
FROM staff s JOIN address a ON a.address_id = s.address_id
"""


def sales_by_film_category(
    payment: DataFrame, rental_current: DataFrame, inventory: DataFrame, film_category: DataFrame
) -> DataFrame:
    """Payments summed by category name; a payment counts in each of its film's categories.

    Revenue is summed per film before the category bridge is joined.
    """
    per_film = (
        paid_rentals(payment, rental_current, inventory)
        .groupBy("film_id")
        .agg(F.sum("amount").alias("_s"))
    )
    return (
        per_film.join(film_categories(film_category), "film_id")
        .groupBy(F.col("name").alias("category"))
        .agg(F.sum("_s").cast(MONEY).alias("total_sales"))
        .orderBy(F.col("total_sales").desc(), F.col("category"))
    )


SALES_BY_FILM_CATEGORY_SQL = f"""
WITH {CURRENT_RENTALS_CTE.strip()}, {UNIQUE_PAYMENTS_CTE.strip()},
fc AS (SELECT DISTINCT film_id, category_id, name FROM film_category)
SELECT fc.name AS category, CAST(SUM(p.amount) AS DECIMAL(18,2)) AS total_sales
FROM pay p JOIN cur c ON c.rental_id = p.rental_id
           JOIN inventory i ON i.inventory_id = c.inventory_id
           JOIN fc ON fc.film_id = i.film_id
GROUP BY fc.name
"""


def sales_by_store(
    payment: DataFrame,
    rental_current: DataFrame,
    inventory: DataFrame,
    store: DataFrame,
    address: DataFrame,
    staff: DataFrame,
) -> DataFrame:
    """Payments summed by the copy's store, labelled 'city,country' and by manager."""
    per_store = (
        paid_rentals(payment, rental_current, inventory)
        .groupBy("store_id")
        .agg(F.sum("amount").cast(MONEY).alias("total_sales"))
    )
    mgr = staff.select(
        F.col("staff_id").alias("manager_staff_id"),
        F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("manager"),
    )
    return (
        per_store.join(store.select("store_id", "manager_staff_id", "address_id"), "store_id")
        .join(address.select("address_id", "city", "country"), "address_id")
        .join(mgr, "manager_staff_id")
        .select(
            F.concat(F.col("city"), F.lit(","), F.col("country")).alias("store"),
            "manager",
            "total_sales",
        )
        .orderBy("country", "city")
    )


SALES_BY_STORE_SQL = f"""
WITH {CURRENT_RENTALS_CTE.strip()}, {UNIQUE_PAYMENTS_CTE.strip()},
s AS (
  SELECT i.store_id, CAST(SUM(p.amount) AS DECIMAL(18,2)) AS total_sales
  FROM pay p JOIN cur c ON c.rental_id = p.rental_id JOIN inventory i ON i.inventory_id = c.inventory_id
  GROUP BY i.store_id
)
SELECT a.city || ',' || a.country AS store, m.first_name || ' ' || m.last_name AS manager, s.total_sales
FROM s JOIN store st ON st.store_id = s.store_id
       JOIN address a ON a.address_id = st.address_id
       JOIN staff m ON m.staff_id = st.manager_staff_id
"""


def category_title_list(film_category: DataFrame, film: DataFrame) -> DataFrame:
    """Per category, its films' titles joined by ', ' in binary order (NULL if none)."""
    names = film_category.groupBy("category_id").agg(F.min("name").alias("name"))
    titles = (
        film_categories(film_category)
        .join(film.select("film_id", "title"), "film_id")
        .groupBy("category_id")
        .agg(group_concat("title").alias("titles"))
    )
    return names.join(titles, "category_id", "left")


CATEGORY_TITLE_LIST_SQL = """
WITH fc AS (SELECT DISTINCT film_id, category_id FROM film_category),
n AS (SELECT category_id, MIN(name) AS name FROM film_category GROUP BY category_id),
t AS (SELECT fc.category_id, string_agg(f.title, ', ' ORDER BY f.title) AS titles
      FROM fc JOIN film f ON f.film_id = fc.film_id GROUP BY fc.category_id)
SELECT n.category_id, n.name, t.titles FROM n LEFT JOIN t ON t.category_id = n.category_id
"""


def lookup_tables(address: DataFrame, film_category: DataFrame) -> DataFrame:
    """One name per category, city and country id, from tables that repeat it on every row.

    The name on most of an id's rows counts, at a tie the smallest. A city's country is found alike.
    """

    def usual(df: DataFrame, key: str, value: str, out: str) -> DataFrame:
        counts = df.groupBy(F.col(key).alias("id"), F.col(value).alias(out)).agg(F.count(F.lit(1)).alias("n"))
        return counts.groupBy("id").agg(
            F.min(F.struct((-F.col("n")).alias("n"), out)).alias("_u"), F.sum("n").alias("source_rows")
        ).select("id", f"_u.{out}", "source_rows", (F.col("source_rows") + F.col("_u.n")).alias("other_names"))

    none = F.lit(None).cast("long").alias("country_id")
    columns = ["id", "name", "country_id", "source_rows", "other_names"]
    cities = usual(address, "city_id", "city", "name").join(
        usual(address, "city_id", "country_id", "country_id").select("id", "country_id"), "id")
    parts = {
        "category": usual(film_category, "category_id", "name", "name").select("*", none),
        "city": cities,
        "country": usual(address, "country_id", "country", "name").select("*", none),
    }
    named = [df.select(F.lit(table).alias("table_name"), *columns) for table, df in parts.items()]
    return named[0].unionByName(named[1]).unionByName(named[2])


LOOKUP_TABLES_SQL = """
WITH s AS (SELECT 'category' AS t, category_id AS id, name, CAST(NULL AS BIGINT) AS c FROM film_category
           UNION ALL SELECT 'city', city_id, city, country_id FROM address
           UNION ALL SELECT 'country', country_id, country, NULL FROM address),
n AS (SELECT t, id, name, COUNT(*) AS n FROM s GROUP BY t, id, name
      QUALIFY row_number() OVER (PARTITION BY t, id ORDER BY n DESC, name) = 1),
c AS (SELECT t, id, c, COUNT(*) AS n FROM s GROUP BY t, id, c
      QUALIFY row_number() OVER (PARTITION BY t, id ORDER BY n DESC, c) = 1),
r AS (SELECT t, id, COUNT(*) AS rows FROM s GROUP BY ALL)
SELECT n.t, n.id, n.name, c.c, r.rows, r.rows - n.n FROM n JOIN c USING (t, id) JOIN r USING (t, id)
"""
