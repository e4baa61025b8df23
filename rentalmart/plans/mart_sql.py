"""Reference SQL (DuckDB) for constraint checks and source references, over the source tables as views."""

CHECK_ROWS_SQL = """
SELECT CAST(NULL AS VARCHAR) AS table_name, CAST(NULL AS VARCHAR) AS check_name,
       CAST(NULL AS BIGINT) AS failing_rows WHERE false"""

CHECK_REFERENCES_SQL = """
SELECT CAST(NULL AS VARCHAR) AS table_name, CAST(NULL AS VARCHAR) AS column_name,
       CAST(NULL AS BIGINT) AS orphan_rows WHERE false"""

SOURCE_REFERENCES_SQL = """
WITH refs AS (
  SELECT 'city' AS child_table, 'country_id' AS child_column,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM city c WHERE c.country_id IS NOT NULL
            AND c.country_id NOT IN (SELECT country_id FROM country))) AS orphan_rows,
         (SELECT count(DISTINCT country_id) FROM city c WHERE c.country_id IS NOT NULL
            AND c.country_id NOT IN (SELECT country_id FROM country)) AS orphan_ids
  UNION ALL SELECT 'address', 'city_id',
         (SELECT count(*) FROM (SELECT DISTINCT * FROM address c WHERE c.city_id IS NOT NULL
            AND c.city_id NOT IN (SELECT city_id FROM city))),
         (SELECT count(DISTINCT city_id) FROM address c WHERE c.city_id IS NOT NULL
            AND c.city_id NOT IN (SELECT city_id FROM city))
  UNION ALL SELECT 'patron', 'address_id',
         (SELECT count(*) FROM (SELECT DISTINCT * FROM patron c WHERE c.address_id IS NOT NULL
            AND c.address_id NOT IN (SELECT address_id FROM address))),
         (SELECT count(DISTINCT address_id) FROM patron c WHERE c.address_id IS NOT NULL
            AND c.address_id NOT IN (SELECT address_id FROM address))
  UNION ALL SELECT 'inventory', 'film_id',
         (SELECT count(*) FROM (SELECT DISTINCT * FROM inventory c WHERE c.film_id IS NOT NULL
            AND c.film_id NOT IN (SELECT film_id FROM film))),
         (SELECT count(DISTINCT film_id) FROM inventory c WHERE c.film_id IS NOT NULL
            AND c.film_id NOT IN (SELECT film_id FROM film))
  UNION ALL SELECT 'film_category', 'film_id',
         (SELECT count(*) FROM (SELECT DISTINCT * FROM film_category c WHERE c.film_id IS NOT NULL
            AND c.film_id NOT IN (SELECT film_id FROM film))),
         (SELECT count(DISTINCT film_id) FROM film_category c WHERE c.film_id IS NOT NULL
            AND c.film_id NOT IN (SELECT film_id FROM film))
  UNION ALL SELECT 'film_category', 'category_id',
         (SELECT count(*) FROM (SELECT DISTINCT * FROM film_category c WHERE c.category_id IS NOT NULL
            AND c.category_id NOT IN (SELECT category_id FROM category))),
         (SELECT count(DISTINCT category_id) FROM film_category c WHERE c.category_id IS NOT NULL
            AND c.category_id NOT IN (SELECT category_id FROM category))
  UNION ALL SELECT 'film_actor', 'film_id',
         (SELECT count(*) FROM (SELECT DISTINCT * FROM film_actor c WHERE c.film_id IS NOT NULL
            AND c.film_id NOT IN (SELECT film_id FROM film))),
         (SELECT count(DISTINCT film_id) FROM film_actor c WHERE c.film_id IS NOT NULL
            AND c.film_id NOT IN (SELECT film_id FROM film))
  UNION ALL SELECT 'film_actor', 'actor_id',
         (SELECT count(*) FROM (SELECT DISTINCT * FROM film_actor c WHERE c.actor_id IS NOT NULL
            AND c.actor_id NOT IN (SELECT actor_id FROM actor))),
         (SELECT count(DISTINCT actor_id) FROM film_actor c WHERE c.actor_id IS NOT NULL
            AND c.actor_id NOT IN (SELECT actor_id FROM actor))
  UNION ALL SELECT 'rental', 'inventory_id',
         (SELECT count(*) FROM (SELECT DISTINCT * FROM rental c WHERE c.inventory_id IS NOT NULL
            AND c.inventory_id NOT IN (SELECT inventory_id FROM inventory))),
         (SELECT count(DISTINCT inventory_id) FROM rental c WHERE c.inventory_id IS NOT NULL
            AND c.inventory_id NOT IN (SELECT inventory_id FROM inventory))
  UNION ALL SELECT 'rental', 'customer_id',
         (SELECT count(*) FROM (SELECT DISTINCT * FROM rental c WHERE c.customer_id IS NOT NULL
            AND c.customer_id NOT IN (SELECT customer_id FROM patron))),
         (SELECT count(DISTINCT customer_id) FROM rental c WHERE c.customer_id IS NOT NULL
            AND c.customer_id NOT IN (SELECT customer_id FROM patron)))
SELECT child_table, child_column, CAST(orphan_rows AS BIGINT) AS orphan_rows,
       CAST(orphan_ids AS BIGINT) AS orphan_ids
FROM refs WHERE orphan_rows > 0"""
