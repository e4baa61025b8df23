"""Reference SQL (DuckDB) for the rental-table and catalogue jobs, over the source tables as views."""

_R = "WITH r AS (SELECT DISTINCT * FROM rental)\n"

RENTAL_CHARGE_SQL = _R + """
SELECT rental_id, return_date IS NULL AS open,
       CASE WHEN return_date IS NULL OR rental_date IS NULL THEN NULL
            ELSE CAST(date_part('day', return_date - rental_date) AS INTEGER) END AS days,
       CAST(CASE WHEN return_date IS NULL THEN 500 WHEN rental_date IS NULL THEN NULL
            ELSE 500 * greatest(1, CAST(date_part('day', return_date - rental_date) AS INTEGER)) END
            AS INTEGER) AS amount
FROM r"""

_AVAIL = _R + """,
o AS (SELECT inventory_id, count(*) AS n FROM r WHERE return_date IS NULL GROUP BY inventory_id),
ca AS (SELECT i.inventory_id, i.film_id, i.store_id, CAST(coalesce(o.n, 0) AS BIGINT) AS open_rentals,
              coalesce(o.n, 0) = 0 AS available
       FROM inventory i LEFT JOIN o ON i.inventory_id = o.inventory_id)
"""

COPY_AVAILABILITY_SQL = _AVAIL + "SELECT * FROM ca"

STORE_AVAILABILITY_SQL = _AVAIL + """
SELECT store_id, CAST(count(*) AS BIGINT) AS copies,
       CAST(sum(CASE WHEN available THEN 1 ELSE 0 END) AS BIGINT) AS available,
       CAST(sum(CASE WHEN available THEN 0 ELSE 1 END) AS BIGINT) AS out
FROM ca GROUP BY store_id"""

FILM_AVAILABILITY_SQL = _AVAIL + """
SELECT ca.film_id, ca.store_id, f.title, CAST(count(*) AS BIGINT) AS copies,
       CAST(sum(CASE WHEN available THEN 1 ELSE 0 END) AS BIGINT) AS available
FROM ca LEFT JOIN film f ON ca.film_id = f.film_id GROUP BY ca.film_id, ca.store_id, f.title"""

COPIES_OPEN_TWICE_SQL = _R + """
SELECT inventory_id, CAST(count(*) AS BIGINT) AS open_rentals, list(rental_id ORDER BY rental_id) AS rental_ids
FROM r WHERE return_date IS NULL GROUP BY inventory_id HAVING count(*) >= 2"""

OPEN_RENTALS_BY_CUSTOMER_SQL = _R + """
SELECT customer_id, CAST(count(*) AS BIGINT) AS open_rentals, min(rental_date) AS oldest
FROM r WHERE return_date IS NULL GROUP BY customer_id"""

CUSTOMER_TOTALS_SQL = _R + """
SELECT customer_id, CAST(count(*) AS BIGINT) AS rentals,
       CAST(sum(CASE WHEN return_date IS NULL THEN 500
            ELSE 500 * greatest(1, CAST(date_part('day', return_date - rental_date) AS INTEGER)) END) AS BIGINT) AS amount,
       min(rental_date) AS first_rental, max(rental_date) AS last_rental
FROM r WHERE rental_date IS NOT NULL GROUP BY customer_id"""

RENTAL_TIME_ANOMALIES_SQL = _R + """
SELECT rental_id,
       CASE WHEN rental_date IS NULL THEN 'no_date' ELSE 'returned_before_rented' END AS problem,
       rental_date, return_date
FROM r WHERE rental_date IS NULL OR return_date < rental_date"""

DROPPED_RENTALS_SQL = _R + """,
fc AS (SELECT x.film_id, c.name AS category, f.title
       FROM film f JOIN film_category x ON f.film_id = x.film_id JOIN category c ON x.category_id = c.category_id),
cast_rows AS (SELECT DISTINCT fc.category, fc.title
              FROM fc JOIN film_actor fa ON fc.film_id = fa.film_id JOIN actor a ON fa.actor_id = a.actor_id),
placed AS (SELECT p.customer_id FROM patron p JOIN address a ON p.address_id = a.address_id
           JOIN city ci ON a.city_id = ci.city_id JOIN country co ON ci.country_id = co.country_id)
SELECT rental_id, reason FROM (
  SELECT r.rental_id,
    CASE WHEN r.rental_date IS NULL THEN 'no_date'
         WHEN i.inventory_id IS NULL THEN 'no_copy'
         WHEN f.film_id IS NULL THEN 'no_film'
         WHEN p.customer_id IS NULL THEN 'no_customer'
         WHEN NOT EXISTS (SELECT 1 FROM placed pl WHERE pl.customer_id = r.customer_id) THEN 'no_place'
         WHEN NOT EXISTS (SELECT 1 FROM fc WHERE fc.film_id = i.film_id) THEN 'no_category'
         WHEN NOT EXISTS (SELECT 1 FROM fc JOIN cast_rows cr ON fc.category = cr.category AND fc.title = cr.title
                          WHERE fc.film_id = i.film_id) THEN 'no_film_row'
    END AS reason
  FROM r LEFT JOIN inventory i ON r.inventory_id = i.inventory_id
  LEFT JOIN film f ON i.film_id = f.film_id
  LEFT JOIN patron p ON r.customer_id = p.customer_id)
WHERE reason IS NOT NULL"""

DUPLICATE_CUSTOMERS_SQL = """
SELECT store_id, upper(first_name) AS first_name_key, upper(last_name) AS last_name_key,
       lower(email) AS email_key, list(customer_id ORDER BY customer_id) AS customer_ids,
       min(customer_id) AS kept
FROM patron
WHERE store_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL AND email IS NOT NULL
GROUP BY store_id, upper(first_name), upper(last_name), lower(email)
HAVING count(*) >= 2"""

LATE_RETURNS_BY_STORE_SQL = _R + """,
c AS (SELECT r.*, i.film_id, i.store_id FROM r JOIN inventory i USING (inventory_id) WHERE rental_date IS NOT NULL),
u AS (SELECT store_id, quantile_disc(CAST(date_part('day', return_date - rental_date) AS INTEGER), 0.5) AS usual_days
      FROM c WHERE return_date >= rental_date GROUP BY store_id)
SELECT store_id, film_id, any_value(title) AS title, any_value(usual_days) AS usual_days,
       CAST(count(*) AS BIGINT) AS late_rentals, min(rental_date) AS oldest
FROM c JOIN u USING (store_id) LEFT JOIN film USING (film_id)
WHERE return_date IS NULL AND date_part('day', TIMESTAMP '2026-12-01' - rental_date) > usual_days
GROUP BY store_id, film_id"""

PAYMENT_ANOMALIES_SQL = _R + """,
p AS (SELECT DISTINCT * FROM payment),
n AS (SELECT rental_id, count(*) AS payments, sum(amount) AS paid FROM p GROUP BY rental_id),
wrong AS (
  SELECT rental_id, 'no_rental' AS problem FROM n WHERE rental_id NOT IN (SELECT rental_id FROM r)
  UNION ALL SELECT rental_id, 'unpaid' FROM r WHERE rental_id NOT IN (SELECT rental_id FROM n)
  UNION ALL SELECT rental_id, 'paid_twice' FROM n WHERE payments > 1 AND rental_id IN (SELECT rental_id FROM r)
  UNION ALL SELECT rental_id, CASE WHEN p.customer_id <> r.customer_id THEN 'other_customer'
                                   WHEN p.staff_id <> r.staff_id THEN 'other_staff' ELSE 'other_time' END
  FROM r JOIN p USING (rental_id) JOIN n USING (rental_id)
  WHERE payments = 1 AND (p.customer_id <> r.customer_id OR p.staff_id <> r.staff_id
                          OR p.payment_date IS DISTINCT FROM r.rental_date OR r.rental_date IS NULL))
SELECT rental_id, problem, CAST(coalesce(payments, 0) AS BIGINT) AS payments,
       CAST(coalesce(paid, 0) AS DECIMAL(20, 2)) AS paid
FROM wrong LEFT JOIN n USING (rental_id)"""
