"""Reference SQL (DuckDB) for the desk-log jobs that plain SQL can state, over the source tables as views."""

# Each request id once; exact repeats of a row are one request.
_LOG = "WITH d AS (SELECT DISTINCT * FROM desk_request)\n"

VALIDATE_REQUESTS_SQL = _LOG + """
SELECT request_id, reason FROM (
  SELECT request_id,
    CASE WHEN kind IS NULL OR kind NOT IN ('checkout', 'return', 'signup') THEN 'bad_kind'
         WHEN kind = 'checkout' AND (customer_id IS NULL OR inventory_id IS NULL OR staff_id IS NULL
              OR amount IS NULL OR rental_id IS NULL) THEN 'missing_argument'
         WHEN kind = 'return' AND rental_id IS NULL THEN 'missing_argument'
         WHEN kind = 'signup' AND (store_id IS NULL OR first_name IS NULL OR last_name IS NULL
              OR address IS NULL OR city IS NULL OR district IS NULL OR phone IS NULL) THEN 'missing_argument'
    END AS reason
  FROM d)
WHERE reason IS NOT NULL"""

REGISTER_RETURNS_SQL = _LOG + """,
rt AS (SELECT request_id, rental_id FROM d WHERE kind = 'return'),
r AS (SELECT DISTINCT rental_id, return_date FROM rental),
first AS (SELECT rental_id, min(request_id) AS first_return FROM rt GROUP BY rental_id)
SELECT rt.request_id, rt.rental_id,
  CASE WHEN r.rental_id IS NULL THEN 'not_found'
       WHEN r.return_date IS NULL AND rt.request_id = first.first_return THEN 'returned'
       ELSE 'already_returned' END AS status
FROM rt LEFT JOIN r ON rt.rental_id = r.rental_id LEFT JOIN first ON rt.rental_id = first.rental_id"""

REGISTER_RETURNS_ROWS_SQL = _LOG + """,
rt AS (SELECT request_id, requested_at, rental_id FROM d WHERE kind = 'return'),
first AS (SELECT rental_id, min(request_id) AS first_return FROM rt GROUP BY rental_id)
SELECT r.rental_id, r.rental_date, r.inventory_id, r.customer_id, r.staff_id,
       rt.requested_at AS return_date, rt.requested_at AS last_update
FROM (SELECT DISTINCT * FROM rental) r
JOIN first ON r.rental_id = first.rental_id
JOIN rt ON rt.request_id = first.first_return
WHERE r.return_date IS NULL"""

REGISTER_CHECKOUTS_SQL = _LOG + """,
co AS (SELECT d.*, (EXISTS (SELECT 1 FROM inventory i WHERE i.inventory_id = d.inventory_id)
                    AND EXISTS (SELECT 1 FROM patron p WHERE p.customer_id = d.customer_id)) AS valid
       FROM d WHERE kind = 'checkout'),
busy AS (SELECT DISTINCT inventory_id FROM rental WHERE return_date IS NULL),
winner AS (SELECT inventory_id, min(request_id) AS w FROM co WHERE valid GROUP BY inventory_id),
s AS (
  SELECT co.request_id, co.rental_id,
    CASE WHEN co.inventory_id IN (SELECT inventory_id FROM busy) THEN 'unavailable'
         WHEN co.request_id > winner.w THEN 'unavailable'
         WHEN NOT co.valid THEN 'invalid_reference'
         ELSE 'rented' END AS status
  FROM co LEFT JOIN winner ON co.inventory_id = winner.inventory_id)
SELECT request_id, status, CASE WHEN status = 'rented' THEN rental_id END AS rental_id FROM s"""

# Capitalise every run of letters and digits: first character upper, rest lower.
_INITCAP = """array_to_string(list_transform(regexp_extract_all({x}, '([\\pL\\pN]+|[^\\pL\\pN]+)'),
  lambda t: CASE WHEN regexp_matches(t, '^[\\pL\\pN]') THEN upper(t[1]) || lower(t[2:]) ELSE t END), '')"""


def _initcap(x: str) -> str:
    return f"CASE WHEN {x} IS NULL THEN NULL ELSE {_INITCAP.format(x=x)} END"


_SIGNUP = _LOG + """,
s AS (SELECT d.*, upper(first_name) AS k_first, upper(last_name) AS k_last, lower(email) AS k_email,
             (SELECT min(city_id) FROM city c WHERE upper(c.city) = upper(d.city)) AS city_id_found,
             store_id IS NOT NULL AND first_name IS NOT NULL AND last_name IS NOT NULL
             AND email IS NOT NULL AS keyed
      FROM d WHERE kind = 'signup'),
known AS (SELECT p.store_id, upper(p.first_name) AS k_first, upper(p.last_name) AS k_last,
                 lower(p.email) AS k_email, min(p.customer_id) AS known_id
          FROM patron p JOIN address a ON p.address_id = a.address_id JOIN city c ON a.city_id = c.city_id
          WHERE p.store_id IS NOT NULL AND p.first_name IS NOT NULL AND p.last_name IS NOT NULL
            AND p.email IS NOT NULL
          GROUP BY 1, 2, 3, 4),
creator AS (SELECT store_id, k_first, k_last, k_email, min(request_id) AS creator
            FROM s WHERE keyed AND city_id_found IS NOT NULL GROUP BY 1, 2, 3, 4),
j AS (SELECT s.*, known.known_id, creator.creator,
        CASE WHEN known.known_id IS NOT NULL THEN 'existing'
             WHEN creator.creator IS NOT NULL AND s.request_id > creator.creator THEN 'existing'
             WHEN s.city_id_found IS NULL THEN 'unknown_city'
             ELSE 'created' END AS status
      FROM s LEFT JOIN known ON s.keyed AND s.store_id = known.store_id AND s.k_first = known.k_first
                              AND s.k_last = known.k_last AND s.k_email = known.k_email
             LEFT JOIN creator ON s.keyed AND s.store_id = creator.store_id AND s.k_first = creator.k_first
                              AND s.k_last = creator.k_last AND s.k_email = creator.k_email),
created AS (SELECT request_id,
                   (SELECT max(customer_id) FROM patron) + row_number() OVER (ORDER BY request_id) AS new_customer_id,
                   (SELECT max(address_id) FROM address) + row_number() OVER (ORDER BY request_id) AS new_address_id
            FROM j WHERE status = 'created')
"""

REGISTER_CUSTOMERS_SQL = _SIGNUP + """
SELECT j.request_id, j.status,
  CAST(CASE WHEN j.status = 'unknown_city' THEN NULL
            WHEN j.known_id IS NOT NULL THEN j.known_id
            WHEN j.status = 'created' THEN c.new_customer_id
            ELSE cc.new_customer_id END AS BIGINT) AS customer_id
FROM j LEFT JOIN created c ON j.request_id = c.request_id
LEFT JOIN created cc ON j.creator = cc.request_id"""

REGISTER_CUSTOMERS_ROWS_SQL = _SIGNUP + f"""
SELECT CAST(c.new_customer_id AS BIGINT) AS customer_id, j.store_id,
       {_initcap('j.first_name')} AS first_name, {_initcap('j.last_name')} AS last_name,
       lower(j.email) AS email, CAST(c.new_address_id AS BIGINT) AS address_id,
       {_initcap('j.address')} AS address, {_initcap('j.address2')} AS address2,
       {_initcap('j.district')} AS district, j.city_id_found AS city_id, j.postal_code, j.phone,
       true AS activebool, CAST(1 AS INTEGER) AS active, CAST(j.requested_at AS DATE) AS create_date,
       j.requested_at AS last_update
FROM j JOIN created c ON j.request_id = c.request_id"""

RESOLVE_ADDRESSES_SQL = _LOG + """,
s AS (SELECT d.*, upper(address) AS k_address,
             (SELECT min(city_id) FROM city c WHERE upper(c.city) = upper(d.city)) AS city_id_found
      FROM d WHERE kind = 'signup'),
known AS (SELECT upper(address) AS k_address, city_id, min(address_id) AS known_id
          FROM address WHERE city_id IS NOT NULL GROUP BY 1, 2),
creator AS (SELECT k_address, city_id_found, min(request_id) AS creator FROM s
            WHERE city_id_found IS NOT NULL AND k_address IS NOT NULL GROUP BY 1, 2),
j AS (SELECT s.request_id, known.known_id, creator.creator,
        CASE WHEN s.city_id_found IS NULL THEN 'unknown_city'
             WHEN known.known_id IS NOT NULL THEN 'reused'
             WHEN creator.creator IS NOT NULL AND s.request_id > creator.creator THEN 'reused'
             ELSE 'created' END AS status
      FROM s LEFT JOIN known ON s.k_address = known.k_address AND s.city_id_found = known.city_id
             LEFT JOIN creator ON s.k_address = creator.k_address AND s.city_id_found = creator.city_id_found),
created AS (SELECT request_id,
                   (SELECT max(address_id) FROM address) + row_number() OVER (ORDER BY request_id) AS new_id
            FROM j WHERE status = 'created')
SELECT j.request_id, j.status,
  CAST(CASE WHEN j.status = 'unknown_city' THEN NULL
            WHEN j.known_id IS NOT NULL THEN j.known_id
            WHEN j.status = 'created' THEN c.new_id
            ELSE cc.new_id END AS BIGINT) AS address_id
FROM j LEFT JOIN created c ON j.request_id = c.request_id LEFT JOIN created cc ON j.creator = cc.request_id"""

LOAD_SOURCES_SQL = """
WITH t AS (
""" + "\nUNION ALL\n".join(
    f"""  SELECT '{t}' AS table_name,
         (SELECT count(*) FROM {t}) AS rows_read,
         (SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS repeats,
         (SELECT count(*) FROM (SELECT DISTINCT * FROM {t}) x
          WHERE x.{k} IS NULL {extra}) AS bad_key"""
    for t, k, extra in [
        ("country", "country_id", "OR x.country_id IN (SELECT country_id FROM (SELECT DISTINCT * FROM country) GROUP BY country_id HAVING count(*) > 1)"),
        ("city", "city_id", "OR x.city_id IN (SELECT city_id FROM (SELECT DISTINCT * FROM city) GROUP BY city_id HAVING count(*) > 1)"),
        ("category", "category_id", "OR x.category_id IN (SELECT category_id FROM (SELECT DISTINCT * FROM category) GROUP BY category_id HAVING count(*) > 1)"),
        ("address", "address_id", "OR x.address_id IN (SELECT address_id FROM (SELECT DISTINCT * FROM address) GROUP BY address_id HAVING count(*) > 1)"),
        ("patron", "customer_id", "OR x.customer_id IN (SELECT customer_id FROM (SELECT DISTINCT * FROM patron) GROUP BY customer_id HAVING count(*) > 1)"),
        ("film", "film_id", "OR x.film_id IN (SELECT film_id FROM (SELECT DISTINCT * FROM film) GROUP BY film_id HAVING count(*) > 1)"),
        ("film_category", "film_id", ""),
        ("actor", "actor_id", "OR x.actor_id IN (SELECT actor_id FROM (SELECT DISTINCT * FROM actor) GROUP BY actor_id HAVING count(*) > 1)"),
        ("film_actor", "film_id", ""),
        ("inventory", "inventory_id", "OR x.inventory_id IN (SELECT inventory_id FROM (SELECT DISTINCT * FROM inventory) GROUP BY inventory_id HAVING count(*) > 1)"),
        ("rental", "rental_id", "OR x.rental_id IN (SELECT rental_id FROM (SELECT DISTINCT * FROM rental) GROUP BY rental_id HAVING count(*) > 1)"),
        ("desk_request", "request_id", "OR x.request_id IN (SELECT request_id FROM (SELECT DISTINCT * FROM desk_request) GROUP BY request_id HAVING count(*) > 1)"),
    ]) + """)
SELECT table_name, CAST(rows_read AS BIGINT) AS rows_read, CAST(repeats AS BIGINT) AS repeats,
       CAST(bad_key AS BIGINT) AS bad_key, CAST(rows_read - repeats - bad_key AS BIGINT) AS rows_kept
FROM t"""
