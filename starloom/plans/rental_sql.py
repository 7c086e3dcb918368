"""Reference SQL for the film rental jobs, over the exported store tables."""

DIM_DATE_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS date, CAST(year(d) AS INTEGER) AS year,
       CAST(quarter(d) AS INTEGER) AS quarter, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day, CAST(weekofyear(d) AS INTEGER) AS week,
       isodow(d) >= 6 AS is_weekend
FROM (SELECT DISTINCT CAST(timezone('UTC', payment_date) AS DATE) AS d FROM payment)
"""

DIM_CUSTOMER_SQL = """
SELECT customer_id AS customer_key, customer_id, first_name, last_name, email, address, address2,
       district, city, country, postal_code, phone, active, CAST(create_date AS TIMESTAMP) AS create_date,
       DATE '2017-07-05' AS start_date, DATE '2017-07-05' AS end_date
FROM rental_customer JOIN address USING (address_id)
"""

DIM_MOVIE_SQL = """
SELECT film_id AS movie_key, film_id, title, description, release_year, language, original_language,
       rental_duration, length, rating, special_features
FROM film
"""

DIM_STORE_SQL = """
SELECT store_id AS store_key, store_id, address, address2, district, city, country, postal_code,
       manager_first_name, manager_last_name, DATE '2017-07-05' AS start_date, DATE '2017-07-05' AS end_date
FROM store JOIN address USING (address_id)
"""

RENTAL_STAR_BUILD_SQL = """
SELECT CAST(strftime(timezone('UTC', payment_date), '%Y%m%d') AS INTEGER) AS date_key,
       r.customer_id AS customer_key, film_id AS movie_key, store_id AS store_key, amount AS sales_amount
FROM payment JOIN rental r USING (rental_id) JOIN inventory USING (inventory_id)
"""

SALES_BY_STORE_SQL = """
SELECT store_id, city || ',' || country AS store, manager_first_name || ' ' || manager_last_name AS manager,
       total_sales
FROM store JOIN address USING (address_id)
JOIN (SELECT store_id, SUM(amount) AS total_sales FROM payment JOIN rental USING (rental_id)
      JOIN inventory USING (inventory_id) GROUP BY store_id) USING (store_id)
"""

INVENTORY_IN_STOCK_SQL = """
SELECT inventory_id, film_id, store_id,
       inventory_id NOT IN (SELECT inventory_id FROM rental WHERE return_date IS NULL) AS in_stock
FROM inventory
"""

INVENTORY_HOLDER_SQL = """
SELECT inventory_id, customer_id
FROM inventory LEFT JOIN (
    SELECT inventory_id, customer_id FROM rental WHERE return_date IS NULL
    QUALIFY row_number() OVER (PARTITION BY inventory_id ORDER BY rental_date DESC, rental_id DESC) = 1)
USING (inventory_id)
"""

CUSTOMER_BALANCE_SQL = """
WITH fees AS (
    SELECT r.customer_id, SUM(rental_rate + greatest(coalesce(
        CAST(floor((epoch(return_date) - epoch(rental_date)) / 86400) AS INTEGER) - rental_duration, 0), 0)) AS fees
    FROM rental r JOIN inventory USING (inventory_id) JOIN film USING (film_id)
    WHERE rental_date < TIMESTAMPTZ '2017-07-06 00:00:00+00' GROUP BY 1),
paid AS (SELECT customer_id, SUM(amount) AS paid FROM payment
         WHERE payment_date < TIMESTAMPTZ '2017-07-06 00:00:00+00' GROUP BY 1)
SELECT customer_id, coalesce(fees, 0) - coalesce(paid, 0) AS balance
FROM rental_customer LEFT JOIN fees USING (customer_id) LEFT JOIN paid USING (customer_id)
"""
