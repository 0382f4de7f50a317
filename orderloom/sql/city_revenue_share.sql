-- Each city's orders and revenue, and its share of all revenue in percent.
WITH per_city AS (
    SELECT city, count(*) AS orders, sum(CAST(amount AS DECIMAL(38, 6))) AS revenue
    FROM silver_current
    GROUP BY city
)
SELECT city,
       orders,
       CAST(bround(revenue, 2) AS DOUBLE) AS revenue,
       round(100 * CAST(revenue AS DOUBLE) / CAST(sum(revenue) OVER () AS DOUBLE), 2) AS percent
FROM per_city
ORDER BY per_city.revenue DESC, city;
