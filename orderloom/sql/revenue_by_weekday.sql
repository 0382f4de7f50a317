-- Stored revenue by day of the week (1 is Sunday), to plan staff.
SELECT dayofweek(order_date) AS weekday,
       count(*) AS days,
       sum(total_orders) AS orders,
       CAST(sum(CAST(total_revenue AS DECIMAL(38, 2))) AS DOUBLE) AS revenue
FROM gold_current
GROUP BY ALL
ORDER BY weekday;
