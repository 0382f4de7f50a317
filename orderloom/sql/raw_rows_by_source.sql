-- Raw rows of each sending system, and how many have no usable amount or city.
SELECT source_system,
       count(*) AS raw_rows,
       count_if(amount IS NULL OR amount <= 0) AS no_amount,
       count_if(trim(coalesce(city, '')) = '') AS no_city
FROM bronze_orders
GROUP BY ALL
ORDER BY raw_rows DESC, source_system;
