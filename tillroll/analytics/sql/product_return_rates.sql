SELECT *,
       (2000 * units_returned + units_sold) // nullif(2 * units_sold, 0) / 10 AS return_rate_pct,
       sum(2000 * units_returned + units_sold) OVER () // nullif(sum(2 * units_sold) OVER (), 0) / 10
           AS overall_return_rate_pct
FROM (
    SELECT stock_code, sum(sold)::BIGINT AS units_sold, sum(returned)::BIGINT AS units_returned,
           count(*) FILTER (sold + returned = 0) AS odd_lines
    FROM (
        SELECT stock_code, if(is_cancelled = 0, greatest(quantity, 0), 0) AS sold,
               if(is_cancelled = 1, greatest(-quantity, 0), 0) AS returned
        FROM {{product_lines}}
    )
    GROUP BY stock_code
)
