SELECT month_date, count(*) AS row_count,
    count(*) FILTER (WHERE epoch_us(loaded_at) >= (epoch_us(CAST(date_trunc('month', month_date) + INTERVAL 1 MONTH AS TIMESTAMP))) + 60 * 86400000000) AS late_rows,
    CAST(max(floor((epoch_us(loaded_at) - (epoch_us(CAST(date_trunc('month', month_date) + INTERVAL 1 MONTH AS TIMESTAMP)))) / 86400000000)) AS BIGINT) AS max_delay_days
FROM edition_sales GROUP BY month_date
