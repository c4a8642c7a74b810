-- Statistics of archived ticks in windows that end every five minutes, for labels of whole five minutes.
WITH ticks AS (
    SELECT symbol, price, epoch_us("timestamp") AS us FROM tick_history WHERE "timestamp" IS NOT NULL
), placed AS (
    SELECT symbol, price, label, unnest(range(us - us % 300000000 + 300000000, us - us % 300000000 + 300000001 + (seconds - 300) * 1000000, 300000000)) AS end_us
    FROM ticks CROSS JOIN window_specs
    WHERE seconds % 300 = 0
)
SELECT make_timestamp(end_us) AS "timestamp", symbol, label AS "window", avg(price) AS avg_price,
       CASE WHEN min(price) = max(price) AND NOT isnan(max(price)) THEN 0.0 ELSE coalesce(stddev_samp(price), 0.0) END AS std_price
FROM placed
GROUP BY end_us, symbol, label
