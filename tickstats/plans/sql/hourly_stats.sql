-- Window statistics of the tick archive for the one-hour window alone.
WITH ticks AS (
    SELECT symbol, price, epoch_us("timestamp") AS us FROM tick_history WHERE "timestamp" IS NOT NULL
)
SELECT make_timestamp(us - ((us % 3600000000) + 3600000000) % 3600000000 + 3600000000) AS "timestamp",
       symbol, '1h' AS "window", avg(price) AS avg_price, coalesce(stddev_samp(price), 0.0) AS std_price
FROM ticks
GROUP BY 1, 2
