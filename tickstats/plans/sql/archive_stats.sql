-- Window statistics of the tick archive for every catalogue label.
WITH spec AS (
    SELECT label, seconds * 1000000 AS d FROM window_specs
), ticks AS (
    SELECT symbol, price, epoch_us("timestamp") AS us FROM tick_history WHERE "timestamp" IS NOT NULL
), placed AS (
    SELECT symbol, price, label, us - ((us % d) + d) % d + d AS end_us FROM ticks CROSS JOIN spec
)
SELECT make_timestamp(end_us) AS "timestamp", symbol, label AS "window",
       avg(price) AS avg_price, coalesce(stddev_samp(price), 0.0) AS std_price
FROM placed
GROUP BY end_us, symbol, label
