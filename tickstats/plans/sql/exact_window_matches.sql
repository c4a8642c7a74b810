-- Archive ticks matched, per label, to their symbol's statistics of the window ending exactly at the tick.
WITH spec AS (
    SELECT label, seconds * 1000000 AS d FROM window_specs
), ticks AS (
    SELECT symbol, price, "timestamp", epoch_us("timestamp") AS us FROM tick_history WHERE "timestamp" IS NOT NULL
), placed AS (
    SELECT symbol, price, "timestamp", us, label, d, us - ((us % d) + d) % d AS start_us FROM ticks CROSS JOIN spec
), stats AS (
    SELECT symbol, label, start_us + d AS end_us, avg(price) AS avg_price,
           coalesce(stddev_samp(price), 0.0) AS std_price
    FROM placed
    GROUP BY symbol, label, start_us + d
)
SELECT make_timestamp(p.us) AS "timestamp", p.symbol, p.price, p.label AS "window", s.avg_price, s.std_price
FROM placed p
JOIN stats s ON s.symbol = p.symbol AND s.label = p.label AND s.end_us = p.us
