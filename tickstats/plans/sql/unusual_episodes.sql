-- Unbroken runs of scored times, per symbol and label, whose scores reach three deviations.
WITH spec AS (
    SELECT label, seconds * 1000000 AS d FROM window_specs
), ticks AS (
    SELECT symbol, price, epoch_us("timestamp") AS us FROM tick_history WHERE "timestamp" IS NOT NULL
), placed AS (
    SELECT symbol, price, us, label, d, us - ((us % d) + d) % d AS start_us FROM ticks CROSS JOIN spec
), stats AS (
    SELECT symbol, label, start_us + d AS end_us, avg(price) AS avg_price,
           CASE WHEN min(price) = max(price) AND NOT isnan(max(price)) THEN 0.0
                ELSE coalesce(stddev_samp(price), 0.0) END AS std_price
    FROM placed
    GROUP BY symbol, label, start_us + d
), scores AS (
    SELECT p.us, p.symbol, p.label,
           CASE WHEN s.std_price > 0 OR isnan(s.std_price) THEN (p.price - s.avg_price) / s.std_price ELSE 0.0 END AS z
    FROM placed p
    JOIN stats s ON s.symbol = p.symbol AND s.label = p.label AND s.end_us = p.start_us
), times AS (
    SELECT symbol, label, us, count(*) AS ticks, max(z) AS high, min(z) AS low, max(abs(z)) >= 3 AS unusual
    FROM scores
    WHERE z IS NOT NULL AND NOT isnan(z)
    GROUP BY symbol, label, us
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY symbol, label ORDER BY us)
              - row_number() OVER (PARTITION BY symbol, label, unusual ORDER BY us) AS run
    FROM times
)
SELECT symbol, label AS "window", make_timestamp(min(us)) AS start_time, make_timestamp(max(us)) AS end_time,
       sum(ticks)::BIGINT AS ticks, CASE WHEN max(high) >= -min(low) THEN max(high) ELSE min(low) END AS peak_zscore
FROM runs
WHERE unusual
GROUP BY symbol, label, run
