-- Every archived tick scored, per label, against the median and median deviation of its symbol's previous window.
WITH spec AS (
    SELECT label, seconds * 1000000 AS d FROM window_specs
), placed AS (
    SELECT symbol, price, epoch_us("timestamp") AS us, label, d, epoch_us("timestamp") - epoch_us("timestamp") % d AS start_us
    FROM tick_history CROSS JOIN spec
    WHERE "timestamp" IS NOT NULL AND symbol IS NOT NULL
), medians AS (
    SELECT symbol, label, start_us, quantile_disc(price, 0.5) AS median FROM placed WHERE isfinite(price) GROUP BY ALL
), stats AS (
    SELECT symbol, label, start_us + d AS end_us, any_value(median) AS median, 1.4826 * quantile_disc(abs(price - median), 0.5) AS deviation
    FROM placed JOIN medians USING (symbol, label, start_us)
    WHERE isfinite(price)
    GROUP BY symbol, label, start_us + d
)
SELECT make_timestamp(p.us) AS "timestamp", p.symbol, p.label AS "window",
       CASE WHEN s.deviation > 0 THEN (p.price - s.median) / s.deviation ELSE 0.0 END AS zscore_price
FROM placed p
JOIN stats s ON s.symbol = p.symbol AND s.label = p.label AND s.end_us = p.start_us
