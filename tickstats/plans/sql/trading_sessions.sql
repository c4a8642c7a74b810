-- Stretches of archived ticks of one symbol without a break of half an hour.
WITH ticks AS (
    SELECT symbol, "timestamp" AS t, CASE WHEN isfinite(price) THEN price END AS price FROM tick_history WHERE "timestamp" IS NOT NULL
), marked AS (
    SELECT *, coalesce(epoch_us(t) - epoch_us(lag(t) OVER w) > 1800000000, true)::INT AS starts FROM ticks WINDOW w AS (PARTITION BY symbol ORDER BY t)
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY symbol ORDER BY t ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT symbol, min(t) AS start_time, max(t) AS end_time, count(*) AS ticks, min(price) AS low_price, max(price) AS high_price
FROM numbered
GROUP BY symbol, session
