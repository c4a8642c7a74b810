-- Z-score messages flattened to one row per element whose label is in the window catalogue.
-- The time text is read as ISO-8601 (T or space, up to six fraction digits, Z or +hh:mm; none means UTC).
WITH messages AS (
    SELECT decode(value) AS v FROM zscore_messages
), objects AS (
    SELECT v FROM messages WHERE json_valid(v) AND json_type(v) = 'OBJECT'
), elements AS (
    SELECT json_extract_string(v, '$.timestamp') AS t,
           json_extract_string(v, '$.symbol') AS symbol,
           unnest(json_extract(v, '$.windows[*]')) AS e
    FROM objects
    WHERE json_type(v, '$.windows') = 'ARRAY'
)
SELECT make_timestamp(epoch_us(
           CASE WHEN regexp_matches(t, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
                THEN TRY_CAST(CASE WHEN regexp_matches(t, '(Z|[+-]\d{2}:\d{2})$') THEN t ELSE t || 'Z' END AS TIMESTAMPTZ)
           END)) AS "timestamp",
       symbol,
       json_extract_string(e, '$.window') AS "window",
       TRY_CAST(json_extract(e, '$.zscore_price') AS DOUBLE) AS zscore_price
FROM elements
WHERE json_extract_string(e, '$.window') IN (SELECT label FROM window_specs)
