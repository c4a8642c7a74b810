-- Catalogue z-score documents with the offset of the message that carried them, repeats included.
WITH messages AS (
    SELECT msg_offset, decode(value) AS v FROM zscore_messages
), objects AS (
    SELECT msg_offset, v FROM messages WHERE json_valid(v) AND json_type(v) = 'OBJECT'
), elements AS (
    SELECT msg_offset,
           json_extract_string(v, '$.timestamp') AS t,
           json_extract_string(v, '$.symbol') AS symbol,
           i AS position,
           json_extract(v, '$.windows[' || i || ']') AS e
    FROM objects, range(CAST(json_array_length(v, '$.windows') AS BIGINT)) AS r(i)
    WHERE json_type(v, '$.windows') = 'ARRAY'
)
SELECT msg_offset,
       make_timestamp(epoch_us(
           CASE WHEN regexp_matches(t, '^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$')
                THEN TRY_CAST(CASE WHEN regexp_matches(t, '(Z|[+-]\d{2}:\d{2})$') THEN t ELSE t || 'Z' END AS TIMESTAMPTZ)
           END)) AS "timestamp",
       symbol,
       json_extract_string(e, '$.window') AS "window",
       TRY_CAST(json_extract(e, '$.zscore_price') AS DOUBLE) AS zscore_price
FROM elements
WHERE json_extract_string(e, '$.window') IN (SELECT label FROM window_specs)
