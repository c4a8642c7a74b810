-- Admitted quotes with symbol and price as the text of their JSON values, stamped with the arrival time.
SELECT response_id,
       json_extract_string(body, '$.symbol') AS symbol,
       json_extract_string(body, '$.price') AS price,
       received_at AS "timestamp"
FROM quote_responses
WHERE json_valid(body)
  AND json_type(body) = 'OBJECT'
  AND list_contains(json_keys(body), 'symbol')
  AND list_contains(json_keys(body), 'price')
