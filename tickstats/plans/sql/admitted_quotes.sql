-- Quote responses whose body is one standard JSON object holding both a symbol and a price key.
SELECT response_id, received_at, body
FROM quote_responses
WHERE json_valid(body)
  AND json_type(body) = 'OBJECT'
  AND list_contains(json_keys(body), 'symbol')
  AND list_contains(json_keys(body), 'price')
