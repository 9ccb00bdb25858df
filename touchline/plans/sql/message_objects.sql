-- Each message with its payload as JSON, or null if the payload is not an object.
SELECT *, CASE WHEN json_valid(payload) THEN CASE WHEN json_type(payload) = 'OBJECT' THEN payload::JSON END END AS sent
FROM raw_messages
