-- The messages to decode.
SELECT * FROM topic_messages
