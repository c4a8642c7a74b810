-- Every tick message exactly as the topic holds it, repeats included.
SELECT msg_offset, broker_time, value FROM tick_messages
