-- Every tick message payload, repeats included.
SELECT value FROM tick_messages
