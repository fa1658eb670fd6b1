-- Holds as long as event times rise along the topic.
WITH events AS ${valid_topic_events}
SELECT * FROM ${item_ranking}
