WITH events AS ${valid_behavior_lines}
SELECT * FROM ${item_ranking}
