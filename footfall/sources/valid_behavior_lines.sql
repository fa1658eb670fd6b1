-- The valid raw behaviour lines, typed.
WITH lines AS (SELECT seq, line FROM behavior_lines)
SELECT * FROM ${typed_behavior}
