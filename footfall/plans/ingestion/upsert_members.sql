SELECT id, name, age, seq AS last_seq
FROM ${valid_members}
QUALIFY seq = max(seq) OVER (PARTITION BY id)
