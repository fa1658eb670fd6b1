SELECT 'behavior_lines' AS source, seq, line,
       if(len(string_split(line, ',')) < 5, 'too_few_fields', 'bad_number') AS reason
FROM behavior_lines ANTI JOIN ${valid_behavior_lines} USING (seq)
UNION ALL
SELECT 'access_lines', seq, line, if(len(string_split(rtrim(line, ' '), ' ')) < 7, 'too_few_fields', 'bad_time')
FROM access_lines ANTI JOIN ${valid_requests} USING (seq)
UNION ALL
SELECT 'member_lines', seq, line, if(len(string_split(line, ',')) < 3, 'too_few_fields', 'bad_number')
FROM member_lines ANTI JOIN ${valid_members} USING (seq)
