-- The bit of the enclosing row's `user_id` in a bitmap of 2^29 bits.
SELECT list_reduce([ascii(c)::BIGINT FOR c IN string_split(user_id::VARCHAR, '')], lambda h, c: (h * 61 + c) % 536870912)
