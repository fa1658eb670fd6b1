-- The verdict, if any, on each order created from $cut_s on.
SELECT order_id, reviewed_fake FROM ${created_orders} WHERE ts_s >= $cut_s
