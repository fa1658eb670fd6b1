WITH placed AS ${created_orders}
SELECT this.order_id, this.user_id, this.ts_s AS created_s, count(*) AS recent_orders,
       count(*) FILTER (other.item_id = this.item_id) AS same_item_orders
FROM placed this
JOIN placed other ON other.user_id = this.user_id AND other.ts_s > this.ts_s - 3600 AND other.ts_s <= this.ts_s
GROUP BY this.order_id, this.user_id, this.ts_s
HAVING recent_orders >= 5
