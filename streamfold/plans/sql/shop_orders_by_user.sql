-- Per shop user: order count, total quantity, first and last order date.
SELECT u.id AS user_id,
       count(o.id) AS n_orders,
       coalesce(sum(o.quantity), 0)::BIGINT AS total_quantity,
       min(o.order_date) AS first_order,
       max(o.order_date) AS last_order
FROM shop_users u
LEFT JOIN shop_orders o ON o.user_id = u.id
GROUP BY u.id
