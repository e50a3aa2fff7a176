-- Orders past the mark: the largest id ordered before 2026-03-23 00:00:00 (0 if none).
SELECT *
FROM shop_orders
WHERE id > (SELECT coalesce(max(id), 0) FROM shop_orders WHERE order_date < TIMESTAMP '2026-03-23 00:00:00')
