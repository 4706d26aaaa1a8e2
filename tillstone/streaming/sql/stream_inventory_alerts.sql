WITH running AS (
    SELECT product_id, stock AS current_stock, l.ingested_at AS crossed_at, cart_id, line_number,
        sum(quantity) OVER (
            PARTITION BY product_id ORDER BY l.ingested_at, cart_id, line_number
        )::BIGINT AS units_sold
    FROM raw_cart_items l JOIN raw_products USING (product_id)
    WHERE l.ingested_at IS NOT NULL AND quantity > 0
)
SELECT * FROM running
WHERE units_sold > current_stock
QUALIFY units_sold = min(units_sold) OVER (PARTITION BY product_id)
