SELECT * EXCLUDE (ingested_at) FROM int_product_sales_summary
