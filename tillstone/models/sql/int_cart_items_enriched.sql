SELECT * EXCLUDE (category, user_country, ingested_at),
    category, user_city AS address_city, user_country AS address_country, ingested_at
FROM fct_sales
