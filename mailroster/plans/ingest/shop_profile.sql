WITH cells AS (
    SELECT 'shop_orders' AS table_name, *
    FROM (SELECT COLUMNS(*)::TEXT FROM shop_orders) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'shop_orders_products', *
    FROM (SELECT COLUMNS(*)::TEXT FROM shop_orders_products) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'shop_customers', *
    FROM (SELECT COLUMNS(*)::TEXT FROM shop_customers) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'shop_address_book', *
    FROM (SELECT COLUMNS(*)::TEXT FROM shop_address_book) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'shop_newsletter_recipients', *
    FROM (SELECT COLUMNS(*)::TEXT FROM shop_newsletter_recipients) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
    UNION ALL
    SELECT 'shop_countries', *
    FROM (SELECT COLUMNS(*)::TEXT FROM shop_countries) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (*))
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count
FROM cells
GROUP BY table_name, column_name
