-- uses: buyer_order_counts
SELECT *, order_count > 0 AS active, if(active, 1700000000, 0)::BIGINT AS activated,
       if(active, 0, 1700000000)::BIGINT AS deactivated
FROM buyer_order_counts
