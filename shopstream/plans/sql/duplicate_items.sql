WITH rows_ AS (
    SELECT product_id, category_id, category_code, brand, count(*) AS n
    FROM item_catalog GROUP BY ALL
)
SELECT product_id, sum(n)::BIGINT AS item_rows, count(*) AS distinct_rows, count(DISTINCT brand) AS brands
FROM rows_ WHERE product_id IS NOT NULL
GROUP BY product_id HAVING sum(n) >= 2
