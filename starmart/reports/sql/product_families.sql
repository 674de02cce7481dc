-- uses: products_bought_together
WITH RECURSIVE links AS (
    SELECT unnest([product_a, product_b]) AS here, unnest([product_b, product_a]) AS there
    FROM products_bought_together
), reached AS (
    SELECT product_id, product_id AS origin FROM raw_products
    WHERE product_id NOT IN (SELECT product_b FROM products_bought_together)
    UNION
    SELECT there, origin FROM reached JOIN links ON here = product_id WHERE there > origin
)
SELECT product_id, min(origin) AS family_id, count(*) OVER (PARTITION BY family_id) AS family_size
FROM reached
GROUP BY product_id
