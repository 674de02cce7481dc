-- The current orders that have a person, with the place they went to.
-- uses: staged_orders, known_persons
SELECT * EXCLUDE (_source_file, standing, is_current)
FROM staged_orders JOIN known_persons USING (customer_id)
WHERE is_current
