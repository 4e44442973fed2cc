-- The ids that a bronze table repeats.
-- uses: bronze_identities
SELECT table_name, id, count(*) AS occurrences FROM bronze_identities
WHERE id IS NOT NULL GROUP BY 1, 2 HAVING count(*) > 1
