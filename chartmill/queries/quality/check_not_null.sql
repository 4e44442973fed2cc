-- The bronze records without an id or a name, once for each that they lack.
-- uses: bronze_identities
SELECT table_name, 'id' AS column_name, id, name, _extraction_timestamp FROM bronze_identities WHERE id IS NULL
UNION ALL
SELECT table_name, 'name', id, name, _extraction_timestamp FROM bronze_identities WHERE name IS NULL
