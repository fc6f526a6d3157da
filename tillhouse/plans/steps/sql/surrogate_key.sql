WITH ${cleaned_records}
SELECT 'item' AS dimension, item AS name, sha256(item) AS key FROM standardized
UNION
SELECT 'location', location, sha256(location) FROM standardized
