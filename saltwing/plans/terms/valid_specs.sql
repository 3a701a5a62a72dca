-- The specs whose salts fit into a row key.
SELECT *, regions::BIGINT * salts_per_region AS salts
FROM table_specs
WHERE regions >= 1 AND salts_per_region >= 1 AND salts <= 32767
