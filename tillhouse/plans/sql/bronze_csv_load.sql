WITH $from_exports
SELECT * FROM raw
