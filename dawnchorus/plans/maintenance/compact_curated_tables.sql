SELECT 'stored_surveys' AS table_name, source_bdd, count(*) AS stored_rows
FROM stored_surveys GROUP BY ALL
UNION ALL
SELECT 'stored_observations', source_bdd, count(*) FROM stored_observations GROUP BY ALL
