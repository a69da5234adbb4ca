SELECT 'form' AS kind, site, count(*) AS landed_rows FROM forms_json GROUP BY site
UNION ALL
SELECT 'observation', site, count(*) FROM observations_json GROUP BY site
