SELECT site, landed_count, merged_count, landed_count - merged_count AS diff
FROM (SELECT site, count(*) AS landed_count FROM observations_json GROUP BY ALL)
JOIN (SELECT source_name AS site, count(*) AS merged_count FROM merged_observations GROUP BY ALL)
    USING (site)
