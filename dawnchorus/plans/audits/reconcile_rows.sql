SELECT coalesce(o.site, source_name) AS site, coalesce(o.id, source_id_data) AS id,
       coalesce(copies, 0) AS merged_rows,
       CASE WHEN copies IS NULL THEN 'landed_only' WHEN o.id IS NULL THEN 'merged_only'
            ELSE 'repeated' END AS status
FROM observations_json o
FULL JOIN (SELECT source_name, source_id_data, count(*) AS copies FROM merged_observations
    GROUP BY ALL)
    ON source_name = o.site AND source_id_data = o.id
WHERE o.id IS NULL OR copies IS DISTINCT FROM 1
