SELECT s.id, source_bdd, source_id,
       if(o.id IS NULL, s.update_ts, updated_at) AS update_ts,
       o.id IS NOT NULL AS matched,
       o.id IS NOT NULL AND updated_at IS DISTINCT FROM s.update_ts AS changed
FROM stored_observations s LEFT JOIN observations o ON o.site = source_bdd AND o.id = source_id
