SELECT site, id, item, form_key AS id_form_universal, updated_at,
       max(updated_at) OVER (PARTITION BY site) AS next_marker
FROM observations
JOIN (SELECT name_source AS site, min(last_ts) AS marker FROM portals GROUP BY ALL) USING (site)
WHERE updated_at > marker OR (marker IS NULL AND updated_at IS NOT NULL)
