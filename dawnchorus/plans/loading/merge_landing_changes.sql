WITH versions AS (
    SELECT 'form' AS kind, * FROM forms_json
    UNION ALL BY NAME SELECT 'observation' AS kind, * FROM observations_json
    UNION ALL BY NAME SELECT * FROM feed
)
SELECT kind, site, id, item,
       if(kind = 'form', NULL, id_form_universal) AS id_form_universal,
       if(kind = 'form', NULL, update_ts) AS update_ts,
       seq AS last_seq
FROM versions
QUALIFY row_number() OVER (PARTITION BY kind, site, id ORDER BY seq DESC NULLS LAST) = 1
    AND op IS DISTINCT FROM 'D'
