WITH new_keys AS (
    SELECT form_key AS source_id_universal, f.site AS first_site, f.id AS first_id
    FROM forms f ANTI JOIN stored_surveys s ON s.source_id_universal = form_key
    WHERE protocol_name LIKE 'STOC_%' AND len(faults) = 0
    QUALIFY row_number() OVER (PARTITION BY form_key ORDER BY f.site, f.id) = 1
)
SELECT *, (SELECT coalesce(max(id), 0) FROM stored_surveys)
          + row_number() OVER (ORDER BY first_site, first_id) AS id
FROM new_keys
