WITH requests AS (
    FROM (
        SELECT 'form' AS key_kind, item ->> '$.id_form_universal' AS key_text,
               NULL::BIGINT AS key_id
        FROM feed WHERE kind = 'form'
        UNION SELECT 'source', site, id FROM feed WHERE kind = 'observation'
        UNION SELECT 'universal', item ->> '$.observers[0].id_universal', NULL
        FROM feed WHERE kind = 'observation'
    ) WHERE key_text IS NOT NULL
), finds AS (
    SELECT r.*, s.id AS survey, o.id AS observation
    FROM requests r
    LEFT JOIN stored_surveys s ON s.source_id_universal = key_text
    LEFT JOIN stored_observations o ON id_releve = s.id
    WHERE key_kind = 'form'
    UNION ALL
    SELECT r.*, id_releve, id
    FROM requests r LEFT JOIN stored_observations ON source_bdd = key_text AND source_id = key_id
    WHERE key_kind = 'source'
    UNION ALL
    SELECT r.*, id_releve, id
    FROM requests r LEFT JOIN stored_observations ON source_id_universal = key_text
    WHERE key_kind = 'universal'
)
SELECT key_kind, key_text, key_id, s.id AS survey_id, s.source_id_universal AS form_key,
       survey_date, carre_numnat, o.id AS row_id, codesp_euring, nombre, distance
FROM finds
LEFT JOIN stored_surveys s ON s.id = survey
LEFT JOIN stored_observations o ON o.id = observation
