WITH first_observations AS (
    SELECT form_key, implied_type FROM observations WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY form_key ORDER BY site, id) = 1
)
SELECT s.source_id_universal, s.source_bdd, survey_date, carre_numnat, altitude,
       coalesce(s.type_eps, implied_type) AS type_eps,
       count(r.form_key) AS observation_rows, count(DISTINCT codesp_euring) AS species,
       sum(nombre)::BIGINT AS birds
FROM loaded_surveys s
LEFT JOIN first_observations f ON f.form_key = s.source_id_universal
LEFT JOIN loaded_rows r ON r.form_key = s.source_id_universal
GROUP BY ALL
