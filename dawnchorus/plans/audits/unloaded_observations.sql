SELECT * FROM (
    SELECT o.site, o.id, o.form_key, CASE
        WHEN EXISTS (FROM stored_surveys s WHERE s.source_id_universal = o.form_key)
            THEN 'not_loaded'
        WHEN EXISTS (FROM forms f WHERE f.form_key = o.form_key AND protocol_name LIKE 'STOC_%')
            THEN 'survey_missing'
        WHEN NOT EXISTS (FROM forms f WHERE f.form_key = o.form_key)
            THEN 'form_missing' END AS reason
    FROM observations o ANTI JOIN stored_observations ON source_bdd = o.site AND source_id = o.id
    WHERE o.form_key IS NOT NULL
) WHERE reason IS NOT NULL
