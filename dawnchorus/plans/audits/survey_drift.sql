SELECT s.id, column_name, to_json(s) ->> column_name AS stored_value,
       to_json(l) ->> column_name AS landed_value
FROM stored_surveys s
JOIN loaded_surveys l ON l.source_id_universal = s.source_id_universal,
unnest(['survey_date', 'heure', 'carre_numnat', 'point_num', 'site_name', 'passage_mnhn',
        'source_bdd', 'nuage', 'pluie', 'vent', 'visibilite',
        'p_milieu', 'p_type', 'p_cat1', 'p_cat2', 'p_ss_cat1', 'p_ss_cat2',
        's_milieu', 's_type', 's_cat1', 's_cat2', 's_ss_cat1', 's_ss_cat2'])
            AS compared(column_name)
WHERE stored_value IS DISTINCT FROM landed_value
