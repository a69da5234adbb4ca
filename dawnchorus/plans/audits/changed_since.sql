SELECT o.*,
       s.* EXCLUDE (id, geom) RENAME (source_bdd AS survey_source_bdd,
       source_id AS survey_source_id,
                                      source_id_universal AS form_key),
       geom.x, geom.y
FROM stored_observations o JOIN stored_surveys s ON s.id = id_releve
WHERE update_ts > TIMESTAMP '2019-09-05 00:00:00'
