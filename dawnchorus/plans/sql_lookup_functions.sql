SELECT seq,
       left((item -> '$.id_form_universal')::TEXT, 50) AS key_json,
       left((item -> '$.protocol.protocol_name')::TEXT, 50) AS protocol_json,
       (SELECT libelle FROM entries WHERE code_vn = (item ->> '$.protocol.habitat.hp1'))
           AS habitat_label,
       altitude
FROM placed_forms WHERE seq IS NOT NULL
UNION ALL BY NAME
SELECT seq, codesp_euring,
       (SELECT libelle FROM entries WHERE code_vn = details[1].distance_code) AS first_distance,
       (SELECT min(s.id) FROM stored_surveys s WHERE source_id_universal = form_key) AS id_releve,
       (SELECT protocol_name SIMILAR TO '(?s)[sS][tT][oO][cC].[eE][pP][sS]' FROM forms f
        WHERE f.form_key = o.form_key ORDER BY f.site DESC, f.id DESC LIMIT 1) AS is_eps
FROM all_observations o WHERE seq IS NOT NULL
