WITH numbers AS (
    SELECT code_euring, num_euring, taxref_cd_nom FROM species_codes WHERE ref_tax
    QUALIFY row_number() OVER (PARTITION BY code_euring ORDER BY id) = 1
)
SELECT id AS id_releve, codesp_euring, distance, sum(nombre)::BIGINT AS birds, survey_year,
       survey_date,
       carre_numnat, site_name, point_num, passage_mnhn, observateur, num_euring, taxref_cd_nom
FROM detections LEFT JOIN numbers ON code_euring = codesp_euring
WHERE survey_date IS NOT NULL
GROUP BY ALL
