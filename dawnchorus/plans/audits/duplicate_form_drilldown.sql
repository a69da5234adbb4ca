WITH visits AS (
    SELECT id AS id_releve, carre_numnat, passage_mnhn, survey_date, type_eps, point_num, source_bdd
    FROM stored_surveys
    WHERE (carre_numnat, point_num) = (11158, 1) AND starts_with(source_bdd, 'vn')
      AND survey_date BETWEEN DATE '2019-04-20' AND DATE '2019-04-24'
)
SELECT visits.* EXCLUDE (source_bdd), codesp_euring, visits.source_bdd
FROM visits
JOIN stored_observations USING (id_releve)
LEFT JOIN (SELECT code_euring FROM species_codes WHERE ref_tax) ON code_euring = codesp_euring
