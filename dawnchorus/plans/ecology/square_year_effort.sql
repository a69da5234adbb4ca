WITH surveys AS (
    SELECT *, year(survey_date)::INT AS survey_year,
           count(DISTINCT passage_mnhn) OVER (PARTITION BY carre_numnat, survey_year, point_num) > 1
               AS revisited,
           NOT EXISTS (FROM stored_observations WHERE id_releve = s.id) AS is_empty
    FROM stored_surveys s WHERE carre_numnat IS NOT NULL AND survey_date IS NOT NULL
)
SELECT carre_numnat, survey_year, count(*) AS surveys, count(DISTINCT point_num) AS points,
       count(DISTINCT passage_mnhn) AS visits,
       count(DISTINCT point_num) FILTER (revisited) AS revisited_points,
       count(*) FILTER (is_empty) AS empty_surveys,
       min(survey_date) AS first_date, max(survey_date) AS last_date,
       lag(survey_year) OVER (PARTITION BY carre_numnat ORDER BY survey_year) AS previous_year
FROM surveys GROUP BY carre_numnat, survey_year
