SELECT carre_numnat, year(survey_date)::INT AS survey_year, codesp_euring, distance,
       count(*) AS detail_rows, sum(nombre)::BIGINT AS birds, count(DISTINCT form_key) AS surveys
FROM loaded_rows JOIN winning_forms USING (form_key)
GROUP BY ALL
