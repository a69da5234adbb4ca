SELECT carre_numnat, survey_year, codesp_euring, coalesce(sum(birds), 0)::BIGINT AS abundance,
       count(*) AS points, count(birds) AS points_present
FROM point_years
JOIN (SELECT DISTINCT carre_numnat, codesp_euring FROM point_counts) USING (carre_numnat)
LEFT JOIN point_counts USING (carre_numnat, point_num, survey_year, codesp_euring)
GROUP BY ALL
