WITH paired AS (
    SELECT *, count(*) OVER (PARTITION BY survey_year) AS paired_points
    FROM (FROM point_years INTERSECT SELECT carre_numnat, point_num, survey_year + 1
        FROM point_years)
)
SELECT codesp_euring, p.survey_year, paired_points,
       sum(if(c.survey_year < p.survey_year, birds, 0))::BIGINT AS birds_before,
       sum(if(c.survey_year = p.survey_year, birds, 0))::BIGINT AS birds_now,
       birds_now / nullif(birds_before, 0) AS ratio
FROM paired p JOIN point_counts c USING (carre_numnat, point_num)
WHERE p.survey_year - c.survey_year IN (0, 1)
GROUP BY codesp_euring, p.survey_year, paired_points
