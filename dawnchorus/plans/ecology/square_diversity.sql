WITH shares AS (
    SELECT carre_numnat, survey_year, codesp_euring, sum(nombre) AS counted,
           counted / sum(counted) OVER (PARTITION BY carre_numnat, survey_year) AS share
    FROM detections WHERE carre_numnat IS NOT NULL AND survey_year IS NOT NULL
    GROUP BY carre_numnat, survey_year, codesp_euring
),
years AS (
    SELECT carre_numnat, survey_year, count(*) AS richness, sum(counted)::BIGINT AS birds,
           0 - sum(share * ln(share)) AS shannon, list(codesp_euring) AS found_now,
           lag(found_now) OVER (PARTITION BY carre_numnat ORDER BY survey_year) AS found_then
    FROM shares GROUP BY carre_numnat, survey_year
)
SELECT * EXCLUDE (found_now, found_then),
       if(found_then IS NULL, NULL, richness - len(list_intersect(found_now, found_then)))
           AS gained,
       len(found_then) - len(list_intersect(found_now, found_then)) AS lost
FROM years
