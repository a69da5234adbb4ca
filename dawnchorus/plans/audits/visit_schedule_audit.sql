WITH placed AS (
    SELECT carre_numnat, if(carre_numnat IS NULL, site_name, NULL) AS site_name, survey_date,
           if(carre_numnat IS NULL, 'STOC_SITES', 'STOC_EPS') AS protocol_name,
           try_cast(regexp_extract(passage_mnhn, '^ *([+-]?[0-9]+) *$', 1) AS INT) AS visit_number
    FROM stored_surveys
    WHERE survey_date IS NOT NULL AND (carre_numnat IS NOT NULL OR site_name IS NOT NULL)
),
visits AS (
    SELECT carre_numnat, site_name, year(survey_date)::INT AS survey_year, visit_number,
           id AS rule_id, count(*) AS surveys, min(survey_date) AS first_date,
           max(survey_date) AS last_date,
           count(*) FILTER (strftime(survey_date, '%m-%d') < first_day) AS early_surveys,
           count(*) FILTER (strftime(survey_date, '%m-%d') > last_day) AS late_surveys, min_gap_days
    FROM placed LEFT JOIN (
        FROM visit_windows QUALIFY id = min(id) OVER (PARTITION BY protocol_name, visit_number)
    ) USING (protocol_name, visit_number)
    GROUP BY ALL
),
spaced AS (
    SELECT * EXCLUDE (min_gap_days),
           (first_date - lag(if(visit_number IS NULL, NULL, last_date)) OVER (
               PARTITION BY carre_numnat, site_name, survey_year ORDER BY visit_number NULLS FIRST
           ))::INT AS gap_days,
           coalesce(gap_days < min_gap_days, false) AS too_soon
    FROM visits
)
SELECT *, bool_or(early_surveys + late_surveys > 0 OR too_soon)
    OVER (PARTITION BY carre_numnat, site_name, survey_year) AS flagged
FROM spaced
