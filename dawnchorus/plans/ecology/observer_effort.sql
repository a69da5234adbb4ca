WITH yearly AS (
    SELECT observer_id, year(survey_date)::INT AS survey_year, observateur, count(*) AS surveys,
           count(DISTINCT survey_date) AS field_days, count(DISTINCT carre_numnat) AS squares
    FROM winning_forms LEFT JOIN observer_names USING (observer_id)
    WHERE observer_id IS NOT NULL AND survey_date IS NOT NULL GROUP BY ALL
),
starts AS (
    SELECT a.* FROM yearly a
    ANTI JOIN yearly b ON b.observer_id = a.observer_id AND b.survey_year = a.survey_year - 1
)
SELECT *, survey_year + 1 - (SELECT max(s.survey_year) FROM starts s
                             WHERE s.observer_id = y.observer_id AND s.survey_year <= y.survey_year)
              AS streak_years
FROM yearly y
