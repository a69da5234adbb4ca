WITH RECURSIVE visits AS (
    SELECT id, survey_date, geom.x, geom.y, epoch(try_cast(trim(heure) AS TIME)) AS seconds
    FROM stored_surveys, shapes WHERE heure SIMILAR TO clock
),
links AS (
    SELECT a.id AS a, b.id AS b FROM visits a JOIN visits b USING (survey_date)
    WHERE a.id != b.id AND abs(a.seconds - b.seconds) <= 600
      AND (a.x - b.x) ^ 2 + (a.y - b.y) ^ 2 <= 2500
),
reached(id, other) AS (
    SELECT a, a FROM links UNION SELECT id, b FROM reached JOIN links ON a = other
)
SELECT id, min(other) AS cluster_id, count(DISTINCT other) AS cluster_size FROM reached GROUP BY ALL
