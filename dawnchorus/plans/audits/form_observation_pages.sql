WITH paged AS (
    SELECT form_key, id, (row_number() OVER (PARTITION BY form_key ORDER BY id) + 999) // 1000
           AS page
    FROM observations
)
SELECT site, id, item ->> '$.comment' AS comment, protocol_name AS pr_name,
       item ->> '$.full_form' AS full_form, item, page, observation_ids
FROM forms
JOIN (SELECT form_key, page, list(id ORDER BY id) AS observation_ids FROM paged GROUP BY ALL)
    USING (form_key)
