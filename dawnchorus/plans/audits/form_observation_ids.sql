SELECT site, id, item ->> '$.comment' AS comment, protocol_name AS pr_name,
       item ->> '$.full_form' AS full_form, item, observation_ids
FROM forms
JOIN (SELECT form_key, list(id ORDER BY id) AS observation_ids FROM observations GROUP BY ALL)
    USING (form_key)
