WITH deciding AS (
    SELECT form_key, seq, implied_type FROM all_observations JOIN feed USING (seq)
    WHERE op != 'D' AND is_valid
    QUALIFY row_number() OVER (PARTITION BY form_key ORDER BY seq) = 1
)
SELECT id, coalesce(type_eps, implied_type) AS type_eps, seq AS decided_seq
FROM stored_surveys LEFT JOIN deciding ON form_key = source_id_universal AND type_eps IS NULL
