WITH RECURSIVE addresses AS (
    SELECT DISTINCT observer_id,
           nullif(translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                                              'abcdefghijklmnopqrstuvwxyz'), '') AS address
    FROM observer_accounts WHERE observer_id IS NOT NULL
),
reached(observer_id, other) AS (
    SELECT observer_id, observer_id FROM addresses
    UNION
    SELECT r.observer_id, b.observer_id
    FROM reached r JOIN addresses a ON a.observer_id = other
    JOIN addresses b ON b.address = a.address
)
SELECT observer_id, min(other) AS person_id, count(DISTINCT other) AS accounts
FROM reached GROUP BY ALL
