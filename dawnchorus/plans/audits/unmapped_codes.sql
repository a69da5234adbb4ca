WITH coded AS (
    SELECT if(slot LIKE 'stoc%', 'weather', 'habitat') AS code_kind, code_vn AS raw_value, site
    FROM form_slots WHERE seq IS NULL
    UNION ALL
    SELECT 'distance', unnest(details).distance_code, site FROM observations
),
unmapped AS (
    SELECT * FROM coded ANTI JOIN entries ON code_vn = raw_value
    UNION ALL
    SELECT 'species', species_text, site FROM observations WHERE codesp_euring IS NULL
)
SELECT code_kind, raw_value, count(*) AS occurrences, count(DISTINCT site) AS sites
FROM unmapped WHERE raw_value IS NOT NULL GROUP BY ALL
