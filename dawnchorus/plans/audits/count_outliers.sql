WITH counted AS (SELECT * FROM stored_observations WHERE codesp_euring IS NOT NULL AND nombre > 0)
SELECT id, id_releve, codesp_euring, nombre, median_count, species_rows
FROM counted
JOIN (SELECT codesp_euring, list(nombre ORDER BY nombre)[(count(*) + 1) // 2] AS median_count,
             count(*) AS species_rows
      FROM counted GROUP BY ALL) USING (codesp_euring)
WHERE nombre > 20 * median_count::BIGINT
