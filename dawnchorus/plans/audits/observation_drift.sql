WITH landed AS (
    SELECT source_bdd, source_id, vn_is_species AS species, count(*) AS landed_rows,
           coalesce(sum(nombre), 0)::BIGINT AS landed_birds
    FROM detail_rows WHERE seq IS NULL AND form_key IS NOT NULL GROUP BY ALL
)
SELECT source_bdd AS site, source_id AS id, landed_rows, landed_birds, count(*) AS stored_rows,
       coalesce(sum(nombre), 0)::BIGINT AS stored_birds,
       count(*) FILTER (vn_is_species IS DISTINCT FROM species) > 0 AS other_species
FROM landed JOIN stored_observations USING (source_bdd, source_id)
GROUP BY source_bdd, source_id, landed_rows, landed_birds
HAVING stored_rows != landed_rows OR stored_birds != landed_birds OR other_species
