SELECT o.* FROM stored_observations o LEFT JOIN (
    SELECT source_bdd, source_id, count(*) AS due
    FROM detail_rows WHERE seq IS NULL AND form_key IS NOT NULL GROUP BY ALL
) USING (source_bdd, source_id)
QUALIFY due IS NULL OR row_number() OVER (PARTITION BY source_bdd, source_id ORDER BY id DESC) <= due
