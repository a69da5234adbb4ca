WITH standing AS (
    SELECT o.* FROM all_observations o JOIN feed USING (seq) WHERE op = 'D' OR is_valid
    QUALIFY row_number() OVER (PARTITION BY o.site, o.id ORDER BY seq DESC) = 1 AND op != 'D'
)
SELECT site, codesp_euring, count(*) AS observations,
       coalesce(sum(list_sum(list_transform(details, lambda d: d.nombre))), 0)::BIGINT AS birds
FROM standing GROUP BY ALL
