WITH candidates AS (
    SELECT site, object_path, item -> path AS body
    FROM forms_json, (VALUES ('form', '$'), ('form.protocol', '$.protocol'),
                             ('form.protocol.habitat', '$.protocol.habitat'))
                                 AS p(object_path, path)
    UNION ALL
    SELECT site, object_path, item -> path
    FROM observations_json, (VALUES ('observation', '$'),
                                    ('observation.observer', '$.observers[0]'))
                                        AS p(object_path, path)
),
objects AS (
    SELECT *, count(*) OVER (PARTITION BY site, object_path) AS objects_seen
    FROM candidates WHERE json_type(body) = 'OBJECT'
)
SELECT site, object_path, member.key AS json_key, count(*) AS with_key,
       count(*) FILTER (member.value IS NULL) AS with_null, objects_seen
FROM (SELECT *, unnest(map_entries(body::MAP(TEXT, TEXT))) AS member FROM objects)
GROUP BY ALL
