WITH payloads AS (
    SELECT site, id, item ->> '$.place.name' AS place_name, item ->> '$.date."@timestamp"' AS stamp,
           if(stamp SIMILAR TO decimals, try_cast(stamp AS DECIMAL(30, 6)), NULL) AS seconds,
           if(seconds >= -62135596800 AND seconds < 253402300800,
              make_timestamp((seconds * 1000000)::BIGINT), NULL) AS seen
    FROM observations_json, shapes WHERE site = 'vn07'
)
SELECT source_name, source_id_data,
       if(id IS NULL, obs_date, seen) AS obs_date,
       if(id IS NULL, date_an, year(seen))::INT AS date_an,
       if(id IS NULL, place, place_name) AS place,
       derniere_maj, id IS NOT NULL AS repaired
FROM merged_observations
LEFT JOIN payloads ON site = source_name AND id = source_id_data
                  AND (stamp IS NULL OR seen IS NOT NULL)
