WITH kept AS (
    SELECT * FROM merged_observations
    SEMI JOIN observations_json ON site = source_name AND id = source_id_data
    QUALIFY row_number() OVER (
        PARTITION BY source_name, source_id_data
        ORDER BY derniere_maj DESC NULLS LAST, obs_date DESC NULLS LAST,
                 date_an DESC NULLS LAST, place DESC NULLS LAST) = 1
), missing AS (
    SELECT site, id, item ->> '$.place.name' AS place, item ->> '$.date."@timestamp"' AS stamp,
           if(stamp SIMILAR TO decimals, try_cast(stamp AS DECIMAL(30, 6)), NULL) AS seconds,
           if(seconds >= -62135596800 AND seconds < 253402300800,
              make_timestamp((seconds * 1000000)::BIGINT), NULL) AS seen,
           if(update_ts BETWEEN -62135596800 AND 253402300799,
              make_timestamp(update_ts * 1000000), NULL) AS edited
    FROM (FROM observations_json ANTI JOIN kept ON site = source_name AND id = source_id_data),
         shapes
)
SELECT *, 'kept' AS outcome FROM kept
UNION ALL
SELECT site, id, seen, year(seen)::INT, place, edited, 'added' FROM missing
UNION ALL
SELECT *, 'other_source' FROM merged_observations ANTI JOIN observations_json ON site = source_name
