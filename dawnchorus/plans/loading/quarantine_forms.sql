SELECT site, id, fault.field, fault.raw_value
FROM (SELECT site, id, unnest(faults) AS fault FROM forms WHERE protocol_name LIKE 'STOC_%')
