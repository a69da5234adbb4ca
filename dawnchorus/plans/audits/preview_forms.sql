SELECT site, id, item FROM forms WHERE protocol_name LIKE 'STOC_EPS' ORDER BY site, id LIMIT 5
