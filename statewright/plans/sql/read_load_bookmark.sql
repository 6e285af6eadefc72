SELECT key_name,
    CASE
        WHEN regexp_full_match(key_value, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,7})?')
        THEN try_strptime(substr(key_value, 1, 19), '%Y-%m-%d %H:%M:%S')
            + to_microseconds(CAST(rpad(coalesce(nullif(substr(key_value, 21, 6), ''), '0'), 6, '0') AS BIGINT))
        WHEN regexp_full_match(key_value, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        THEN try_strptime(key_value, '%m/%d/%Y')
    END AS as_timestamp
FROM load_params
