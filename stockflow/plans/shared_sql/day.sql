CASE
    WHEN regexp_matches($value, '^(0000|\d\d\.\d\d\.0000)') THEN NULL
    WHEN regexp_matches($value, '^\d{4}-\d\d-\d\d')
        THEN try_strptime(left($value, 10), '%Y-%m-%d')
    WHEN regexp_matches($value, '^\d\d\.\d\d\.\d{4}')
        THEN try_strptime(left($value, 10), '%d.%m.%Y')
END::DATE
