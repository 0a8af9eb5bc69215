WITH profiles AS (
    SELECT {'data_type': lower(typeof(min(COLUMNS(*)))), 'filled': count(COLUMNS(*)), 'total': count(*),
            'n_unique': count(DISTINCT COLUMNS(*))} AS '\0'
    FROM ad_events
)
SELECT column_name, replace(profile.data_type, 'integer', 'int') AS data_type,
       profile.total - profile.filled AS null_count,
       (20000 * null_count + profile.total) // nullif(2 * profile.total, 0) / 100 AS null_pct, profile.n_unique
FROM profiles UNPIVOT (profile FOR column_name IN (COLUMNS(*)))
