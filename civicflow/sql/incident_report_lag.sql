WITH v AS (
  SELECT DISTINCT id, loaded_at, date FROM shootings
), numbered AS (
  SELECT id, loaded_at,
         row_number() OVER (PARTITION BY id ORDER BY loaded_at) AS version,
         CAST(timezone('UTC', loaded_at) AS DATE)
           - CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN CAST(try_strptime(date, '%Y-%m-%d') AS DATE) END AS lag
  FROM v
)
SELECT loaded_at,
       count(*) FILTER (WHERE version = 1) AS new_incidents,
       count(*) FILTER (WHERE version = 1 AND lag > 28) AS late_incidents,
       count(*) FILTER (WHERE version > 1) AS corrections,
       CAST(max(lag) FILTER (WHERE version = 1) AS INTEGER) AS max_lag_days
FROM numbered GROUP BY loaded_at
