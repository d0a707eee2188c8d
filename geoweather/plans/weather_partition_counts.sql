-- Rows per year/month/day partition of the weather history, with rows whose
-- date is missing or disagrees with the partition values.  DuckDB dialect.
SELECT year, month, day,
  CAST(count(*) AS BIGINT) AS readings,
  CAST(count(*) FILTER (WHERE wthr_date IS NULL) AS BIGINT) AS null_date_rows,
  CAST(count(*) FILTER (WHERE wthr_date IS NOT NULL AND wthr_date <> year || '-' || month || '-' || day) AS BIGINT)
    AS mismatched_rows
FROM weather_readings
GROUP BY year, month, day
