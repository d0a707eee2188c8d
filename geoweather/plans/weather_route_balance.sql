-- How day-of-month routing (day modulo 8) spreads the history over eight
-- topic partitions; a day that is not an integer routes to null.
WITH routed AS (
  SELECT CAST(TRY_CAST(day AS INTEGER) % 8 AS INTEGER) AS topic_part FROM weather_readings
)
SELECT topic_part, CAST(count(*) AS BIGINT) AS messages,
  count(*) / sum(count(*)) OVER () AS share
FROM routed
GROUP BY topic_part
