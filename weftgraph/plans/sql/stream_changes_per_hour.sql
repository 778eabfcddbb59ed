WITH changes AS (
  SELECT DISTINCT update_id, date_trunc('hour', CAST(updated_at AS TIMESTAMP)) AS hour, CAST(ingested_at AS TIMESTAMP) AS ingested_at FROM edge_updates
)
SELECT hour, count(*) FILTER (ingested_at <= hour + INTERVAL 2 HOUR) AS on_time, count(*) FILTER (ingested_at > hour + INTERVAL 2 HOUR) AS late
FROM changes GROUP BY hour
