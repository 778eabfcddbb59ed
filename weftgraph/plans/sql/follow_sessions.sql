WITH events AS (
  SELECT DISTINCT event_id, follower, followed, CAST(happened_at AS TIMESTAMP) AS moment FROM follower_updates
), marked AS (
  SELECT *, coalesce(moment - lag(moment) OVER w > INTERVAL 30 MINUTE, true) AS starts FROM events WINDOW w AS (PARTITION BY follower ORDER BY moment, event_id)
), sittings AS (
  SELECT *, count(*) FILTER (starts) OVER (PARTITION BY follower ORDER BY moment, event_id) AS sitting FROM marked
)
SELECT follower, min(moment) AS started_at, max(moment) AS ended_at, count(*) AS events, count(DISTINCT followed) AS people FROM sittings GROUP BY follower, sitting
