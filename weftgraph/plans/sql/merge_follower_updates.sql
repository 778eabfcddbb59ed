WITH fl AS (SELECT regexp_split_to_array(trim(line, ' ' || chr(9)), '[ \t]+') AS t FROM follower_lines
        WHERE line <> '' AND NOT starts_with(line, '#')),
fe AS (SELECT TRY_CAST(t[1] AS BIGINT) AS src, TRY_CAST(t[2] AS BIGINT) AS dst FROM fl
        WHERE len(t) >= 2 AND regexp_full_match(t[1], '[+-]?[0-9]+') AND regexp_full_match(t[2], '[+-]?[0-9]+')
          AND TRY_CAST(t[1] AS BIGINT) IS NOT NULL AND TRY_CAST(t[2] AS BIGINT) IS NOT NULL),
last AS (
  SELECT follower AS src, followed AS dst, lower(trim(action, ' ' || chr(9))) AS action FROM follower_updates
  WHERE lower(trim(action, ' ' || chr(9))) IN ('follow', 'unfollow')
  QUALIFY row_number() OVER (PARTITION BY follower, followed ORDER BY happened_at DESC, event_id DESC) = 1
)
SELECT src, dst FROM last WHERE action = 'follow'
UNION SELECT src, dst FROM fe WHERE NOT EXISTS (SELECT 1 FROM last WHERE last.src = fe.src AND last.dst = fe.dst)
