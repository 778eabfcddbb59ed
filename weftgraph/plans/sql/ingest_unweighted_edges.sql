WITH fields AS (SELECT string_split(line, chr(9)) AS f FROM coauthor_lines),
ids AS (SELECT trim(f[1], ' ' || chr(9) || chr(13)) AS src, trim(f[2], ' ' || chr(9) || chr(13)) AS dst FROM fields WHERE len(f) >= 2),
valid AS (SELECT TRY_CAST(src AS BIGINT) AS src, TRY_CAST(dst AS BIGINT) AS dst FROM ids
          WHERE regexp_full_match(src, '[+-]?[0-9]+') AND regexp_full_match(dst, '[+-]?[0-9]+'))
SELECT src, dst, 0 AS weight FROM valid WHERE src IS NOT NULL AND dst IS NOT NULL
