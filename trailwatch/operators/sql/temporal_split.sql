, n AS (SELECT count(*) AS n FROM clean)
, ordered AS (SELECT "timestamp", row_number() OVER (ORDER BY "timestamp") - 1 AS pos FROM clean)
, cut AS (SELECT "timestamp" AS cutoff FROM ordered WHERE pos = (SELECT floor(n * 0.7) FROM n))
SELECT c.session_id, CASE WHEN c."timestamp" < cut.cutoff THEN 'train' ELSE 'test' END AS split, cut.cutoff
FROM clean c, cut
