, lab AS (SELECT DISTINCT session_id, label FROM session_labels)
, n AS (SELECT count(*) AS n FROM clean)
, ordered AS (SELECT "timestamp", row_number() OVER (ORDER BY "timestamp") - 1 AS pos FROM clean)
, cut AS (SELECT "timestamp" AS cutoff FROM ordered WHERE pos = (SELECT floor(n * 0.7) FROM n))
, att AS (SELECT l.label FROM clean c JOIN lab l ON l.session_id = c.session_id, cut
          WHERE c."timestamp" < cut.cutoff AND l.label <> 'normal')
, per AS (SELECT label, count(*) AS n_rows FROM att GROUP BY label)
SELECT label, n_rows, (SELECT count(*) FROM att) / ((SELECT count(*) FROM per) * n_rows) AS weight FROM per
