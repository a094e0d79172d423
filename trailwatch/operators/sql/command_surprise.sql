, ordered AS (
    SELECT timestamp, row_number() OVER (ORDER BY timestamp, session_id) - 1 AS pos, count(*) OVER () AS total FROM clean
), cut AS (
    SELECT timestamp AS cutoff FROM ordered WHERE pos = floor(total * 0.7::DECIMAL(3, 2))
), words AS (
    SELECT session_id, entity_id, entity_type, timestamp < cutoff AS train, string_split(command_sequence, '|') AS w
    FROM clean CROSS JOIN cut WHERE command_sequence IS NOT NULL
), places AS (
    SELECT *, unnest(range(1, len(w))) AS i FROM words
), steps AS (
    SELECT session_id, entity_id, entity_type, train, w[i] AS a, w[i + 1] AS b FROM places
), vocabulary AS (
    SELECT count(DISTINCT word) AS v FROM (SELECT unnest(w) AS word FROM words WHERE train)
), pairs AS (
    SELECT entity_type, a, b, count(*) AS n FROM steps WHERE train GROUP BY ALL
), starts AS (
    SELECT entity_type, a, count(*) AS n FROM steps WHERE train GROUP BY ALL
), judged AS (
    SELECT s.*, (coalesce(p.n, 0) + 1) / (coalesce(f.n, 0) + v + 1) AS probability
    FROM steps s CROSS JOIN vocabulary
    LEFT JOIN pairs p ON p.entity_type IS NOT DISTINCT FROM s.entity_type AND p.a = s.a AND p.b = s.b
    LEFT JOIN starts f ON f.entity_type IS NOT DISTINCT FROM s.entity_type AND f.a = s.a
    WHERE NOT train
)
SELECT session_id, entity_id, count(*) AS n_transitions, avg(-log2(probability)) AS mean_surprise,
       max(-log2(probability)) AS max_surprise, arg_min(a || '|' || b, (probability, a || '|' || b)) AS rarest_transition
FROM judged GROUP BY session_id, entity_id
