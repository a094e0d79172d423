, b AS (SELECT range::INTEGER AS bin_index FROM range(10))
, c AS (SELECT least(floor(risk_score / 10), 9)::INTEGER AS bin_index, count(*) AS n FROM detector_alerts GROUP BY 1)
SELECT printf('%d-%d', b.bin_index * 10, b.bin_index * 10 + 10) AS bin, b.bin_index, coalesce(c.n, 0) AS n
FROM b LEFT JOIN c USING (bin_index)
