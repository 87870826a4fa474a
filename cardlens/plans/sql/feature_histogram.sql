-- Equal-width histograms of age (20 bins) and CASA balance (30 bins) among each version's top prospects.
WITH t AS (%(top_prospects)s),
v AS (SELECT t.model_name, t.model_version, 'age' AS "column", CAST(m.age AS DOUBLE) AS v, 20 AS bins
      FROM t LEFT JOIN customer_master m USING (customer_id)
      UNION ALL
      SELECT t.model_name, t.model_version, 'avg_casa_this_m', m.avg_casa_this_m, 30
      FROM t LEFT JOIN customer_master m USING (customer_id)),
f AS (SELECT * FROM v WHERE v IS NOT NULL AND isfinite(v)),
r AS (SELECT model_name, model_version, "column", max(bins) AS bins,
             CASE WHEN min(v) = max(v) THEN min(v) - 0.5e0 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5e0 ELSE max(v) END AS hi
      FROM f GROUP BY ALL),
x AS (SELECT f.model_name, f.model_version, f."column",
             least(CAST(floor((f.v - r.lo) / ((r.hi - r.lo) / r.bins)) AS BIGINT), r.bins - 1) AS bin
      FROM f JOIN r USING (model_name, model_version, "column")),
c AS (SELECT model_name, model_version, "column", bin, count(*) AS n FROM x GROUP BY ALL),
g AS (SELECT r.*, CAST(i AS BIGINT) AS bin FROM r, range(0, 30) t(i) WHERE i < r.bins)
SELECT g.model_name, g.model_version, g."column", g.bin, g.lo + g.bin * ((g.hi - g.lo) / g.bins) AS lower,
       g.lo + (g.bin + 1) * ((g.hi - g.lo) / g.bins) AS upper, CAST(coalesce(c.n, 0) AS BIGINT) AS count
FROM g LEFT JOIN c USING (model_name, model_version, "column", bin)
