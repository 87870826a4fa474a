-- Jensen-Shannon distance (natural logarithms) of value shares for features with at most 5 distinct values.
WITH v AS (%(drift_values)s),
k AS (SELECT feature, count(*) AS k, sum(nb) AS tb, sum(nc) AS tc FROM v GROUP BY feature),
s AS (SELECT v.feature, v.nb / k.tb AS p, v.nc / k.tc AS q FROM v JOIN k USING (feature)
      WHERE k.k <= 5 AND k.tb > 0 AND k.tc > 0),
d AS (SELECT feature, sum(CASE WHEN p > 0 THEN 0.5e0 * p * ln(p / ((p + q) / 2)) ELSE 0 END
                          + CASE WHEN q > 0 THEN 0.5e0 * q * ln(q / ((p + q) / 2)) ELSE 0 END) AS div
      FROM s GROUP BY feature)
SELECT feature, sqrt(greatest(div, 0.0e0)) AS distance, sqrt(greatest(div, 0.0e0)) >= 0.1e0 AS drift FROM d
