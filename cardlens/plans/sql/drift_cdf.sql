-- Cumulative shares of both sides at each distinct value, with the next value and the side totals.
WITH v AS (%(drift_values)s)
SELECT *, sum(nb) OVER w / sum(nb) OVER g AS fb, sum(nc) OVER w / sum(nc) OVER g AS fc,
       lead(value) OVER (PARTITION BY feature ORDER BY value) AS next_value,
       sum(nb) OVER g AS tb, sum(nc) OVER g AS tc
FROM v WINDOW w AS (PARTITION BY feature ORDER BY value), g AS (PARTITION BY feature)
