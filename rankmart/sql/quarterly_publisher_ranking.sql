-- Top k publishers per calendar quarter of [start_date, end_date] by rank points
-- (base - rank for a positive rank, else 0), dense ranking with ties kept.
-- Parameters: start_date, end_date, base, k.
WITH grouped AS (
  SELECT CAST(year(published_date) AS INT) AS published_year,
         quarter(published_date) AS q,
         publisher,
         CAST(sum(CASE WHEN rank > 0 THEN :base - rank ELSE 0 END) AS BIGINT) AS points
  FROM list_placements
  WHERE published_date BETWEEN DATE(:start_date) AND DATE(:end_date)
  GROUP BY 1, 2, 3),
ranked AS (
  SELECT *, dense_rank() OVER (PARTITION BY published_year, q ORDER BY points DESC) AS ranking
  FROM grouped)
SELECT published_year, concat('Q', q) AS published_quarter, publisher, points,
       CAST(ranking AS INT) AS ranking
FROM ranked
WHERE ranking <= :k
ORDER BY published_year, published_quarter, ranking
