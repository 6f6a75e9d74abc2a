-- Lists whose distinct-book count is among the k smallest distinct counts.
-- Parameters: k.
WITH counts AS (
  SELECT list_id, count(DISTINCT book_sk) AS unique_books FROM list_placements GROUP BY list_id),
ranked AS (
  SELECT unique_books, dense_rank() OVER (ORDER BY unique_books) AS ranking
  FROM (SELECT DISTINCT unique_books FROM counts))
SELECT l.list_name, c.unique_books
FROM counts c JOIN ranked r USING (unique_books) JOIN chart_lists l USING (list_id)
WHERE r.ranking <= :k
ORDER BY c.unique_books
