-- Books with the longest run of consecutive top-n publications in [start_date, end_date].
-- Parameters: start_date, end_date (yyyy-MM-dd), top_n.
WITH top AS (
  SELECT DISTINCT published_date, book_sk
  FROM list_placements
  WHERE published_date BETWEEN DATE(:start_date) AND DATE(:end_date)
    AND rank BETWEEN 1 AND :top_n),
numbers AS (
  SELECT published_date, row_number() OVER (ORDER BY published_date) AS n
  FROM (SELECT DISTINCT published_date FROM top)),
tagged AS (
  SELECT book_sk, n - row_number() OVER (PARTITION BY book_sk ORDER BY n) AS island
  FROM top JOIN numbers USING (published_date)),
runs AS (
  SELECT book_sk, count(*) AS len FROM tagged GROUP BY book_sk, island HAVING count(*) >= 2)
SELECT c.title, c.author, c.primary_isbn10, c.primary_isbn13,
       r.len AS consecutive_publications_on_top3
FROM runs r JOIN book_catalog c USING (book_sk)
WHERE r.len = (SELECT max(len) FROM runs)
