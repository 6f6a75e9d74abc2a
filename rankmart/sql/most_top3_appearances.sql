-- Books with the most top-n entries in [start_date, end_date], every entry counted.
-- Parameters: start_date, end_date, top_n.
WITH counts AS (
  SELECT book_sk, count(*) AS appeareances
  FROM list_placements
  WHERE published_date BETWEEN DATE(:start_date) AND DATE(:end_date)
    AND rank BETWEEN 1 AND :top_n
  GROUP BY book_sk)
SELECT c.title, c.author, c.primary_isbn10, c.primary_isbn13, n.appeareances
FROM counts n JOIN book_catalog c USING (book_sk)
WHERE n.appeareances = (SELECT max(appeareances) FROM counts)
