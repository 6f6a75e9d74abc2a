-- For each book ranked 1st or 3rd in [start_date, end_date]: the first team when
-- rank 1 came strictly before rank 3 (or rank 3 never came), else the second team.
-- Ordered by title on letters and digits only, then title, then ISBNs.
-- Parameters: start_date, end_date, first_team, second_team.
WITH firsts AS (
  SELECT book_sk,
         min(CASE WHEN rank = 1 THEN published_date END) AS first_ranked_1st,
         min(CASE WHEN rank = 3 THEN published_date END) AS first_ranked_3rd
  FROM list_placements
  WHERE published_date BETWEEN DATE(:start_date) AND DATE(:end_date) AND rank IN (1, 3)
  GROUP BY book_sk)
SELECT c.title, c.author, c.primary_isbn10, c.primary_isbn13,
       CASE WHEN f.first_ranked_1st IS NOT NULL
                 AND (f.first_ranked_3rd IS NULL OR f.first_ranked_1st < f.first_ranked_3rd)
            THEN :first_team ELSE :second_team END AS bought_by
FROM firsts f JOIN book_catalog c USING (book_sk)
ORDER BY regexp_replace(upper(c.title), '[^\\p{L}\\p{Nd}]', ''), c.title,
         c.primary_isbn10 NULLS LAST, c.primary_isbn13 NULLS LAST
