-- The first three attempts of each member in each voting round that are for a listed book.
(SELECT *, row_number() OVER (PARTITION BY round_no, member_id ORDER BY attempt_id) AS slot
 FROM (SELECT DISTINCT * FROM vote_attempts)
 WHERE member_id IN (SELECT member_id FROM members) AND book_id IN (SELECT book_id FROM books)
 QUALIFY slot <= 3)
