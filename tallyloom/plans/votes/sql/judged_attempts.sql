-- Each distinct attempt with its outcome, and how many of the member's attempts so far could have counted.
(SELECT *, count(*) FILTER (refusal IS NULL)
           OVER (PARTITION BY round_no, member_id ORDER BY attempt_id) AS tries,
        coalesce(refusal, if(tries <= 3, 'ACCEPTED', 'VOTE_LIMIT_REACHED')) AS outcome
 FROM (SELECT DISTINCT *,
              CASE WHEN member_id IS NULL OR member_id NOT IN (SELECT member_id FROM members)
                   THEN 'UNAUTHORIZED'
                   WHEN coalesce({{strip|book_id}}, '') = '' THEN 'INVALID_BOOK_ID'
                   WHEN book_id NOT IN (SELECT book_id FROM books) THEN 'BOOK_NOT_FOUND' END AS refusal
       FROM vote_attempts))
