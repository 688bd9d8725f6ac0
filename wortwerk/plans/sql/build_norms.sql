-- Daily number of 1-, 2- and 3-grams of dated documents.
WITH tok AS (SELECT DISTINCT doc_id, sent_id, tok_idx FROM corpus_tokens),
meta AS (
  SELECT doc_id, pub_date FROM text_meta
  QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY ingested_at DESC) = 1),
sent AS (
  SELECT m.pub_date AS date, t.doc_id, t.sent_id, count(*) AS L
  FROM tok t JOIN meta m USING (doc_id) WHERE m.pub_date IS NOT NULL GROUP BY 1, 2, 3),
ns AS (SELECT unnest([1, 2, 3]) AS n)
SELECT CAST(n AS INTEGER) AS n, date, CAST(sum(greatest(L - n + 1, 0)) AS BIGINT) AS total
FROM sent, ns GROUP BY n, date HAVING sum(greatest(L - n + 1, 0)) > 0
