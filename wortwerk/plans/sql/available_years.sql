-- Years of dated documents that have tokens, newest first.
WITH meta AS (
  SELECT doc_id, pub_date FROM text_meta
  QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY ingested_at DESC) = 1)
SELECT DISTINCT CAST(year(m.pub_date) AS INTEGER) AS year
FROM (SELECT DISTINCT doc_id FROM corpus_tokens) t JOIN meta m USING (doc_id)
WHERE m.pub_date IS NOT NULL ORDER BY year DESC
