-- Daily merged trend of trigrams tagged APPR ADJA NN against the daily trigram total.
WITH tok AS (
  SELECT DISTINCT doc_id, sent_id, tok_idx, pos AS tag FROM corpus_tokens),
meta AS (
  SELECT doc_id, pub_date FROM text_meta
  QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY ingested_at DESC) = 1),
dated AS (SELECT t.*, m.pub_date AS date FROM tok t JOIN meta m USING (doc_id) WHERE m.pub_date IS NOT NULL),
seq AS (
  SELECT *, lead(tag, 1) OVER w AS tag2, lead(tag, 2) OVER w AS tag3, lead(tok_idx, 2) OVER w AS idx3
  FROM dated WINDOW w AS (PARTITION BY doc_id, sent_id ORDER BY tok_idx)),
trigrams AS (SELECT * FROM seq WHERE idx3 = tok_idx + 2),
norm AS (SELECT date, count(*) AS total FROM trigrams GROUP BY date),
hits AS (SELECT date, count(*) AS freq FROM trigrams WHERE tag = 'APPR' AND tag2 = 'ADJA' AND tag3 = 'NN' GROUP BY 1)
SELECT 'All' AS ngram, h.date, CAST(h.freq AS BIGINT) AS freq,
       CAST(CASE WHEN n.total > 0 THEN h.freq * 1000000.0 / n.total ELSE 0 END AS DOUBLE) AS ppm
FROM hits h LEFT JOIN norm n USING (date)
