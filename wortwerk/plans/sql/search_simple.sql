-- Daily series of bigrams 'die' + a noun, with per-million rates against the daily bigram total.
WITH tok AS (
  SELECT DISTINCT doc_id, sent_id, tok_idx,
         lower(regexp_replace(nfc_normalize(word), '^\s+|\s+$', '', 'g')) AS form, pos AS tag
  FROM corpus_tokens),
meta AS (
  SELECT doc_id, pub_date FROM text_meta
  QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY ingested_at DESC) = 1),
dated AS (SELECT t.*, m.pub_date AS date FROM tok t JOIN meta m USING (doc_id) WHERE m.pub_date IS NOT NULL),
seq AS (
  SELECT *, lead(form) OVER w AS form2, lead(tag) OVER w AS tag2, lead(tok_idx) OVER w AS idx2
  FROM dated WINDOW w AS (PARTITION BY doc_id, sent_id ORDER BY tok_idx)),
bigrams AS (SELECT * FROM seq WHERE idx2 = tok_idx + 1),
norm AS (SELECT date, count(*) AS total FROM bigrams GROUP BY date),
hits AS (
  SELECT form || ' ' || form2 AS ngram, date, count(*) AS freq FROM bigrams
  WHERE form = 'die' AND tag2 = 'NN' GROUP BY 1, 2)
SELECT h.ngram, h.date, CAST(h.freq AS BIGINT) AS freq,
       CAST(CASE WHEN n.total > 0 THEN h.freq * 1000000.0 / n.total ELSE 0 END AS DOUBLE) AS ppm
FROM hits h LEFT JOIN norm n USING (date)
