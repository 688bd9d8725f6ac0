-- Weekly, smoothed per-million trends of the five most frequent forms ending in 'ung'.
WITH tok AS (
  SELECT DISTINCT doc_id, sent_id, tok_idx,
         lower(regexp_replace(nfc_normalize(word), '^\s+|\s+$', '', 'g')) AS form
  FROM corpus_tokens),
meta AS (
  SELECT doc_id, pub_date FROM text_meta
  QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY ingested_at DESC) = 1),
dated AS (SELECT t.form, m.pub_date AS date FROM tok t JOIN meta m USING (doc_id) WHERE m.pub_date IS NOT NULL),
norm AS (SELECT date, count(*) AS total FROM dated GROUP BY date),
daily AS (SELECT form AS ngram, date, count(*) AS freq FROM dated WHERE form LIKE '%ung' GROUP BY 1, 2),
rated AS (
  SELECT d.ngram, d.date, d.freq,
         CASE WHEN n.total > 0 THEN d.freq * 1000000.0 / n.total ELSE 0 END AS ppm
  FROM daily d LEFT JOIN norm n USING (date)),
weekly AS (
  SELECT ngram, CAST(date_trunc('week', date) AS DATE) AS week, sum(freq) AS freq, sum(ppm) AS ppm
  FROM rated GROUP BY 1, 2),
smooth AS (
  SELECT ngram, week, avg(freq) OVER w AS freq, avg(ppm) OVER w AS ppm FROM weekly
  WINDOW w AS (PARTITION BY ngram ORDER BY week ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)),
top AS (SELECT ngram FROM smooth GROUP BY ngram ORDER BY sum(freq) DESC, ngram LIMIT 5)
SELECT ngram, week, CAST(freq AS DOUBLE) AS freq, CAST(ppm AS DOUBLE) AS ppm
FROM smooth WHERE ngram IN (SELECT ngram FROM top)
