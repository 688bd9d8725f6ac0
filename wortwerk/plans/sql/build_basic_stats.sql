-- Tokens, sentences and documents per slice as key-value rows.
WITH tok AS (SELECT DISTINCT doc_id, sent_id, tok_idx FROM corpus_tokens),
meta AS (
  SELECT doc_id, corpus, pub_date FROM text_meta
  QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY ingested_at DESC) = 1),
cells AS (
  SELECT d.doc_id, coalesce(strftime(m.pub_date, '%Y'), '1') AS time,
         nullif(regexp_replace(m.corpus, '^\s+|\s+$', '', 'g'), '') AS corpus
  FROM (SELECT DISTINCT doc_id FROM tok) d LEFT JOIN meta m USING (doc_id)),
lab AS (SELECT c.*, i.audience, i.country FROM cells c LEFT JOIN source_info i ON i.corpus = c.corpus),
labels AS (
  SELECT doc_id, slicing, slice FROM (
    SELECT doc_id, 'all' AS slicing, 'all' AS slice FROM lab
    UNION ALL SELECT doc_id, 'corpus', corpus FROM lab
    UNION ALL SELECT doc_id, 'audience', audience FROM lab
    UNION ALL SELECT doc_id, 'country', country FROM lab
    UNION ALL SELECT doc_id, 'time', time FROM lab
    UNION ALL SELECT doc_id, 'time_corpus', CASE WHEN corpus IS NOT NULL THEN time || '_' || corpus END FROM lab)
  WHERE slice IS NOT NULL),
sizes AS (SELECT doc_id, count(*) AS tokens, count(DISTINCT sent_id) AS sentences FROM tok GROUP BY doc_id),
per AS (
  SELECT l.slicing, l.slice, sum(s.tokens) AS tokens, sum(s.sentences) AS sentences, count(*) AS documents
  FROM labels l JOIN sizes s USING (doc_id) GROUP BY 1, 2)
SELECT slicing, slice, 'tokens' AS param, CAST(CAST(tokens AS BIGINT) AS VARCHAR) AS value FROM per
UNION ALL SELECT slicing, slice, 'sentences', CAST(CAST(sentences AS BIGINT) AS VARCHAR) FROM per
UNION ALL SELECT slicing, slice, 'documents', CAST(CAST(documents AS BIGINT) AS VARCHAR) FROM per
