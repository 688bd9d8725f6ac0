-- Slice labels of every document under the six slicings.
WITH docs AS (SELECT DISTINCT doc_id FROM corpus_tokens),
meta AS (
  SELECT doc_id, corpus, pub_date FROM text_meta
  QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY ingested_at DESC) = 1),
cells AS (
  SELECT d.doc_id, coalesce(strftime(m.pub_date, '%Y'), '1') AS time,
         nullif(regexp_replace(m.corpus, '^\s+|\s+$', '', 'g'), '') AS corpus
  FROM docs d LEFT JOIN meta m USING (doc_id)),
lab AS (
  SELECT c.doc_id, c.time, c.corpus, i.audience, i.country
  FROM cells c LEFT JOIN source_info i ON i.corpus = c.corpus)
SELECT doc_id, slicing, slice FROM (
  SELECT doc_id, 'all' AS slicing, 'all' AS slice FROM lab
  UNION ALL SELECT doc_id, 'corpus', corpus FROM lab
  UNION ALL SELECT doc_id, 'audience', audience FROM lab
  UNION ALL SELECT doc_id, 'country', country FROM lab
  UNION ALL SELECT doc_id, 'time', time FROM lab
  UNION ALL SELECT doc_id, 'time_corpus', CASE WHEN corpus IS NOT NULL THEN time || '_' || corpus END FROM lab)
WHERE slice IS NOT NULL
