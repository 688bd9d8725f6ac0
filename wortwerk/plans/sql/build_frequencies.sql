-- Absolute and per-million frequency of every (word, lemma, pos) per slice.
WITH tok AS (
  SELECT DISTINCT doc_id, sent_id, tok_idx,
         regexp_replace(nfc_normalize(word), '^\s+|\s+$', '', 'g') AS word,
         regexp_replace(nfc_normalize(lemma), '^\s+|\s+$', '', 'g') AS lemma, pos
  FROM corpus_tokens),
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
counts AS (
  SELECT l.slicing, l.slice, t.word, t.lemma, t.pos, count(*) AS freq
  FROM tok t JOIN labels l USING (doc_id) GROUP BY 1, 2, 3, 4, 5),
totals AS (SELECT slicing, slice, sum(freq) AS total FROM counts GROUP BY 1, 2)
SELECT c.slicing, c.slice, c.word, c.lemma, c.pos, CAST(c.freq AS BIGINT) AS freq,
       CAST(c.freq * 1000000.0 / t.total AS DOUBLE) AS rel_freq
FROM counts c JOIN totals t USING (slicing, slice)
