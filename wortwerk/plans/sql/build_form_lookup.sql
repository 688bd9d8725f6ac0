-- Per year and form, the most frequent non-null lemma and tag (ties: smallest).
WITH tok AS (
  SELECT DISTINCT doc_id, sent_id, tok_idx,
         lower(regexp_replace(nfc_normalize(word), '^\s+|\s+$', '', 'g')) AS word,
         lower(regexp_replace(nfc_normalize(lemma), '^\s+|\s+$', '', 'g')) AS lemma, pos
  FROM corpus_tokens),
meta AS (
  SELECT doc_id, pub_date FROM text_meta
  QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY ingested_at DESC) = 1),
base AS (
  SELECT CAST(year(m.pub_date) AS INTEGER) AS year, t.word, t.lemma, t.pos
  FROM tok t JOIN meta m USING (doc_id) WHERE m.pub_date IS NOT NULL),
lem AS (
  SELECT year, word, lemma FROM (SELECT year, word, lemma, count(*) AS c FROM base WHERE lemma IS NOT NULL GROUP BY 1, 2, 3)
  QUALIFY row_number() OVER (PARTITION BY year, word ORDER BY c DESC, lemma COLLATE "binary") = 1),
tag AS (
  SELECT year, word, pos FROM (SELECT year, word, pos, count(*) AS c FROM base WHERE pos IS NOT NULL GROUP BY 1, 2, 3)
  QUALIFY row_number() OVER (PARTITION BY year, word ORDER BY c DESC, pos COLLATE "binary") = 1),
forms AS (SELECT DISTINCT year, word FROM base)
SELECT f.year, f.word, l.lemma, t.pos FROM forms f LEFT JOIN lem l USING (year, word) LEFT JOIN tag t USING (year, word)
