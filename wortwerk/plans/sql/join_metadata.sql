-- Metadata, archive sizes and the corpus catalogue, keeping unmatched rows of every side.
WITH ms AS (
  SELECT coalesce(m.doc_id, s.doc_id) AS doc_id, m.corpus, m.url, m.title, m.pub_date, m.ingested_at,
         s.n_tokens, s.n_sentences
  FROM text_meta m FULL OUTER JOIN text_size s ON m.doc_id = s.doc_id)
SELECT ms.doc_id, coalesce(ms.corpus, i.corpus) AS corpus, ms.url, ms.title, ms.pub_date, ms.ingested_at,
       ms.n_tokens, ms.n_sentences, i.url AS info_url, i.audience, i.country, i.city, i.pub_form
FROM ms FULL OUTER JOIN source_info i ON ms.corpus = i.corpus
