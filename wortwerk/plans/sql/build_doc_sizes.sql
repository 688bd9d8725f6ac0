-- Token and sentence count per document, each token position counted once.
SELECT doc_id, CAST(count(*) AS BIGINT) AS tokens, CAST(count(DISTINCT sent_id) AS BIGINT) AS sentences
FROM (SELECT DISTINCT doc_id, sent_id, tok_idx FROM corpus_tokens) GROUP BY doc_id
