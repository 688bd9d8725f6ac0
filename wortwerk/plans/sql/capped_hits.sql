-- The 1,000 smallest entry ids of 'elex' lemmas ending in 'in', with the uncapped total.
WITH m AS (
  SELECT entry_id, regexp_replace(lemma, '^\s+|\s+$', '', 'g') AS lemma FROM lexicon_entries
  WHERE source = 'elex' AND suffix(regexp_replace(lemma, '^\s+|\s+$', '', 'g'), 'in'))
SELECT entry_id, lemma, (SELECT CAST(count(*) AS BIGINT) FROM m) AS total
FROM m ORDER BY entry_id LIMIT 1000
