-- Stems of the feminine person nouns: one final 'in' removed.
WITH e AS (SELECT *, regexp_replace(lemma, '^\s+|\s+$', '', 'g') AS l FROM lexicon_entries)
SELECT entry_id, l AS lemma, CASE WHEN suffix(l, 'in') THEN l[1:length(l) - 2] ELSE l END AS stem FROM e
WHERE l <> '' AND suffix(l, 'in') AND pos = 'NOUN' AND gender = 'Fem' AND source = 'elex'
  AND regexp_matches(definition, '(?i)(^|[^\p{L}])(person|mensch|frau)([^\p{L}]|$)')
