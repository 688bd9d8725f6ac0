-- Lemma ending in 'in' or feminine gender, limited to two dictionaries.
WITH e AS (SELECT *, regexp_replace(lemma, '^\s+|\s+$', '', 'g') AS l FROM lexicon_entries)
SELECT entry_id, l AS lemma, source FROM e
WHERE l <> '' AND (suffix(l, 'in') OR gender = 'Fem') AND source IN ('elex', 'fachlex')
