-- Entries whose whole lemma matches capital, lower-case letters, then 'erin'.
WITH e AS (SELECT *, regexp_replace(lemma, '^\s+|\s+$', '', 'g') AS l FROM lexicon_entries)
SELECT entry_id, l AS lemma FROM e WHERE l <> '' AND regexp_full_match(l, '[A-ZÄÖÜ][a-zäöüß]+erin')
