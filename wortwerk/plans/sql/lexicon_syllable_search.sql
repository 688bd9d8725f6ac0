-- Entries whose last syllable is a feminine suffix syllable.
WITH e AS (SELECT *, regexp_replace(lemma, '^\s+|\s+$', '', 'g') AS l, string_split(segmentation, '|') AS parts
           FROM lexicon_entries)
SELECT entry_id, l AS lemma, segmentation FROM e
WHERE l <> '' AND len(parts) >= 2
  AND parts[len(parts)] IN ('rin', 'tin', 'gin', 'min', 'sin', 'chin', 'fin', 'phin')
