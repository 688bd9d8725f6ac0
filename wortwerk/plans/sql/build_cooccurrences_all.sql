-- Co-occurrences of the whole-corpus slice ('all'): pairs sharing sentences, Poisson significance.
WITH t AS (SELECT DISTINCT doc_id, sent_id, regexp_replace(nfc_normalize(word), '^\s+|\s+$', '', 'g') AS w
           FROM corpus_tokens WHERE pos IS NULL OR NOT starts_with(pos, '$')),
N AS (SELECT count(DISTINCT (doc_id, sent_id)) AS n FROM t),
a AS (SELECT w, count(*) AS df FROM t GROUP BY 1),
k AS (SELECT x.w AS word, y.w AS partner, count(*) AS k FROM t x JOIN t y USING (doc_id, sent_id)
      WHERE x.w < y.w GROUP BY 1, 2 HAVING count(*) >= 2),
s AS (SELECT k.word, k.partner, k.k, a1.df * a2.df * 1.0 / N.n AS lam, N.n AS n
      FROM k JOIN a a1 ON a1.w = k.word JOIN a a2 ON a2.w = k.partner, N)
SELECT 'all' AS slicing, 'all' AS slice, word, partner, CAST(k AS BIGINT) AS freq,
       (lam - k * ln(lam) + lgamma(k + 1)) / ln(n) AS significance
FROM s WHERE n > 1 AND k > lam AND (lam - k * ln(lam) + lgamma(k + 1)) / ln(n) >= 1.0
