-- The best phrases of two and three words of each language, counted from every phrase that occurs.
WITH pieces AS (
  SELECT coalesce(lang, 'und') AS lang,
         unnest(regexp_split_to_array(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
  FROM documents
), worded AS (
  SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS w FROM pieces
), grams AS (
  SELECT lang, k, unnest([array_to_string(w[i:i + k - 1], ' ') FOR i IN range(1, len(w) - k + 2)]) AS phrase
  FROM worded, (VALUES (1), (2), (3)) AS sizes(k)
), counts AS (
  SELECT lang, k, phrase, count(*) AS f FROM grams GROUP BY ALL
), totals AS (
  SELECT lang, sum(f) AS n FROM counts WHERE k = 1 GROUP BY lang
), candidates AS (
  SELECT *, string_split(phrase, ' ') AS w FROM counts WHERE k > 1 AND f >= 10
), halves AS (
  SELECT lang, k, phrase, f AS a, cut, array_to_string(w[:cut], ' ') AS first, array_to_string(w[cut + 1:], ' ') AS rest
  FROM candidates, (VALUES (1), (2)) AS places(cut) WHERE cut < k
), cuts AS (
  SELECT h.lang, h.k, h.phrase, a, cut, l.f AS l, r.f AS r,
         CAST(1000000 * CAST(a AS HUGEINT) * a // (CAST(l.f AS HUGEINT) * r.f) AS BIGINT) AS score
  FROM halves h JOIN counts l ON l.lang = h.lang AND l.phrase = h.first JOIN counts r ON r.lang = h.lang AND r.phrase = h.rest
), scored AS (
  SELECT * FROM cuts QUALIFY row_number() OVER (PARTITION BY lang, phrase ORDER BY score, cut) = 1
), longer AS (
  SELECT lang, phrase, max(f) AS f FROM (
    SELECT lang, array_to_string(w[:2], ' ') AS phrase, f FROM candidates WHERE k = 3
    UNION ALL SELECT lang, array_to_string(w[2:], ' '), f FROM candidates WHERE k = 3
  ) GROUP BY ALL
)
SELECT s.lang, row_number() OVER (PARTITION BY s.lang ORDER BY score DESC, a DESC, encode(s.phrase)) AS rank,
       s.phrase, a, l, r, CAST(n AS BIGINT) AS n, score
FROM scored s JOIN totals USING (lang) LEFT JOIN longer o ON s.lang = o.lang AND s.phrase = o.phrase AND s.k = 2
WHERE o.f IS NULL OR 100 * o.f < 50 * a
QUALIFY rank <= 2000
