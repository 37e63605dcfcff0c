-- Neighbouring words with the log-likelihood ratio of their counts. In lower case, a dotted capital I
-- is an i and a combining dot, which is no word character.
WITH words AS (SELECT regexp_extract_all(lower(replace(value, 'İ', 'i' || chr(775))), '[\p{L}\p{N}_]{2,}') AS w FROM text_lines),
pairs AS (SELECT unnest(list_zip(w[:-2], w[2:])) AS p FROM words WHERE len(w) > 1),
counts AS (SELECT p[1] AS first_word, p[2] AS second_word, count(*)::double AS n FROM pairs GROUP BY ALL),
totals AS (
    SELECT *, sum(n) OVER (PARTITION BY first_word) AS r, sum(n) OVER (PARTITION BY second_word) AS c, sum(n) OVER () AS t
    FROM counts),
scored AS (
    SELECT *, r * c / t AS expected, 2 * (
        n * ln(n * t / (r * c))
        + CASE WHEN r > n THEN (r - n) * ln((r - n) * t / (r * (t - c))) ELSE 0 END
        + CASE WHEN c > n THEN (c - n) * ln((c - n) * t / ((t - r) * c)) ELSE 0 END
        + CASE WHEN t - r - c + n > 0 THEN (t - r - c + n) * ln((t - r - c + n) * t / ((t - r) * (t - c))) ELSE 0 END) AS score
    FROM totals)
SELECT first_word, second_word, n::bigint AS n, expected, score FROM scored WHERE n > expected AND score >= 10.83
