"""The collocation report in plain DuckDB SQL, which enumerates and counts every n-gram."""

TOP_COLLOCATIONS = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents),
worded AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces),
totals AS (SELECT lang, sum(len(words))::BIGINT AS n FROM worded GROUP BY lang),
grams AS (
    SELECT lang, size, unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN range(1, len(words) - size + 2)])
        AS phrase
    FROM worded, range(1, 5) AS sizes(size)),
counts AS (SELECT lang, size, phrase, count(*) AS a FROM grams GROUP BY ALL HAVING a >= 30),
candidates AS (SELECT *, string_split(phrase, ' ') AS words FROM counts WHERE size > 1),
cuts AS (SELECT *, unnest(range(1, size)) AS k FROM candidates),
weakest AS (
    SELECT cuts.lang, cuts.phrase, cuts.a, head.a AS l, rest.a AS r,
        (2000000::HUGEINT * cuts.a // (head.a + rest.a))::BIGINT AS score
    FROM cuts
    JOIN counts head ON head.lang = cuts.lang AND head.phrase = array_to_string(words[:k], ' ')
    JOIN counts rest ON rest.lang = cuts.lang AND rest.phrase = array_to_string(words[k + 1:], ' ')
    QUALIFY row_number() OVER (PARTITION BY cuts.lang, cuts.phrase ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a, l, r, n, score
FROM weakest JOIN totals USING (lang)
WHERE NOT EXISTS (
    SELECT 1 FROM candidates longer
    WHERE longer.lang = weakest.lang AND longer.phrase != weakest.phrase AND 100 * longer.a >= 80 * weakest.a
        AND contains(' ' || longer.phrase || ' ', ' ' || weakest.phrase || ' '))
QUALIFY rank <= 2000
"""
