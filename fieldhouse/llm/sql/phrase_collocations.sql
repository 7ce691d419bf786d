WITH pieces AS (
    SELECT
        coalesce(lang, 'und') AS lang,
        unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[.,;:!?\x0A-\x0D]'
        )) AS piece
    FROM documents
),
split AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces),
openings AS (
    SELECT lang, unnest([words[place:place + 3] FOR place IN range(1, len(words) + 1)]) AS ahead
    FROM split
),
counts AS (
    SELECT lang, ahead[:size] AS words, count(*)::HUGEINT AS f
    FROM (SELECT *, unnest(range(len(ahead) + 1)) AS size FROM openings)
    GROUP BY ALL
    HAVING f >= 30
),
seams AS (SELECT *, unnest(range(1, len(words))) AS seam FROM counts),
scored AS (
    SELECT
        seams.lang, seams.words, seams.f AS a, head.f AS l, rest.f AS r,
        2000000 * a // (l + r) AS score
    FROM seams
    JOIN counts head ON head.lang = seams.lang AND head.words = seams.words[:seam]
    JOIN counts rest ON rest.lang = seams.lang AND rest.words = seams.words[seam + 1:]
    QUALIFY row_number() OVER (PARTITION BY seams.lang, seams.words ORDER BY score, seam) = 1
),
inside AS (
    SELECT
        lang, f, len(words) AS size,
        unnest([words[1:2], words[2:3], words[3:4], words[1:3], words[2:4]]) AS part
    FROM counts
),
standing AS (
    SELECT *, array_to_string(words, ' ') AS phrase
    FROM scored ANTI JOIN inside
        ON inside.lang = scored.lang AND part = words AND size > len(words) AND 100 * f >= 80 * a
)
SELECT
    lang,
    row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
    phrase, a::BIGINT AS a, l::BIGINT AS l, r::BIGINT AS r, n, score::BIGINT AS score
FROM standing JOIN (SELECT lang, f::BIGINT AS n FROM counts WHERE len(words) = 0) USING (lang)
QUALIFY rank <= 2000
