WITH drawn AS (
    SELECT
        doc_id,
        coalesce(text, '') AS whole,
        length(whole) AS n,
        sha256('1:' || doc_id) AS digest
    FROM documents
),
numbered AS (
    SELECT *, [('0x' || substr(digest, place, 8))::BIGINT FOR place IN [1, 9, 17, 25]] AS h
    FROM drawn
),
planned AS (
    SELECT
        *,
        CASE
            WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
            WHEN h[4] % 100 < 20 THEN 'spm'
            ELSE 'psm'
        END AS form,
        least(h[1] % (n + 1), h[2] % (n + 1)) AS first_cut,
        greatest(h[1] % (n + 1), h[2] % (n + 1)) AS second_cut,
        '<P>' || substr(whole, 1, first_cut) AS prefix,
        '<M>' || substr(whole, first_cut + 1, second_cut - first_cut) AS middle,
        '<S>' || substr(whole, second_cut + 1) AS suffix
    FROM numbered
)
SELECT
    doc_id,
    n,
    form,
    CASE WHEN form <> 'plain' THEN first_cut END AS prefix_chars,
    CASE WHEN form <> 'plain' THEN second_cut - first_cut END AS middle_chars,
    sha256(CASE form
        WHEN 'psm' THEN prefix || suffix || middle
        WHEN 'spm' THEN suffix || prefix || middle
        ELSE whole
    END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM planned
