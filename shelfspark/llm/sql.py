"""DuckDB reference SQL for the corpus queries expressible in plain SQL, used in parity tests."""

INFILL_EXAMPLES = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, length(whole) AS n,
        [('0x' || substr(sha256(concat('1:', doc_id)), 8 * k + 1, 8))::BIGINT FOR k IN range(4)]
            AS draws
    FROM documents),
cut AS (
    SELECT doc_id, whole, n,
        least(draws[1] % (n + 1), draws[2] % (n + 1)) AS low,
        greatest(draws[1] % (n + 1), draws[2] % (n + 1)) AS high,
        CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR draws[3] % 100 >= 90 THEN 'plain'
            WHEN draws[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form,
        '<P>' || substr(whole, 1, low) AS head,
        '<M>' || substr(whole, low + 1, high - low) AS middle,
        '<S>' || substr(whole, high + 1) AS tail
    FROM drawn)
SELECT doc_id, n, form, if(form = 'plain', NULL, low) AS prefix_chars,
    if(form = 'plain', NULL, high - low) AS middle_chars,
    sha256(CASE form WHEN 'psm' THEN head || tail || middle WHEN 'spm' THEN tail || head || middle
        ELSE whole END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut
"""
