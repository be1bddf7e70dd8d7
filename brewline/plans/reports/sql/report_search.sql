WITH texts AS (
    -- include brewline.plans.reports/pdf_texts
), reports AS (
    SELECT source_file, list_transform(regexp_extract_all(raw_text, '[A-Za-z0-9-]+'), lambda t: lower(t)) AS terms
    FROM texts WHERE raw_text IS NOT NULL AND source_file LIKE '%.pdf'
), asked AS (
    SELECT DISTINCT question_no, unnest(regexp_extract_all(lower(question), '[a-z0-9-]+')) AS term
    FROM (VALUES (1, 'What did the report for ESM-0000003 say about pressure?'),
                 (2, 'Steam wand drips at Larkfen Quay'),
                 (3, 'Why do the burrs lock up?')) AS questions(question_no, question)
), postings AS (
    SELECT source_file, term, length, count(*) AS uses, count(*) OVER (PARTITION BY term) AS holders
    FROM (SELECT source_file, len(terms) AS length, unnest(terms) AS term FROM reports)
    GROUP BY source_file, term, length
), scores AS (
    SELECT question_no, source_file, round(sum(
        ln(1 + (total - holders + 0.5) / (holders + 0.5)) * 2.2 * uses / (uses + 1.2 * (0.25 + 0.75 * length / mean))
    ), 6) AS score
    FROM postings JOIN asked USING (term), (SELECT count(*) AS total, avg(len(terms)) AS mean FROM reports)
    GROUP BY question_no, source_file
)
SELECT question_no, (row_number() OVER (PARTITION BY question_no ORDER BY score DESC, source_file))::INT AS rank,
       source_file, score
FROM scores
QUALIFY rank <= 5
