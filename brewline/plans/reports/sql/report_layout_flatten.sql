WITH layouts AS (
    -- include brewline.plans.reports/layout_texts
)
SELECT * FROM layouts WHERE source_file LIKE '%.json'
