bands(lo, hi, label, priority) AS (VALUES
    (10, 19, '10–19', 8), (20, 49, '20–49', 7), (50, 99, '50–99', 6), (100, 199, '100–199', 5),
    (200, 499, '200–499', 4), (500, 999, '500–999', 3), (1000, 4999, '1k–5k', 2),
    (5000, 10000000, '5k+', 1)
),
placed AS (
    SELECT *, created_at::date AS day,
        coalesce((SELECT max(lo) FROM bands WHERE lo <= stars), 0) AS band_lo
    FROM repos
),
population AS (
    SELECT * FROM placed
    WHERE is_fork IS NOT TRUE AND stars BETWEEN 10 AND 10000000
        AND day BETWEEN '2007-01-01' AND '2026-06-30'
)
