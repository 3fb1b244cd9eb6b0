-- uses: carried
SELECT (row_number() OVER (ORDER BY growth DESC, recent DESC, topic))::int AS rank, *
FROM (
    SELECT topic, count(*) FILTER (created_at::date BETWEEN '2024-07-01' AND '2025-06-30') AS earlier,
        count(*) FILTER (created_at::date BETWEEN '2025-07-01' AND '2026-06-30') AS recent,
        (recent + 1) / (earlier + 1) AS growth, min(created_at)::date AS first_created
    FROM carried GROUP BY topic
) WHERE recent >= 2 AND recent > earlier QUALIFY rank <= 100
