-- uses: carried
SELECT topic, (row_number() OVER (PARTITION BY topic ORDER BY together DESC, related))::int AS rank,
    related, together, together / either AS jaccard
FROM partners WHERE together >= 2 QUALIFY rank <= 10
