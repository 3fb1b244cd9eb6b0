-- uses: grid, ranking
WITH tallies AS (
    SELECT facet, count(*) AS repos, row_number() OVER (PARTITION BY facet ORDER BY count(*) DESC) AS rank
    FROM facets GROUP BY facet, value
), usable AS (SELECT * FROM catalog WHERE eco_subscribers IS NOT NULL)
SELECT file, entries, coalesce(repos, 0)::bigint AS repos FROM (
    SELECT 'meta.json' AS file, 1 AS entries, count(*) AS repos FROM repos
    UNION ALL SELECT 'top_repos.json', count(*), count(*) FROM ranking WHERE place <= 1000
    UNION ALL SELECT 'repos.parquet', count(*), count(*) FROM repos
    UNION ALL SELECT 'trends.json', count(DISTINCT year(created_at)), count(created_at) FROM repos
    UNION ALL SELECT 'topics.json', count(*), sum(repos) FROM tallies
        WHERE facet = 'topic' AND rank <= 100
    UNION ALL SELECT 'languages.json', count(*), sum(repos) FROM tallies
        WHERE facet = 'language' AND rank <= 40
    UNION ALL SELECT 'coverage.json', count(*), sum(repos) FROM grid
    UNION ALL SELECT 'health.json', count(DISTINCT nullif(kind, '')), (SELECT count(*) FROM usable)
        FROM (SELECT unnest(eco_files) AS kind FROM usable)
)
