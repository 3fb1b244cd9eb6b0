SELECT count(eco_subscribers) AS enriched_stats, count(score) AS scorecard_count,
    coalesce(round(avg(score) * 100) / 100, 0) AS scorecard_avg
FROM (SELECT *, IF(isfinite(eco_scorecard_score), eco_scorecard_score, NULL) AS score FROM repos)
