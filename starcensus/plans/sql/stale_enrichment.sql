-- uses: last_hits
SELECT repo_id, coalesce(hit.full_name, repos.full_name) AS full_name, repos.stars, eco_synced_at,
    list_where(['renamed', 'pushed_since', 'no_values'], [
        (hit.full_name != repos.full_name) IS TRUE,
        (hit.pushed_at > eco_synced_at OR repos.pushed_at > eco_synced_at) IS TRUE,
        eco_subscribers IS NULL
    ]) AS reasons
FROM repos LEFT JOIN last_hits hit USING (repo_id)
WHERE eco_synced_at IS NOT NULL AND len(reasons) > 0
