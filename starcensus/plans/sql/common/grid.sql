-- uses: bands, leaves
months AS (
    SELECT unnest(generate_series(
        timestamp '2007-01-01', greatest(max(created_at), timestamp '2026-08-01'), INTERVAL 1 MONTH
    ))::date AS first_day
    FROM repos
),
grid AS (
    SELECT lo, hi, label, strftime(first_day, '%Y-%m') AS month,
        (SELECT count(*) FROM placed WHERE band_lo = lo AND date_trunc('month', day) = first_day)
            AS repos,
        (SELECT coalesce(sum(
            greatest(0, least(star_max, hi)::bigint - greatest(star_min, lo) + 1)
            * greatest(0, least(date_max, last_day(first_day)) - greatest(date_min, first_day) + 1)
        ), 0) FROM leaves)::double / ((hi - lo + 1) * day(last_day(first_day))) AS share
    FROM bands, months
)
