SELECT region, state, CAST(any_value(n) AS INT) AS pairs, CAST(any_value(up) AS INT) AS rises,
    CAST(any_value(down) AS INT) AS falls,
    (min(slope) + max(slope)) / 2 AS trend_per_decade,
    any_value((up - down - sign(up - down)) / sqrt(spread / 18.0)) AS z_score
FROM (
    SELECT p.*, v.spread,
        row_number() OVER (PARTITION BY region, state ORDER BY slope) AS place,
        count(*) OVER (PARTITION BY region, state) AS n,
        count(*) FILTER (slope > 0) OVER (PARTITION BY region, state) AS up,
        count(*) FILTER (slope < 0) OVER (PARTITION BY region, state) AS down
    FROM (
        SELECT a.region, a.state,
            (round(b.avg_temp_monthly * 10) - round(a.avg_temp_monthly * 10)) / (b."year" - a."year") AS slope
        FROM monthly_rounded AS a
        JOIN monthly_rounded AS b USING (region, state, "month")
        WHERE b."year" > a."year"
    ) AS p
    JOIN (
        SELECT region, state, sum(n * (n - 1) * (2 * n + 5)) AS spread
        FROM (SELECT region, state, count(*) AS n FROM monthly_rounded GROUP BY region, state, "month")
        GROUP BY region, state
    ) AS v USING (region, state)
)
WHERE place IN ((n + 1) // 2, n // 2 + 1)
GROUP BY region, state
