-- Nearest-rank quantiles of the time from first hit to purchase.
-- uses: all_sessions
SELECT
    univers_affichage, device, n AS converted_sessions,
    waits[(50 * n + 99) // 100] AS p50_micros,
    waits[(90 * n + 99) // 100] AS p90_micros,
    waits[(99 * n + 99) // 100] AS p99_micros,
    waits[n] AS max_micros
FROM (
    SELECT univers_affichage, device, count(*) AS n, list_sort(list(purchase_time - start_time)) AS waits
    FROM all_sessions
    WHERE is_converted
    GROUP BY ALL
)
