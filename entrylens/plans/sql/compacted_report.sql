-- The stored report without its double loads.
-- uses: marked_report
SELECT DISTINCT ON (
    variant, entry_page, event_date, univers_affichage, sous_univers, type_page, id_tracking, id_tracking_page,
    demande_intention
) *
FROM marked_report
ORDER BY
    total_sessions DESC, logged_sessions DESC, progressed_sessions DESC, converted_sessions DESC,
    logged_converted_sessions DESC, average_pages_per_session DESC, average_unique_pages_per_session DESC,
    min_pages_to_conversion DESC, max_pages_to_conversion DESC, avg_pages_to_conversion DESC,
    progression_rate DESC, conversion_rate DESC
