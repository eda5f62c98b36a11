SELECT
    page_id, run_ts::DATE AS date_valeur, scraped_index, used_fallback,
    taux_euribor_3m, taux_nominal_20ans, taux_usure,
    greatest(taux_euribor_3m, taux_nominal_20ans, taux_usure) <= 20 AS is_consistent
FROM page_rates
