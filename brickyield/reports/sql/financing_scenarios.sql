WITH rates AS (
    SELECT departement, price, unnest([1.5, 2.5, 3.5, 4.5, 5.5]::DOUBLE[]) AS rate_pct
    FROM valid_listings LEFT JOIN dim_location USING (code_insee)
), loans AS (
    SELECT *, rate_pct / 100 / 12 AS r, unnest([180, 240, 300]) AS n_months FROM rates
), lettings AS (
    SELECT *, unnest([5, 7, 9]) AS yield_pct FROM loans
), cases AS (
    SELECT *, price * yield_pct / 1200 - price * r / (1 - pow(1 + r, -n_months)) - 150 AS cashflow
    FROM lettings
)
SELECT
    departement, rate_pct, n_months, yield_pct,
    count(*) FILTER (cashflow > 0) AS n_score_8,
    count(*) FILTER (cashflow <= 0 AND yield_pct > 6) AS n_score_6,
    count(*) FILTER (cashflow <= 0 AND yield_pct <= 6) AS n_score_4,
    avg(cashflow) AS cashflow_moyen
FROM cases
GROUP BY ALL
