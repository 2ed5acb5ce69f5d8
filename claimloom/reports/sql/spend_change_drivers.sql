WITH procedures AS (
    SELECT
        payer_type,
        procedure_code,
        sum(units) FILTER (year(service_from_date) = 2024) AS prior_units,
        sum(units) FILTER (year(service_from_date) = 2025) AS current_units,
        sum(line_paid) FILTER (year(service_from_date) = 2024) AS prior_paid,
        sum(line_paid) FILTER (year(service_from_date) = 2025) AS current_paid
    FROM lines JOIN claims USING (claim_id)
    WHERE line_charge > 0 AND units > 0 AND year(service_from_date) IN (2024, 2025)
    GROUP BY ALL
),
continuing AS (
    SELECT
        payer_type,
        sum(prior_paid) AS base,
        sum(prior_paid) * (sum(current_units) / sum(prior_units)) AS at_old_average,
        sum(prior_paid * (current_units / prior_units)) AS at_old_prices,
        sum(current_paid) AS at_new_prices
    FROM procedures
    WHERE prior_units > 0 AND current_units > 0
    GROUP BY ALL
)
SELECT
    procedures.payer_type,
    coalesce(sum(prior_paid), 0) AS prior_paid,
    coalesce(sum(current_paid), 0) AS current_paid,
    coalesce(any_value(at_old_average - base), 0) AS volume_effect,
    coalesce(any_value(at_old_prices - at_old_average), 0) AS mix_effect,
    coalesce(any_value(at_new_prices - at_old_prices), 0) AS price_effect,
    coalesce(sum(current_paid) FILTER (prior_units IS NULL), 0) AS new_procedure_effect,
    -coalesce(sum(prior_paid) FILTER (current_units IS NULL), 0) AS dropped_procedure_effect
FROM procedures LEFT JOIN continuing ON procedures.payer_type IS NOT DISTINCT FROM continuing.payer_type
GROUP BY procedures.payer_type
