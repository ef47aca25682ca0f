-- The six standing reports in Spark SQL, as a script for the command `reports`.
-- Forecasts are reduced per city before they meet the cities. A mean is a sum over a count,
-- because avg() of a decimal is already rounded and would be rounded twice.

-- name: hottest_cities
SELECT c.city_ascii, double(max(f.hottest)) AS temp_max_prevue
FROM (SELECT city_id, max(temperature_2m_max) AS hottest FROM forecasts GROUP BY city_id) f
JOIN cities c ON c.id = f.city_id
GROUP BY c.city_ascii
ORDER BY temp_max_prevue DESC NULLS FIRST, c.city_ascii
LIMIT 10;

-- name: wettest_city_days
SELECT c.city_ascii, f.date, double(f.precipitation_sum) AS precipitation_sum
FROM forecasts f JOIN cities c ON c.id = f.city_id
WHERE f.precipitation_sum > 0
ORDER BY f.precipitation_sum DESC, c.city_ascii, f.date, f.city_id
LIMIT 10;

-- name: riskiest_cities
SELECT c.city_ascii, double(round(sum(f.total) / sum(f.days), 1)) AS risk_score_moyen
FROM (SELECT city_id, sum(risk_score) AS total, count(*) AS days FROM forecasts GROUP BY city_id) f
JOIN cities c ON c.id = f.city_id
GROUP BY c.city_ascii
ORDER BY risk_score_moyen DESC, c.city_ascii
LIMIT 10;

-- name: riskiest_days
SELECT date, int(days_ahead) AS days_ahead,
    double(round(sum(risk_score) / count(*), 1)) AS risk_score_moyen_du_jour,
    count_if(risk_level IN ('Eleve', 'Critique')) AS nb_villes_a_risque
FROM forecasts
GROUP BY ALL
ORDER BY risk_score_moyen_du_jour DESC, date, days_ahead NULLS LAST;

-- name: worst_day_per_city
WITH of_ids AS (
    SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY risk_score DESC, date) AS place
    FROM forecasts),
of_names AS (
    SELECT c.city_ascii, f.date, f.risk_score, f.risk_level,
        row_number() OVER (
            PARTITION BY c.city_ascii ORDER BY f.risk_score DESC, f.date, f.city_id) AS place
    FROM of_ids f JOIN cities c ON c.id = f.city_id
    WHERE f.place = 1)
SELECT city_ascii, date, double(risk_score) AS risk_score, risk_level
FROM of_names
WHERE place = 1
ORDER BY city_ascii;

-- name: global_summary
SELECT count(DISTINCT city_id) AS nombre_villes,
    double(max(temperature_2m_max)) AS temp_max_globale,
    double(max(precipitation_sum)) AS precipitation_max_globale
FROM forecasts;
