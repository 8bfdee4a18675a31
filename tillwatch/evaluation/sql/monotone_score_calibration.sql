-- The steps are the edges of the lower convex hull of cumulative frauds against cumulative cases.
WITH RECURSIVE points AS (
    SELECT model_name, score,
           sum(count(*)) OVER up_to::BIGINT AS cases,
           sum(sum(is_fraud)) OVER up_to::BIGINT AS frauds
    FROM $logged_cases
    GROUP BY model_name, score
    WINDOW up_to AS (PARTITION BY model_name ORDER BY score)
),
hull AS (
    SELECT DISTINCT model_name, 0::BIGINT AS cases, 0::BIGINT AS frauds,
           NULL::DOUBLE AS score_from, NULL::DOUBLE AS score_to,
           0::BIGINT AS n_cases, 0::BIGINT AS fraud_cases
    FROM points
    UNION ALL
    SELECT model_name, p.cases, p.frauds, min(p.score) OVER model, p.score,
           p.cases - h.cases, p.frauds - h.frauds
    FROM hull AS h JOIN points AS p USING (model_name)
    WHERE p.cases > h.cases
    WINDOW model AS (PARTITION BY model_name)
    QUALIFY 1 = row_number() OVER (
        model ORDER BY (p.frauds - h.frauds) / (p.cases - h.cases), p.cases DESC
    )
)
SELECT model_name, score_from, score_to, n_cases, fraud_cases, fraud_cases / n_cases AS probability
FROM hull
WHERE n_cases > 0
