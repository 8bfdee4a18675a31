-- Of the releases with one start, the one that served.
SELECT * FROM model_releases
QUALIFY release_id = max(release_id) OVER (PARTITION BY in_service_from)
