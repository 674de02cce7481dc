-- uses: weather_documents
WITH fetched AS (
    SELECT DISTINCT site, fetched_at::DATE AS day FROM weather_documents WHERE verdict = 'sound'
)
SELECT site, this.day + 1 AS first_missed, min(later.day) - 1 AS last_missed,
       (min(later.day) - this.day - 1)::INT AS missed_days
FROM fetched this JOIN fetched later USING (site)
WHERE later.day > this.day
GROUP BY site, this.day
HAVING missed_days > 0
