WITH points AS {{series_values}}
SELECT entity, disorder, this.year, this.percentage,
    this.percentage - max(past.percentage) FILTER (past.year = this.year - 1) AS yearly_change,
    avg(past.percentage) AS moving_mean, count(*)::INTEGER AS values_in_mean
FROM points AS this JOIN points AS past USING (entity, disorder)
WHERE past.year BETWEEN this.year - 4 AND this.year
GROUP BY entity, disorder, this.year, this.percentage
