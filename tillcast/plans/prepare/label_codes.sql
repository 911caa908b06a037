SELECT feature, label, row_number() OVER (PARTITION BY feature ORDER BY label) - 1 AS code, count(*) AS pairs
FROM (UNPIVOT pair_attributes ON big_category, city INTO NAME feature VALUE label)
GROUP BY feature, label
