-- Stand-in contributions per feature and value quartile bin (edges over development rows).
WITH a AS ({linear_attribution_rows}),
q AS (SELECT feature, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2, quantile_cont(value, 0.75) AS q3
      FROM a GROUP BY feature),
b AS (SELECT a.*, CAST((q.q1 < a.value) AS INTEGER) + CAST((q.q2 < a.value) AS INTEGER) + CAST((q.q3 < a.value) AS INTEGER) AS bin
      FROM a JOIN q ON q.feature = a.feature)
SELECT feature, bin, count(*) AS rows, avg(contribution) AS mean_contribution,
       min(contribution) AS min_contribution, max(contribution) AS max_contribution
FROM b GROUP BY feature, bin
