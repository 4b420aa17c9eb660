-- Part of other statements. The Mann-Whitney test of each experiment on the relation `samples`, by rank sums.
WITH ranked AS (
    SELECT *,
           count(*) OVER (PARTITION BY experiment, value) AS tied,
           count(*) FILTER (is_test) OVER (PARTITION BY experiment, value) AS tied_in_test,
           rank() OVER (PARTITION BY experiment ORDER BY value) + (tied - 1) / 2 AS midrank
    FROM samples
    WHERE value IS NOT NULL
), sums AS (
    SELECT experiment,
           count(*) FILTER (NOT is_test) AS n_control,
           count(*) FILTER (is_test) AS n_test,
           n_control + n_test AS n,
           nullif(n_control * n_test, 0) AS pairs,
           if(pairs > 0, sum(midrank) FILTER (NOT is_test) - n_control * (n_control + 1) / 2, NULL) AS u,
           sum(tied_in_test) FILTER (NOT is_test) AS tied_pairs,
           sqrt(pairs / 12 * (n + 1 - sum(tied * tied - 1) / nullif(n * (n - 1), 0))) AS sigma
    FROM experiments LEFT JOIN ranked USING (experiment)
    GROUP BY experiment
)
SELECT experiment, n_control, n_test, u,
       2 * ${normal_tail} AS p_value,
       (u - tied_pairs / 2) / pairs * 100 AS control_wins_pct,
       tied_pairs / pairs * 100 AS tie_pct
FROM (SELECT *, greatest(abs(u - pairs / 2) - 0.5, 0) / nullif(sigma, 0) AS z FROM sums)
