WITH segments AS (
    SELECT experiment, is_test, user_id,
           unnest(['os', 'gender', 'age_decade']) AS dimension,
           unnest([min(os), min(gender)::VARCHAR, (floor(min(age) / 10) * 10)::BIGINT::VARCHAR]) AS dimension_value
    FROM (${exposures})
    GROUP BY experiment, is_test, user_id
), samples AS (
    SELECT experiment, dimension, dimension_value, is_test, ctr AS value
    FROM segments JOIN (${units}) USING (experiment, is_test, user_id)
    WHERE dimension_value IS NOT NULL AND ctr IS NOT NULL
)
${welch_test}
