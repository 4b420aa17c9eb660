-- Part of other statements. The bucket CTRs of every experiment as a sample.
SELECT experiment, exp_group = test_group AS is_test, bucket_ctr AS value
FROM experiments LEFT JOIN (${bucket_ctr}) USING (experiment)
