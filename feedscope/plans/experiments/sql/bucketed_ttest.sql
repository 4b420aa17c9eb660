WITH samples AS (${bucket_samples})
${welch_test}
