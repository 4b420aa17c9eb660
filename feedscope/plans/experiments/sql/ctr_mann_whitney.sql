WITH samples AS (SELECT experiment, is_test, ctr AS value FROM (${units}))
SELECT * FROM (${rank_test})
