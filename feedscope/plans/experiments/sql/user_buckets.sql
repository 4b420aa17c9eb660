-- Part of other statements. Each user's bucket: XXH64 of the id's eight bytes with seed 0, modulo 50.
-- p1 to p5 are the algorithm's published primes.
WITH ids AS (
    SELECT DISTINCT user_id,
           18446744073709551616::UHUGEINT AS m,
           11400714785074694791::UHUGEINT AS p1,
           14029467366897019727::UHUGEINT AS p2,
           1609587929392839161::UHUGEINT AS p3,
           9650029242287828579::UHUGEINT AS p4,
           2870177450012600261::UHUGEINT AS p5
    FROM feed_actions
),
scaled AS (SELECT *, (user_id + m::HUGEINT)::UHUGEINT % m * p2 % m AS h FROM ids),
absorbed AS (SELECT * REPLACE (xor(((h << 31) % m | (h >> 33)) * p1 % m, p5 + 8) AS h) FROM scaled),
rotated AS (SELECT * REPLACE ((((h << 27) % m | (h >> 37)) * p1 + p4) % m AS h) FROM absorbed),
mixed AS (SELECT * REPLACE (xor(h, h >> 33) * p2 % m AS h) FROM rotated),
remixed AS (SELECT * REPLACE (xor(h, h >> 29) * p3 % m AS h) FROM mixed)
SELECT user_id, (xor(h, h >> 32) % 50)::INT AS bucket FROM remixed
