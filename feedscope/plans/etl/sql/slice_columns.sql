-- Part of other statements. Select items that repeat a row for each dimension.
unnest(['os', 'age', 'gender']) AS dimension, unnest([os, age::VARCHAR, gender::VARCHAR]) AS dimension_value
