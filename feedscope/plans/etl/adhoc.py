"""Ad hoc SQL queries over the event logs."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from feedscope.plans.defaults import AB_FROM, AB_TO
from feedscope.sources.logs import read_log
from feedscope.sources.schemas import FEED, MESSAGES, table_path
from feedscope.sources.storage import exists

# Default query: users and traffic per experiment arm over a range of UTC dates.
ARM_TRAFFIC_SQL = """
SELECT exp_group,
       count(*) AS users,
       sum(user_likes) AS likes,
       sum(user_views) AS views,
       try_divide(sum(user_likes), sum(user_views)) AS ctr,
       max(user_views) AS max_user_views
FROM (
    SELECT exp_group, user_id, count_if(action = 'like') AS user_likes, count_if(action = 'view') AS user_views
    FROM feed_actions
    WHERE user_id IS NOT NULL
      AND exp_group IS NOT NULL
      AND time >= timestamp_seconds(86400L * unix_date(CAST(:first_day AS DATE)))
      AND time < timestamp_seconds(86400L * (unix_date(CAST(:last_day AS DATE)) + 1))
    GROUP BY exp_group, user_id
)
GROUP BY exp_group
"""


def sql_over_logs(
    spark: SparkSession,
    data_dir: str,
    *,
    statement: str = ARM_TRAFFIC_SQL,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run Spark SQL with named parameters (`:name`) against the `feed_actions` and `message_actions` views.

    Parameters are bound after parsing, so their values cannot cause SQL injection. The statement itself runs
    with the session's full privileges.
    """
    for table in (FEED, MESSAGES):
        if exists(spark, table_path(data_dir, table)):
            read_log(spark, data_dir, table).createOrReplaceTempView(table)
        else:
            spark.catalog.dropTempView(table)
    return spark.sql(
        statement,
        (
            {"first_day": AB_FROM, "last_day": AB_TO}
            if parameters is None
            else dict(parameters)
        ),
    )
