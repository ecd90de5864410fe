"""DuckDB SQL equivalents of the deterministic `segmentation` queries."""

from pinwatch.queries.inputs_sql import WITH_PANEL


def _z_score_sql(column: str) -> str:
    return f"""if(min({column}) OVER () = max({column}) OVER (), 0,
              ({column} - avg({column}) OVER ()) / stddev_pop({column}) OVER ())"""


_WITH_FEATURES = f"""{WITH_PANEL},
features AS (
    SELECT *, ln(1 + bio_distress) AS bio_distress_log, ln(1 + total_txn) AS volume_log
    FROM (
        SELECT pincode, avg(sgi_score) AS sgi_score, avg(identity_churn) AS identity_churn,
               avg(bio_distress) AS bio_distress, avg(enrol_saturation) AS enrol_saturation,
               avg(total_txn) AS total_txn
        FROM scored GROUP BY pincode
    ) WHERE total_txn > 200
),
scaled AS (
    SELECT pincode,
           {_z_score_sql("sgi_score")} AS z_sgi,
           {_z_score_sql("identity_churn")} AS z_churn,
           {_z_score_sql("bio_distress_log")} AS z_distress,
           {_z_score_sql("enrol_saturation")} AS z_saturation,
           {_z_score_sql("volume_log")} AS z_volume
    FROM features
)"""

PIN_FEATURES = f"{_WITH_FEATURES} SELECT * FROM features"

SCALED_FEATURES = f"{_WITH_FEATURES} SELECT * FROM scaled"


def _nearest_centroid_sql(step: int) -> str:
    """Build a subquery that assigns each point to the nearest centroid from `step`."""
    return f"""(
        SELECT pincode, z, list_min(gaps) AS gap, list_position(gaps, gap) - 1 AS cluster
        FROM (
            SELECT pincode, z, [list_distance(z, c) FOR c IN centres] AS gaps
            FROM (
                SELECT *, (SELECT list(centre ORDER BY cluster) FROM step{step}) AS centres
                FROM points
            )
        )
    )"""


def _add_farthest_centroid_cte(step: int) -> str:
    return f"""step{step} AS MATERIALIZED (
    SELECT * FROM step{step - 1}
    UNION ALL (SELECT {step}, z FROM {_nearest_centroid_sql(step - 1)} ORDER BY gap DESC, pincode LIMIT 1)
)"""


def _update_centroids_cte(step: int) -> str:
    mean = ", ".join(f"round(avg(z[{dim}]), 9)" for dim in range(1, 6))
    return f"""step{step} AS MATERIALIZED (
    SELECT cluster, coalesce(mean, centre) AS centre FROM step{step - 1}
    LEFT JOIN (SELECT cluster, [{mean}] AS mean FROM {_nearest_centroid_sql(step - 1)} GROUP BY cluster)
    USING (cluster)
)"""


_KMEANS_STEP_CTES = ",\n".join(
    [
        *map(_add_farthest_centroid_cte, range(1, 4)),
        *map(_update_centroids_cte, range(4, 24)),
    ]
)

_WITH_CLUSTERS = f"""{_WITH_FEATURES},
points AS MATERIALIZED (
    SELECT pincode, [z_sgi, z_churn, z_distress, z_saturation, z_volume] AS z FROM scaled
),
step0 AS (SELECT 0 AS cluster, z AS centre FROM points ORDER BY pincode LIMIT 1),
{_KMEANS_STEP_CTES},
clustered AS MATERIALIZED {_nearest_centroid_sql(23)}"""

REPRODUCIBLE_SEGMENTS = f"""{_WITH_CLUSTERS}
SELECT pincode, cluster::INT AS cluster, if(gap < 1e-6, 0, gap) AS distance FROM clustered"""
