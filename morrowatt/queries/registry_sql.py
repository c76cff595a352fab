"""DuckDB SQL for model registry reports and model scoring."""

from morrowatt.queries.features_sql import FEATURE_NAMES, HOLDOUT
from morrowatt.queries.snapshot_sql import TRIALS, format_columns, mape, number


def with_prediction(relation: str) -> str:
    """Build SQL that scores each row by recursively traversing the trees of its ``model_version`` (null if missing)."""
    feature_value = (
        "CASE feature "
        + format_columns("WHEN '{0}' THEN r.{0}", FEATURE_NAMES, " ")
        + " END"
    )
    return f"""(
        WITH RECURSIVE scored AS MATERIALIZED (SELECT *, row_number() OVER () AS row_id FROM {relation}),
        nodes AS MATERIALIZED (
            SELECT location_id, model_version, tree_no, unnest(range(len(tree))) AS node, unnest(tree, max_depth := 2)
            FROM (SELECT *, unnest(trees) AS tree, unnest(range(len(trees))) AS tree_no FROM model_versions)
        ),
        walk AS (
            SELECT row_id, n.* FROM scored JOIN nodes n USING (location_id, model_version) WHERE node = 0
            UNION ALL
            SELECT row_id, n.* FROM (
                SELECT row_id, r.location_id, r.model_version, tree_no,
                    if(coalesce({feature_value} <= threshold, null_left), left_node, right_node) AS node
                FROM walk JOIN scored r USING (row_id) WHERE feature IS NOT NULL
            ) JOIN nodes n USING (location_id, model_version, tree_no, node)
        )
        SELECT * EXCLUDE (row_id) FROM scored
        LEFT JOIN (SELECT row_id, sum(leaf_mw) AS predicted_mw FROM walk GROUP BY row_id) USING (row_id)
    )"""


def with_champion_as_of(relation: str, as_of: str) -> str:
    return f"""(
        SELECT r.*, (
            SELECT arg_max(a.model_version, alias_event_id) FROM model_aliases a
            WHERE a.location_id = r.location_id AND alias_name = 'champion' AND set_at <= {as_of}
        ) AS champion_then
        FROM {relation} r
    )"""


def with_serving_version(relation: str, as_of: str) -> str:
    return f"""(
        SELECT r.* EXCLUDE (champion_then), v.model_version FROM {with_champion_as_of(relation, as_of)} r
        LEFT JOIN model_versions v ON v.location_id = r.location_id AND v.model_version = champion_then
    )"""


def _resolve_alias(alias: str) -> str:
    return f"""(
        SELECT * FROM (
            SELECT * FROM model_aliases WHERE alias_name = '{alias}'
            QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY alias_event_id DESC) = 1
        ) JOIN model_versions USING (location_id, model_version)
    )"""


ALIAS_OVERVIEW = f"""
SELECT location_id, a.model_version AS champion_version, b.model_version AS challenger_version,
    a.set_at AS promoted_at, {number('a.tags.holdout_mape')} AS baseline_mape
FROM locations LEFT JOIN {_resolve_alias('champion')} a USING (location_id)
LEFT JOIN {_resolve_alias('challenger')} b USING (location_id)
"""

CHAMPIONS = f"""(
    SELECT location_id, champion_version AS model_version FROM ({ALIAS_OVERVIEW}) WHERE champion_version IS NOT NULL
)"""

RUN_VERSIONS = """
SELECT r.location_id, r.run_id,
    coalesce(max(model_version::HUGEINT) FILTER (v.run_id = r.run_id), max(model_version::HUGEINT))::TEXT
        AS model_version,
    count(*) FILTER (v.run_id = r.run_id) > 0 AS matched
FROM (SELECT DISTINCT location_id, run_id FROM tuning_trials) r LEFT JOIN model_versions v USING (location_id)
GROUP BY r.location_id, r.run_id
"""

BEST_TRIALS = f"""
SELECT location_id, run_id, trials, scored_trials, trial_no, val_mape, params.n_estimators, params.num_leaves,
    if(isnan(params.learning_rate), NULL, params.learning_rate) AS learning_rate, params.min_child_samples
FROM (
    SELECT location_id, run_id, count(*) AS trials, count(val_mape) AS scored_trials
    FROM (SELECT DISTINCT * FROM {TRIALS}) GROUP BY ALL
) LEFT JOIN (
    SELECT * FROM {TRIALS} WHERE val_mape IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY location_id, run_id ORDER BY val_mape, trial_no, trial_id) = 1
) USING (location_id, run_id)
"""

EVALUATION_HISTORY = f"""
SELECT location_id, model_version, run_id, tags.git_sha, tags.branch, tags.job_run_id,
    {number('tags.holdout_mape')} AS holdout_mape, {number('tags.tso_holdout_mape')} AS tso_holdout_mape,
    (SELECT count(DISTINCT trial_id) FROM {TRIALS} t WHERE t.location_id = v.location_id AND t.run_id = v.run_id)
        AS trials,
    (SELECT min(val_mape) FROM {TRIALS} t WHERE t.location_id = v.location_id AND t.run_id = v.run_id) AS best_val_mape,
    (
        SELECT min(set_at) FROM model_aliases a
        WHERE a.location_id = v.location_id AND a.model_version = v.model_version AND alias_name = 'champion'
    ) AS first_promoted_at,
    EXISTS (FROM {_resolve_alias('champion')} c WHERE c.location_id = v.location_id AND c.model_version = v.model_version)
        AS is_champion
FROM model_versions v
"""

_FORECAST_DAYS = """(
    SELECT location_id, forecast_date, model_version, count(*) AS hours FROM demand_forecasts GROUP BY ALL
)"""

LINEAGE_AUDIT = f"""
SELECT d.*, coalesce(champion_then = d.model_version, false) AS used_champion,
    v.created_at IS NOT NULL AS registered, v.tags.git_sha
FROM {with_champion_as_of(_FORECAST_DAYS, 'forecast_date + INTERVAL 5 HOUR')} d
LEFT JOIN model_versions v USING (location_id, model_version)
"""

FEATURE_USAGE = f"""
SELECT location_id, model_version, node.feature AS feature_name, count(*) AS splits, count(DISTINCT tree_no) AS trees,
    count(*) / sum(count(*)) OVER (PARTITION BY location_id) AS split_share
FROM (
    SELECT location_id, model_version, tree_no, unnest(tree) AS node FROM (
        SELECT *, unnest(trees) AS tree, unnest(range(len(trees))) AS tree_no
        FROM {CHAMPIONS} JOIN model_versions USING (location_id, model_version)
    )
)
WHERE node.feature IS NOT NULL GROUP BY location_id, model_version, node.feature
"""

PROMOTION_REPLAY = f"""
WITH RECURSIVE history AS (
    SELECT location_id, model_version, {number('tags.holdout_mape', 'DECIMAL(30, 12)')} AS own,
        row_number() OVER (PARTITION BY location_id ORDER BY model_version::HUGEINT) AS turn
    FROM model_versions
),
replay AS (
    SELECT *, unnest([0, 1, 5]) AS margin_pct, NULL::TEXT AS champion_before, NULL::DECIMAL(30, 12) AS yardstick,
        true AS promoted
    FROM history WHERE turn = 1
    UNION ALL
    SELECT *, yardstick IS NULL OR coalesce(100 * own <= (100 - margin_pct) * yardstick, false)
    FROM (
        SELECT h.*, margin_pct, if(promoted, r.model_version, champion_before),
            if(promoted, r.own, r.yardstick) AS yardstick
        FROM replay r JOIN history h ON h.location_id = r.location_id AND h.turn = r.turn + 1
    )
)
SELECT location_id, margin_pct, model_version, own::DOUBLE AS holdout_mape, champion_before,
    yardstick::DOUBLE AS champion_mape, promoted
FROM replay
"""

_CANDIDATE_MODELS = f"""(
    SELECT h.*, unnest(['challenger', 'champion']) AS alias_name,
        unnest([challenger_version, champion_version]) AS model_version
    FROM holdout h JOIN overview USING (location_id)
)"""

MODEL_COMPARISON = f"""
WITH holdout AS ({HOLDOUT}), overview AS ({ALIAS_OVERVIEW})
SELECT location_id, challenger_version, champion_version, count(DISTINCT ts) AS holdout_rows,
    {mape('predicted_mw', 'demand_mw')} FILTER (alias_name = 'challenger') AS challenger_mape,
    {mape('predicted_mw', 'demand_mw')} FILTER (alias_name = 'champion') AS champion_mape,
    {mape('tso_forecast_mw', 'demand_mw')} AS tso_mape
FROM overview LEFT JOIN {with_prediction(_CANDIDATE_MODELS)} USING (location_id) GROUP BY ALL
"""

PROMOTIONS = f"""
SELECT location_id, challenger_version, champion_version AS champion_before, challenger_mape, champion_mape,
    champion_mape IS NULL OR coalesce(challenger_mape <= 0.99 * champion_mape, false) AS promoted,
    if(promoted, challenger_version, champion_version) AS champion_after
FROM ({MODEL_COMPARISON}) WHERE challenger_version IS NOT NULL
"""
