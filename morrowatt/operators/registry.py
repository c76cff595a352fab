"""The model registry as three append-only tables: versions, alias events and tuning trials."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    greatest,
    inline,
    last,
    lit,
    max_by,
    min_by,
    posexplode,
    sort_array,
    struct,
    try_element_at,
    when,
)

from morrowatt.functions.parsing import nan_to_null, parse_number, version_number
from morrowatt.functions.times import issue_time
from morrowatt.operators.joins import as_of_join

CHAMPION, CHALLENGER = "champion", "challenger"
VERSION_KEY = ["location_id", "model_version"]
RUN_KEY = ["location_id", "run_id"]


def get_baseline_errors(versions: DataFrame) -> DataFrame:
    """Return each version's holdout MAPE at training time, used as the baseline for its live error."""
    return versions.select(
        *VERSION_KEY, parse_number(col("tags.holdout_mape")).alias("baseline_mape")
    )


def resolve_current_aliases(aliases: DataFrame, versions: DataFrame) -> DataFrame:
    """Resolve each location's aliases to their current versions, with ``set_at`` and ``baseline_mape``.

    Only the latest event per alias is used. If its version has been deleted, the alias is omitted.
    """
    latest_events = aliases.groupBy("location_id", "alias_name").agg(
        *(
            max_by(name, "alias_event_id").alias(name)
            for name in ("model_version", "set_at")
        )
    )
    return latest_events.join(get_baseline_errors(versions), VERSION_KEY)


def champions(aliases: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the current champion of each location that has one."""
    return resolve_current_aliases(_filter_champion_events(aliases), versions).select(
        *VERSION_KEY, "baseline_mape"
    )


def build_alias_overview(
    locations: DataFrame, aliases: DataFrame, versions: DataFrame
) -> DataFrame:
    """Return each location in ``locations`` with its current champion and challenger."""

    def get_alias_value(alias: str, column: str) -> Column:
        return F.max(when(col("alias_name") == alias, col(column)))

    pivoted_aliases = (
        resolve_current_aliases(aliases, versions)
        .groupBy("location_id")
        .agg(
            get_alias_value(CHAMPION, "model_version").alias("champion_version"),
            get_alias_value(CHALLENGER, "model_version").alias("challenger_version"),
            get_alias_value(CHAMPION, "set_at").alias("promoted_at"),
            get_alias_value(CHAMPION, "baseline_mape").alias("baseline_mape"),
        )
    )
    return locations.select("location_id").join(pivoted_aliases, "location_id", "left")


def add_champion_as_of(df: DataFrame, aliases: DataFrame, time_col: str) -> DataFrame:
    """Add ``champion_then``: the champion version as of ``time_col``, whether or not it is still registered."""
    events = _filter_champion_events(aliases).withColumnRenamed(
        "model_version", "champion_then"
    )
    return as_of_join(
        df, events, time_col, "set_at", ["champion_then"], rank_by="alias_event_id"
    )


def add_serving_version(
    df: DataFrame, aliases: DataFrame, versions: DataFrame, time_col: str
) -> DataFrame:
    """Add ``model_version``: the champion as of ``time_col``, or null if there was none or it has been deleted."""
    registered = versions.select(*VERSION_KEY, lit(True).alias("registered"))
    events = _filter_champion_events(aliases).join(registered, VERSION_KEY, "left")
    events = events.withColumn(
        "model_version", when(col("registered"), col("model_version"))
    )
    return as_of_join(
        df, events, time_col, "set_at", ["model_version"], rank_by="alias_event_id"
    )


def add_next_version(
    df: DataFrame, versions: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Add the next ``model_version`` to register. Deleted versions referenced by an alias event are never reused."""
    used_versions = versions.select(*VERSION_KEY).unionByName(
        aliases.select(*VERSION_KEY)
    )
    max_versions = used_versions.groupBy("location_id").agg(
        _max_version_number().alias("highest")
    )
    next_version = version_number(coalesce("highest", lit(0)) + 1).cast("string")
    return (
        df.join(max_versions, "location_id", "left")
        .withColumn("model_version", next_version)
        .drop("highest")
    )


def resolve_run_versions(runs: DataFrame, versions: DataFrame) -> DataFrame:
    """Resolve each run to its highest registered version, falling back to the location's highest, then to null."""
    max_by_run = versions.groupBy(*RUN_KEY).agg(_max_version_number().alias("of_run"))
    max_by_location = versions.groupBy("location_id").agg(
        _max_version_number().alias("overall")
    )
    return (
        runs.select(*RUN_KEY)
        .distinct()
        .join(max_by_run, RUN_KEY, "left")
        .join(max_by_location, "location_id", "left")
        .select(
            *RUN_KEY,
            coalesce("of_run", "overall").cast("string").alias("model_version"),
            col("of_run").isNotNull().alias("matched"),
        )
    )


def select_best_trials(trials: DataFrame) -> DataFrame:
    """Select the trial with the lowest validation error per run, breaking ties by earliest trial."""
    is_scored = col("val_mape").isNotNull()
    runs = (
        trials.select(*RUN_KEY, "trial_id", "trial_no", "val_mape", "params.*")
        .distinct()
        .groupBy(*RUN_KEY)
        .agg(
            count("*").alias("trials"),
            count_if(is_scored).alias("scored_trials"),
            min_by(
                struct("*"), when(is_scored, struct("val_mape", "trial_no", "trial_id"))
            ).alias("best"),
        )
    )
    return runs.select(
        *RUN_KEY,
        "trials",
        "scored_trials",
        "best.trial_no",
        "best.val_mape",
        "best.n_estimators",
        "best.num_leaves",
        nan_to_null(col("best.learning_rate")).alias("learning_rate"),
        "best.min_child_samples",
    )


def build_evaluation_history(
    versions: DataFrame, aliases: DataFrame, trials: DataFrame
) -> DataFrame:
    """Build one record per version with its lineage, holdout errors, tuning result and promotion state."""
    tuning_stats = trials.groupBy(*RUN_KEY).agg(
        count_distinct("trial_id").alias("trials"),
        F.min("val_mape").alias("best_val_mape"),
    )
    promotions = (
        _filter_champion_events(aliases)
        .groupBy(*VERSION_KEY)
        .agg(F.min("set_at").alias("first_promoted_at"))
    )
    current_champions = champions(aliases, versions).select(
        *VERSION_KEY, lit(True).alias("is_champion")
    )
    version_metadata = versions.select(
        *VERSION_KEY,
        "run_id",
        "tags.git_sha",
        "tags.branch",
        "tags.job_run_id",
        *(
            parse_number(col("tags")[name]).alias(name)
            for name in ("holdout_mape", "tso_holdout_mape")
        ),
    )
    return (
        version_metadata.join(tuning_stats, RUN_KEY, "left")
        .join(promotions, VERSION_KEY, "left")
        .join(current_champions, VERSION_KEY, "left")
        .fillna({"trials": 0, "is_champion": False})
    )


def audit_forecast_lineage(
    forecasts: DataFrame, versions: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Report, per forecast day and version, whether it was the champion at issue time, and its training commit."""
    forecast_days = forecasts.groupBy(
        "location_id", "forecast_date", "model_version"
    ).agg(count("*").alias("hours"))
    commits = versions.select(
        *VERSION_KEY, lit(True).alias("registered"), "tags.git_sha"
    )
    return (
        add_champion_as_of(
            forecast_days.withColumn("issued_at", issue_time(col("forecast_date"))),
            aliases,
            "issued_at",
        )
        .join(commits, VERSION_KEY, "left")
        .select(
            *forecast_days.columns,
            "champion_then",
            col("model_version")
            .eqNullSafe(col("champion_then"))
            .alias("used_champion"),
            col("registered").isNotNull().alias("registered"),
            "git_sha",
        )
    )


def compute_feature_usage(models: DataFrame) -> DataFrame:
    """Compute the split count, tree count and share of all splits for each feature that a model splits on."""
    splits_per_tree = (
        models.select(*VERSION_KEY, posexplode("trees").alias("tree_no", "tree"))
        .select(
            *VERSION_KEY,
            "tree_no",
            explode(array_compact("tree.feature")).alias("feature_name"),
        )
        .groupBy(*VERSION_KEY, "feature_name", "tree_no")
        .count()
    )
    return (
        splits_per_tree.groupBy(*VERSION_KEY, "feature_name")
        .agg(F.sum("count").alias("splits"), count("*").alias("trees"))
        .withColumn(
            "split_share",
            col("splits") / F.sum("splits").over(Window.partitionBy(VERSION_KEY)),
        )
    )


def replay_promotions(versions: DataFrame, margins_pct: Sequence[int]) -> DataFrame:
    """Apply the promotion rule to each location's versions in order, once per margin, in exact decimal arithmetic.

    The rule is sequential, but only a version at least as good as all earlier ones can be promoted. One fold per
    location therefore covers just these few candidates, and a window then finds each version's preceding champion.
    """
    mape_tag = col("tags.holdout_mape")
    error = col("error")
    history = versions.select(
        *VERSION_KEY,
        version_number(col("model_version")).alias("number"),
        parse_number(mape_tag).alias("holdout_mape"),
        parse_number(mape_tag, "decimal(34, 18)").alias("error"),
    )
    location_window = Window.partitionBy("location_id").orderBy("number")
    preceding_window = location_window.rowsBetween(Window.unboundedPreceding, -1)
    min_prior_error = col("best_before")
    is_candidate = error.isNotNull() & (
        min_prior_error.isNull() | (error <= greatest(min_prior_error, lit(0)))
    )
    history = history.withColumn("best_before", F.min(error).over(preceding_window))
    candidates = sort_array(collect_list(struct("number", "error"))).alias("records")

    def get_promoted_versions(margin: Column) -> Column:
        def apply_promotion_rule(acc: Column, candidate: Column) -> Column:
            champion_error = try_element_at(acc, lit(-1))["error"]
            is_rejected = candidate["error"] * 100 > champion_error * (
                100 - margin
            ).cast("decimal(3, 0)")
            return when(is_rejected, acc).otherwise(array_append(acc, candidate))

        return aggregate(
            "records",
            F.slice(array_append("records", lit(None)), 1, 0),
            apply_promotion_rule,
        )["number"]

    promotions = (
        history.filter(is_candidate)
        .groupBy("location_id")
        .agg(candidates)
        .withColumn("margin", explode(lit(list(margins_pct))))
        .withColumn("number", explode(get_promoted_versions(col("margin"))))
        .groupBy("location_id", "number")
        .agg(collect_set("margin").alias("margins_won"))
    )
    promotion_history = history.join(promotions, ["location_id", "number"], "left")
    outcomes = []
    for margin in margins_pct:
        is_promoted = min_prior_error.isNull() | array_contains(
            "margins_won", margin
        ).eqNullSafe(True)
        champion = last(
            when(is_promoted, struct("model_version", "holdout_mape")), ignorenulls=True
        ).over(preceding_window)
        outcomes.append(
            struct(
                lit(margin).alias("margin_pct"),
                champion.alias("champion"),
                is_promoted.alias("promoted"),
            )
        )
    return (
        promotion_history.select(
            *VERSION_KEY, "holdout_mape", array(*outcomes).alias("outcomes")
        )
        .select(*VERSION_KEY, "holdout_mape", inline("outcomes"))
        .select(
            "location_id",
            "margin_pct",
            "model_version",
            "holdout_mape",
            col("champion.model_version").alias("champion_before"),
            col("champion.holdout_mape").alias("champion_mape"),
            "promoted",
        )
    )


def _filter_champion_events(aliases: DataFrame) -> DataFrame:
    return aliases.filter(col("alias_name") == CHAMPION)


def _max_version_number() -> Column:
    return F.max(version_number(col("model_version")))
