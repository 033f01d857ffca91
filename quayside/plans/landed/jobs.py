"""Profile, validate, promote and reconcile the landed rides and members tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quayside.feeds import LANDED_FEEDS, MEMBERS, RIDES, Feed
from quayside.functions.sql import literal
from quayside.functions.types import DECIMAL
from quayside.operators.landed import (
    keys,
    profiles,
    promotion,
    quality,
    reconciliation,
    rule_suggestions,
)
from quayside.operators.loading.delivery import Delivery
from quayside.runtime.frames import union_all
from quayside.runtime.parallel import run_concurrently
from quayside.runtime.staging import stage
from quayside.runtime.storage import Folder, output_folder
from quayside.sinks.tables import StoredTable
from quayside.sources import audit_log
from quayside.sources.inputs import Inputs

RIDE_TYPES = {
    "ride_id": "bigint",
    "member_id": "bigint",
    "pickup_at": "timestamp",
    "dropoff_at": "timestamp",
    "passengers": "bigint",
    "distance_km": DECIMAL,
    "fare": DECIMAL,
    "tip": DECIMAL,
    "prepaid": "boolean",
}
RIDE_MEASURES = ("passengers", "distance_km", "fare", "tip")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every landed column: nulls, blanks, distinct values, lengths and min/max values."""
    return profiles.profile_columns(_landed_value_counts(spark, data_dir))


def column_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each landed column's ten most frequent values to reveal placeholders and skew."""
    return profiles.top_values(_landed_value_counts(spark, data_dir))


def column_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a data type for each landed column from all of its values."""
    return profiles.infer_types(_landed_value_counts(spark, data_dir))


def numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics and quartiles for the numeric ride columns, which landed as strings."""
    return profiles.profile_numeric_columns(
        Inputs(spark, data_dir).landed(RIDES), RIDE_MEASURES
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each landed column's cardinality per load month and overall, without shuffling the values."""
    inputs = Inputs(spark, data_dir)
    return profiles.estimate_cardinality(inputs.landed_tables(), inputs["load_log"])


def key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find minimal, nearly unique column sets in the members table as candidate merge keys."""
    return keys.find_candidate_keys(Inputs(spark, data_dir).landed(MEMBERS))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate landed rides and count the loads each appears in."""
    return keys.find_duplicate_rows(Inputs(spark, data_dir).landed(RIDES))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find member IDs in rides that are missing from members, since bulk loads don't enforce foreign keys."""
    inputs = Inputs(spark, data_dir)
    orphan_keys = keys.find_orphan_keys(
        inputs.landed(RIDES), inputs.landed(MEMBERS), "member_id"
    )
    return orphan_keys.withColumnRenamed("rows_count", "rides_count")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations of every rule in the quality rules table."""
    inputs = Inputs(spark, data_dir)
    return quality.report(inputs["quality_rules"], inputs.landed_tables())


def quality_rule_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest quality rules that nearly all landed rows satisfy, with each rule's current violation count."""
    return rule_suggestions.suggest_rules(Inputs(spark, data_dir).landed_tables())


def quality_quarantine(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Split rides into clean and quarantine tables using the error-severity rules, and return the quarantined rows."""
    inputs = Inputs(spark, data_dir)
    rides = inputs.landed(RIDES)
    rules = quality.get_applicable_rules(
        quality.read_rules(inputs["quality_rules"]), RIDES.name, rides
    )
    valid_df, rejected_df = quality.split(
        rides, [rule for rule in rules if rule.severity == "error"]
    )
    return _store(
        output_folder(spark, out_dir),
        quarantined_rides=rejected_df,
        clean_rides=valid_df,
    )["quarantined_rides"]


def quality_gate(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Promote loads with a row error rate of at most 5 percent to production, and write the rest to held tables."""
    inputs = Inputs(spark, data_dir)
    out = output_folder(spark, out_dir)
    rules = quality.read_rules(inputs["quality_rules"])
    tables = inputs.landed_tables()
    decisions = StoredTable(out / "gate_decisions").overwrite(
        quality.evaluate_quality_gate(tables, rules)
    )
    output_tables = {}
    for name, landed_df in tables.items():
        loads = decisions.where(f"table_name = {literal(name)}")
        output_tables[f"production_{name}"] = quality.filter_by_loads(
            landed_df, loads.where("promoted")
        )
        output_tables[f"held_{name}"] = quality.filter_by_loads(
            landed_df, loads.where("NOT promoted")
        )
    _store(out, **output_tables)
    return decisions


def row_lineage(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Copy rides to the raw layer with lineage columns for the run, source file and load time."""
    inputs = Inputs(spark, data_dir)
    rides_with_lineage = promotion.with_lineage(
        inputs.landed(RIDES), inputs["load_log"], RIDES.name
    )
    return StoredTable(output_folder(spark, out_dir) / "raw_rides").overwrite(
        rides_with_lineage
    )


def typed_promotion(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Cast rides into a typed table, and quarantine rows that fail to cast, recording which columns failed."""
    typed_df, rejected_df = promotion.cast_and_split_rows(
        Inputs(spark, data_dir).landed(RIDES), RIDE_TYPES
    )
    return _store(
        output_folder(spark, out_dir), typed_rides=typed_df, untyped_rides=rejected_df
    )["typed_rides"]


def load_rollback(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Roll back rides loaded by unfinished runs, save them to a side table, and list the files to reload."""
    inputs = Inputs(spark, data_dir)
    out = output_folder(spark, out_dir)
    completion_events = audit_log.events(
        inputs["audit_lines"], ["execution_id"], ["process_complete"]
    )
    table, unfinished_loads = run_concurrently(
        spark,
        (
            lambda: StoredTable(out / "landed_rides").seed(inputs.landed(RIDES)),
            lambda: stage(
                promotion.find_unfinished_loads(
                    inputs["load_log"], completion_events, RIDES.name
                )
            ),
        ),
    )
    promotion.roll_back(
        table, unfinished_loads, side_table=StoredTable(out / "rolled_back_rides")
    )
    StoredTable(out / "files_to_reload").replace(
        unfinished_loads.select("source_file").distinct()
    )
    return table.read()


def landing_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each load's logged row count with its actual landed row count."""
    inputs = Inputs(spark, data_dir)
    return reconciliation.reconcile_load_counts(
        inputs["load_log"], inputs.landed_tables()
    )


def reload_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview which members a reload from the source files would add, remove or change."""
    inputs = Inputs(spark, data_dir)
    existing_members = inputs.landed(MEMBERS).select(*MEMBERS.names)
    return reconciliation.preview_reload(
        existing_members, Delivery(inputs.drop, MEMBERS), "member_id"
    )


def load_content_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the rows of each logged load still match its source file, value by value."""
    inputs = Inputs(spark, data_dir)
    load_log = inputs["load_log"]
    drop = inputs.drop.named_by(load_log.selectExpr("source_file AS file_path"))

    def verify_feed(feed: Feed) -> DataFrame:
        return reconciliation.verify_loads(
            inputs.landed(feed), Delivery(drop, feed), load_log
        )

    return union_all(
        run_concurrently(spark, (partial(verify_feed, feed) for feed in LANDED_FEEDS))
    )


def _landed_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.value_counts(Inputs(spark, data_dir).landed_tables())


def _store(out: Folder, **contents: DataFrame) -> dict[str, DataFrame]:
    """Overwrite several tables concurrently, and return the stored DataFrames by table name."""
    stored_dfs = run_concurrently(
        out.spark,
        (
            partial(StoredTable(out / name).overwrite, df)
            for name, df in contents.items()
        ),
    )
    return dict(zip(contents, stored_dfs))
