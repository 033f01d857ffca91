"""Tests for the jobs that process landed tables."""

import random
from itertools import combinations

import pytest

from quayside import StoredTable
from quayside.feeds import MEMBERS, RIDES
from quayside.operators.landed import keys, quality
from quayside.plans.expected_sql import expected_sql
from quayside.plans.landed import jobs
from tests.support import plain_loads
from tests.support.building import create_df, write_tables
from tests.support.compare import assert_rows_equal, collect_rows, query_duckdb
from tests.support.plain_site import site_of

EXACT_MATCH_JOBS = [
    jobs.column_profile,
    jobs.column_top_values,
    jobs.column_type_inference,
    jobs.numeric_profile,
    jobs.duplicate_rows,
    jobs.orphan_references,
    jobs.quality_report,
    jobs.quality_quarantine,
    jobs.quality_gate,
    jobs.row_lineage,
    jobs.typed_promotion,
    jobs.load_rollback,
    jobs.landing_reconcile,
]


def read_output_table(out, name):
    return StoredTable(out / name).read()


def read_landed_rides(data_dir):
    return query_duckdb("FROM landed_rides", data_dir)


@pytest.mark.parametrize("job", EXACT_MATCH_JOBS)
def test_job_matches_reference_sql(spark, either_dir, job):
    assert_rows_equal(
        job(spark, either_dir),
        query_duckdb(expected_sql("landed", job.__name__), either_dir),
    )


@pytest.mark.parametrize("job", [jobs.reload_diff, jobs.load_content_verify])
def test_file_comparison_job_matches_reference(spark, awkward_dir, job):
    assert_rows_equal(
        job(spark, awkward_dir),
        getattr(plain_loads, job.__name__)(site_of(awkward_dir)),
    )


def test_columns_and_rules_are_reported_for_empty_tables(spark, tmp_path):
    rule = {
        "rule_id": 1,
        "table_name": "rides",
        "column_name": "fare",
        "kind": "unique",
        "severity": "warn",
    }
    data_dir = write_tables(tmp_path, quality_rules=[rule])
    columns = [(feed.name, name) for feed in (RIDES, MEMBERS) for name in feed.names]
    assert_rows_equal(
        jobs.column_profile(spark, data_dir),
        [(*column, 0, 0, 0, 0, *[None] * 4) for column in columns],
    )
    assert_rows_equal(
        jobs.numeric_profile(spark, data_dir),
        [(name, 0, 0, *[None] * 7) for name in jobs.RIDE_MEASURES],
    )
    assert_rows_equal(
        jobs.quality_report(spark, data_dir), [(*rule.values(), 0, 0, "passed")]
    )
    assert_rows_equal(jobs.key_discovery(spark, data_dir), [])


def test_like_rule_with_many_wildcards_avoids_backtracking(spark):
    rule = quality.Rule(
        1, "members", "email", "like", "warn", like_pattern="%@" * 12 + "%x_"
    )
    emails_df = create_df(
        spark, "email string", zip(["@" * 255, "@" * 12 + "xxy", "@" * 11 + "xy"])
    )
    assert [
        violated for (violated,) in emails_df.selectExpr(rule.violation()).collect()
    ] == [True, False, True]


def test_clean_and_quarantined_rides_reconcile_with_landed_rides(
    spark, awkward_dir, out
):
    quarantined_df = jobs.quality_quarantine(spark, awkward_dir, out.path)
    assert_rows_equal(
        read_output_table(out, "clean_rides").union(
            quarantined_df.drop("failed_rules")
        ),
        read_landed_rides(awkward_dir),
    )


def test_quality_gate_promotes_or_holds_entire_loads(spark, awkward_dir, out):
    decisions_df = jobs.quality_gate(spark, awkward_dir, out.path).where(
        "table_name = 'rides' AND promoted"
    )
    promoted_ids = {row.load_id for row in decisions_df.collect()}
    assert promoted_ids
    assert_rows_equal(
        read_output_table(out, "production_rides"),
        [row for row in read_landed_rides(awkward_dir) if row[0] in promoted_ids],
    )
    assert_rows_equal(
        read_output_table(out, "held_rides"),
        [row for row in read_landed_rides(awkward_dir) if row[0] not in promoted_ids],
    )


def test_rows_that_fail_casting_are_saved_with_failed_columns(spark, tmp_path, out):
    rides = [{"ride_id": " 1"}, {"ride_id": "2.0", "fare": "", "tip": "1"}]
    typed_df = jobs.typed_promotion(
        spark, write_tables(tmp_path / "data", landed_rides=rides), out.path
    )
    assert_rows_equal(typed_df.select("ride_id"), [(1,)])
    assert_rows_equal(
        read_output_table(out, "untyped_rides").select("ride_id", "failed_columns"),
        [("2.0", ["ride_id", "fare"])],
    )


def test_copy_to_raw_layer_is_idempotent(spark, awkward_dir, out):
    counts = [jobs.row_lineage(spark, awkward_dir, out.path).count() for _ in range(2)]
    assert counts == [len(read_landed_rides(awkward_dir))] * 2


def test_repeated_rollback_archives_removed_rows_once(spark, awkward_dir, out):
    for _ in range(2):
        remaining_df = jobs.load_rollback(spark, awkward_dir, out.path)
        assert_rows_equal(
            remaining_df.union(read_output_table(out, "rolled_back_rides")),
            read_landed_rides(awkward_dir),
        )
    assert ("/in/rides/ragged.csv",) in collect_rows(
        read_output_table(out, "files_to_reload")
    )


def test_estimated_cardinalities_are_within_five_percent(spark, either_dir):
    exact_counts_sql = f"""
        SELECT table_name, column_name, period, count(value), count(DISTINCT value)
        FROM ({expected_sql("landed", "typed_cells")}) LEFT JOIN load_log USING (table_name, load_id),
            unnest([coalesce(strftime(load_timestamp, '%Y-%m'), 'unknown'), 'all']) AS periods(period)
        GROUP BY ALL
    """
    actual = sorted(collect_rows(jobs.approx_column_cardinality(spark, either_dir)))
    expected = sorted(query_duckdb(exact_counts_sql, either_dir))
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    for (*_, estimate), (*_, distinct_count) in zip(actual, expected):
        assert abs(estimate - distinct_count) <= 0.05 * distinct_count


def expected_approximate_keys(rows, columns):
    distinct_rows, candidates = set(rows), []
    for key_size in (1, 2, 3):
        for indices in combinations(range(len(columns)), key_size):
            count = len({tuple(row[i] for i in indices) for row in distinct_rows})
            if count * 100 >= len(distinct_rows) * 98 and not any(
                set(key) <= set(indices) for key, _ in candidates
            ):
                candidates.append((indices, count))
    return [
        (",".join(columns[i] for i in key), len(key), count, len(distinct_rows))
        for key, count in candidates
    ]


def test_approximate_member_keys_match_exhaustive_search(spark, sample_dir):
    expected = expected_approximate_keys(
        plain_loads.get_landed_rows(site_of(sample_dir), "members"), MEMBERS.names
    )
    assert expected
    assert_rows_equal(jobs.key_discovery(spark, sample_dir), expected)


def test_approximate_keys_treat_null_as_value_and_ignore_duplicate_rows(spark):
    rng = random.Random(2)
    blanks = [None, "", " "]
    rows = [
        (str(n), blanks[n % 3], str(n % 5), str(n % 7), str(n // 3), rng.choice("ab"))
        for n in range(100)
    ]
    rows[0] = ("1", *rows[0][1:])
    landed_df = create_df(
        spark,
        "a string, b string, c string, d string, e string, f string",
        rows + rows[:30],
    )
    assert_rows_equal(
        keys.find_candidate_keys(landed_df), expected_approximate_keys(rows, "abcdef")
    )


def test_suggested_rules_match_valid_rows_and_flag_invalid_rows(spark, tmp_path):
    valid_rows = [
        {
            "ride_id": str(n),
            "office_code": f"OF-{n % 90:03}",
            "payment_type": ["card", "cash"][n % 2],
            "fare": f"{n % 20}.50",
        }
        for n in range(400)
    ]
    invalid_row = {
        "ride_id": "x",
        "office_code": "N/A",
        "payment_type": "CARD",
        "fare": "-900",
        "remark": "rare",
    }
    suggestions_df = jobs.quality_rule_suggestion(
        spark, write_tables(tmp_path, landed_rides=[*valid_rows, invalid_row, {}])
    )
    rules = {(rule.column_name, rule.kind): rule for rule in suggestions_df.collect()}

    assert len({rule.rule_id for rule in rules.values()}) == len(rules)
    assert rules["ride_id", "type"].data_type == "bigint"
    assert rules["office_code", "like"].like_pattern == "OF-___"
    assert rules["payment_type", "allowed"].allowed_values == ["card", "cash"]
    assert (rules["fare", "range"].min_value, rules["ride_id", "range"].max_value) == (
        0,
        None,
    )
    violated_rules = [
        ("ride_id", "required"),
        ("ride_id", "type"),
        ("office_code", "like"),
        ("fare", "range"),
    ]
    assert [rules[key].violations for key in violated_rules] == [1] * 4
    assert ("ride_id", "unique") in rules
    assert (
        not {("remark", "required"), ("fare", "unique"), ("office_code", "allowed")}
        & rules.keys()
    )


@pytest.mark.parametrize("job", [jobs.quality_report, jobs.quality_quarantine])
def test_evaluates_large_rule_sets(spark, tmp_path, job):
    kinds = ["required", "unique", "type", "range", "allowed", "like", "unknown"]
    rules = [
        {
            "rule_id": i,
            "table_name": "rides",
            "column_name": "fare",
            "kind": kinds[i % 7],
        }
        | {
            "severity": "error",
            "data_type": ["bigint", "varchar(2)", None][i % 3],
            "min_value": i % 9,
        }
        | {
            "allowed_values": [[], None, [str(i % 5), None]][i % 3],
            "like_pattern": f"{i % 4}%",
        }
        for i in range(10_001)
    ]
    rides = [{"fare": fare} for fare in ("1", "1", "3.5", "x", " ", None)]
    data_dir = write_tables(tmp_path, quality_rules=rules, landed_rides=rides)
    assert_rows_equal(
        job(spark, data_dir),
        query_duckdb(expected_sql("landed", job.__name__), data_dir),
    )
