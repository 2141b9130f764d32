"""Tests for schema validation, scratch tables, CSV I/O and publishing."""

import random
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from starwright.errors import (
    ConfigurationError,
    MissingTable,
    PublishConflict,
    SchemaMismatch,
)
from starwright.session import run_concurrently
from starwright.sources.batches import get_pending_windows
from starwright.sources.csv_files import read_text_csv, write_csv
from starwright.sources.literals import create_literal_df
from starwright.sources.scratch import (
    materialize,
    new_scratch_path,
    release,
    scratch_scope,
)
from starwright.sources.store import Layout, Store
from starwright.sources.tables import ACCOUNTS
from tests.compare import assert_rows_equal, collect_sorted, list_scratch_tables
from tests.faults import stopped_at_commit


@pytest.mark.parametrize(
    ("damage", "message"),
    [
        (lambda df: df.drop("city"), "city should be string but is missing"),
        (
            lambda df: df.withColumn("parent_id", F.lit("7")),
            "parent_id should be bigint but is string",
        ),
        (
            lambda df: df.withColumn("account_id", F.col("parent_id")),
            "null in a required column",
        ),
    ],
)
def test_source_must_match_declared_schema(spark, awkward, damage, message):
    with pytest.raises(SchemaMismatch, match=message):
        ACCOUNTS.check(damage(ACCOUNTS.read(spark, awkward)))


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_scope_releases_only_its_own_tables(spark, awkward):
    unscoped_df = materialize(spark.range(1), "outside")
    accounts_df = ACCOUNTS.read(spark, awkward)
    tables_before = list_scratch_tables(spark)
    with scratch_scope():
        with scratch_scope() as inner_scope:
            step_dfs = run_concurrently(
                spark, lambda size: materialize(spark.range(size), "step"), [2, 3]
            )
            retained_df = inner_scope.keep(step_dfs[0], "kept")
        assert (
            len(list_scratch_tables(spark) - tables_before) == 1
            and retained_df.count() == 2
        )
        release(accounts_df, unscoped_df.select("id"))
    assert (
        list_scratch_tables(spark) == tables_before
        and unscoped_df.count() == 1
        and accounts_df.count() == 40
    )


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_stub_session(master: str) -> SimpleNamespace:
        context = SimpleNamespace(
            master=master, applicationId="app", getCheckpointDir=lambda: None
        )
        return SimpleNamespace(conf={}, sparkContext=context)

    assert new_scratch_path(make_stub_session("local[2]"), "x").startswith("file://")
    with pytest.raises(ConfigurationError):
        new_scratch_path(make_stub_session("yarn"), "x")


def test_csv_round_trip_preserves_strings(spark, output):
    rng = random.Random(6)
    # Generate strings from characters that CSV readers often mishandle.
    texts = [
        "".join(rng.choices('a ",\\\r\n\t#\0é😀\N{BOM}', k=rng.randint(0, 5)))
        for _ in range(3000)
    ]
    texts += [None] * 200 + ["long, " * 100_000]
    rows = [(str(i), text, rng.choice(texts[:-1])) for i, text in enumerate(texts)]
    write_csv(create_literal_df(spark, rows, "n string, a string, b string"), output)
    assert_rows_equal(read_text_csv(spark, output, ["n", "a", "b"]), rows)


@pytest.mark.parametrize(
    ("finished_until", "finished_rows", "sizes"),
    [
        (None, 0, [4, 3, 3]),
        ("3", 4, [3, 3]),
        ("7", 8, [2]),
        ("9", 10, []),
        ("9", 9, [4, 3, 3]),
    ],
    ids=[
        "first run",
        "after a stop",
        "grown source",
        "nothing new",
        "a row slipped in behind",
    ],
)
def test_pending_windows_cover_unprocessed_rows(
    spark, finished_until, finished_rows, sizes
):
    df = spark.range(10)
    windows = get_pending_windows(
        df, "id", 3, {"finished_until": finished_until, "finished_rows": finished_rows}
    )
    assert [window.select(df).count() for window in windows] == sizes
    assert not windows or get_pending_windows(df, "id", 3, windows[-1].progress()) == []


def test_multi_table_publish_is_atomic(spark, output):
    Store(spark, output).publish(first=spark.range(1))
    with stopped_at_commit(1):
        Store(spark, output).publish(first=spark.range(5), second=spark.range(5))
    assert_rows_equal(Store(spark, output).read("first"), [(0,)])
    with pytest.raises(MissingTable):
        Store(spark, output).read("second")


def test_publish_from_stale_store_raises_conflict(spark, output):
    stale_store = Store(spark, output)
    Store(spark, output).publish(numbers=spark.range(1))
    with pytest.raises(PublishConflict):
        stale_store.publish(numbers=spark.range(2))
    assert_rows_equal(Store(spark, output).read("numbers"), [(0,)])


def test_restate_with_no_rows_clears_only_selected_partitions(spark, output):
    days_df = create_literal_df(
        spark, [(date(2024, 1, 5),), (date(2024, 2, 5),), (None,)], "day date"
    )
    store = Store(spark, output)
    layout = Layout.by_month("day")
    with store.commit() as commit:
        commit.replace("days", days_df, layout)
    january_paths = store.paths("days", ["2024-01-01"])
    with store.commit() as commit:
        commit.restate("days", days_df.limit(0), layout, ["2024-02-01", "none"])
    assert store.paths("days") == january_paths and collect_sorted(
        store.read("days")
    ) == [(date(2024, 1, 5),)]
    assert [path.rpartition("/")[2] for path in store.superseded_paths()] == [
        "month=2024-02-01",
        "month=none",
    ]


def test_append_rejects_mismatched_columns(spark, output):
    store = Store(spark, output).publish(numbers=spark.range(1))
    with pytest.raises(
        PublishConflict, match="stored with columns"
    ), store.commit() as commit:
        commit.append("numbers", spark.range(1).toDF("other"))


def test_append_rejects_table_with_amendments(spark, output):
    store = Store(spark, output).publish(numbers=spark.range(1))
    with pytest.raises(
        PublishConflict, match="has amendments"
    ), store.commit() as commit:
        commit.amend("numbers", spark.range(1), ["id"], deleted=F.lit(True))
        commit.append("numbers", spark.range(1))
