"""What a small batch writes into a large stored table, and compacting the result."""

from decimal import Decimal
from functools import partial

import pytest

from starwright.operators.incremental import TouchedKeys, compact
from starwright.plans.loads.accounts import load_account_dimension
from starwright.plans.loads.ledger import close_monthly_books
from starwright.plans.loads.lines import publish_validated_loads
from starwright.plans.loads.revisions import (
    refresh_monthly_summary,
    upsert_invoice_headers,
)
from starwright.session import run_concurrently
from starwright.sources.literals import create_literal_df
from starwright.sources.store import Store
from starwright.streaming.dimensions import stream_build_history, stream_latest_version
from starwright.streaming.facts import stream_stock_balance
from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    collect_sorted,
    count_stored_rows,
)
from tests.warehouses import day, write_warehouse

MEMBERS, CHANGES = 6000, 30


def make_member_states(members: range, revision: int) -> list[dict]:
    """One new state per member, with the columns of all feeds at once."""
    return [
        {
            **dict.fromkeys(
                ["invoice_id", "account_id", "product_id", "user_id"], member
            ),
            **dict.fromkeys(
                ["change_id", "count_id", "event_id"], revision * MEMBERS + member
            ),
            **dict.fromkeys(
                ["loaded_at", "issued_at", "changed_at", "counted_at", "ts"],
                day(revision),
            ),
            **dict.fromkeys(["segment", "event_type"], str(revision)),
            **{
                "revision": revision,
                "on_hand": revision,
                "total": Decimal(member // revision),
            },
            **{"op": "U", "depot_code": "D"},
        }
        for member in members
    ]


def test_scattered_changes_write_a_small_multiple_of_their_number(spark, tmp_path):
    feeds = ["invoices", "account_log", "stock_counts", "events"]
    first = make_member_states(range(MEMBERS), 1)
    changes = make_member_states(range(MEMBERS - 1, 0, -MEMBERS // CHANGES), 2)
    before = write_warehouse(tmp_path / "before", **dict.fromkeys(feeds, first))
    after = write_warehouse(tmp_path / "after", **dict.fromkeys(feeds, first + changes))

    def change(job) -> None:
        output = str(tmp_path / job.__name__)
        run = job if job.__name__.startswith("stream") else partial(job, batches=1)
        run(spark, before, output)
        rows_before = count_stored_rows([output])
        assert_matches_sql(run(spark, after, output), job, after)
        assert (
            CHANGES <= count_stored_rows([output]) - rows_before <= 4 * CHANGES
        ), job.__name__

        assert compact(Store(spark, output))
        assert_matches_sql(run(spark, after, output), job, after)

    loads = [
        upsert_invoice_headers,
        refresh_monthly_summary,
        load_account_dimension,
        close_monthly_books,
    ]
    run_concurrently(
        spark,
        change,
        [stream_latest_version, stream_build_history, stream_stock_balance, *loads],
    )


@pytest.mark.parametrize("batch_size", [3, 5000])
def test_amendments_replace_and_delete_rows_until_they_are_folded_in(
    spark, output, batch_size
):
    def rows(*values: tuple):
        return create_literal_df(spark, values, "id bigint, part int, value string")

    store = Store(spark, output).publish(
        t=rows((1, None, "a"), (1, 2, "b"), (2, 1, "c"), (-7, 1, "d"))
    )
    for content in ([(1, None, "x"), (2, 1, "c")], [(1, None, "x"), (1, 2, "y")]):
        with store.commit() as commit:
            keys = TouchedKeys.of(commit, spark.range(batch_size), "id")
            keys.exchange("t", keys.read("t"), rows(*content), ["id", "part"])
        assert_rows_equal(store.read("t"), [*content, (-7, 1, "d")])
    assert count_stored_rows([output]) == 4 + 2 + 2

    amended = collect_sorted(store.read("t"))
    scattered = store.paths("t")
    assert compact(store) == ["t"] and store.superseded_paths() == sorted(scattered)
    assert_rows_equal(spark.read.parquet(*store.paths("t")), amended)


def test_one_more_load_writes_only_itself_and_the_held_ones(spark, tmp_path, output):
    def publish(name: str, sizes: dict[int, int]) -> int:
        lines = [
            {
                "line_id": number * 1000 + n,
                "invoice_id": 1,
                "product_id": 1 + (number == 2),
                "amount": Decimal(1),
            }
            | dict.fromkeys(["sold_at", "loaded_at"], day(number))
            for number, size in sizes.items()
            for n in range(size)
        ]
        source = write_warehouse(
            tmp_path / name, invoice_lines=lines, products=[{"product_id": 1}]
        )
        assert_matches_sql(
            publish_validated_loads(spark, source, output),
            publish_validated_loads,
            source,
        )
        assert Store(spark, output).read("fact_line").count() == len(lines) - sizes[2]
        return count_stored_rows(
            f"{output}/{table}" for table in ("fact_line", "quarantine", "held")
        )

    assert publish("first", {1: 500, 2: 7, 3: 500}) == 1007
    assert publish("new", {1: 500, 2: 7, 3: 500, 4: 20}) == 1007 + 27
    assert publish("grown", {1: 500, 2: 7, 3: 500, 4: 25}) == 1007 + 27 + 32
