from tests.support import assert_same_rows
from tests.warehouses import open_warehouse
from tracklake.plans.repair import repair_into
from tracklake.queries.workspace import CLOCK
from tracklake.sources.tables import read_tables


def test_repair_keeps_or_quarantines_every_row_and_is_idempotent(
    spark, tmp_path, messy, messy_dir
):
    source = read_tables(spark, messy_dir)
    target = open_warehouse(spark, tmp_path / "first")
    repair = repair_into(target, source, CLOCK)
    actions = repair.actions.collect()
    assert {row.action for row in actions} == {"bad_value", "orphan", "merged", "moved"}
    assert repair.breaches.isEmpty()

    play_updates = {
        row.row_id: {"track_id": row.kept_id}
        for row in actions
        if row.action == "moved"
    }
    expected = messy | {
        "play": [row | play_updates.get(row["play_id"], {}) for row in messy["play"]]
    }
    for name in ("album", "track", "play"):
        columns = source[name].columns
        output_dfs = (target.read(name), repair.quarantine[name])
        assert_same_rows(
            [row for df in output_dfs for row in df.select(*columns).collect()],
            [[row.get(column) for column in columns] for row in expected[name]],
        )

    second_repair = repair_into(
        open_warehouse(spark, tmp_path / "second"), target.tables(), CLOCK
    )
    assert second_repair.actions.isEmpty()
