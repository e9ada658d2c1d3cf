"""Check that reads prune partitions and that output file counts scale with data volume."""

from pathlib import Path

from paytally import tables, task_sizes
from paytally.operators import details
from paytally.operators.payments import join_run_facts
from paytally.operators.runs import find_live_runs, filter_by_runs
from paytally.plans import payroll, upkeep
from paytally.sources.batch_tables import FolderTable
from paytally.sources.warehouse import Append, Replace
from tests.support import (
    assert_rows,
    cheque,
    parse_date,
    count_files_read,
    live,
    total,
    values,
)


def totals(spark, num_rows: int, run_id_expr: str):
    range_df = spark.range(num_rows, numPartitions=16)
    return range_df.selectExpr(
        f"{run_id_expr} AS ctrl_idx", "xxhash64(id) AS id_empleado"
    )


def test_filter_or_join_on_runs_prunes_partitions(office):
    office.put(tables.RUNS, live(1, "01"), live(2, "02"), live(3, "03"))
    office.put(tables.TOTALS, total(9, 1, 5))
    for first_run_id in (1, 4):
        office.books.publish(
            Append(tables.TOTALS, totals(office.spark, 300, f"id % 3 + {first_run_id}"))
        )
    warehouse = office.books
    assert count_files_read(warehouse.read(tables.TOTALS), "store") == 6
    assert (
        count_files_read(filter_by_runs(warehouse.read(tables.TOTALS), [2, 5]), "store")
        == 2
    )
    second_run_df = find_live_runs(warehouse.read(tables.RUNS), periods="02")
    assert (
        count_files_read(
            join_run_facts(warehouse.read(tables.TOTALS), second_run_df), "store"
        )
        == 1
    )


def test_exported_table_is_pruned_by_run(spark, tmp_path):
    export_table = FolderTable(spark, tables.TOTALS, str(tmp_path / "export"))
    export_table.append("all", totals(spark, 100, "id % 5"))
    assert count_files_read(export_table.scan(runs=[3]), "export") == 1


def test_read_prunes_by_month_and_skips_replaced_partition(office):
    dates_df = office.spark.range(90).selectExpr(
        "DATE '2024-01-01' + int(id) AS fec_cheque"
    )
    office.put(tables.CHEQUES, cheque(1, fec_cheque="2024-02-29"), cheque(2))
    office.books.publish(Append(tables.CHEQUES, dates_df))
    february = tables.CHEQUES.slicing.between(
        parse_date("2024-02-03"), parse_date("2024-02-04")
    )
    assert count_files_read(office.books.read(tables.CHEQUES, february), "store") == 1
    assert office.books.read(tables.CHEQUES, february).count() == 30

    office.spoil("t_cheques/*/slice=202402")
    office.books.publish(Append(tables.CHEQUES, dates_df.limit(0), replacing=[202402]))
    assert len(office.rows(tables.CHEQUES)) == 90 - 29 + 1
    assert office.books.read(tables.CHEQUES, february).inputFiles() == []


def test_small_partitions_get_one_file_and_skewed_partition_is_split(office, configure):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    configure("spark.sql.shuffle.partitions", "200")
    skewed_df = totals(office.spark, 100_000, "IF(id % 100 < 10, id % 10, -7)")
    office.books.publish(Append(tables.TOTALS, skewed_df))
    assert [len(office.files(f"*/*/ctrl_idx={run_id}")) for run_id in range(10)] == [
        1
    ] * 10
    assert 4 <= len(office.files("*/*/ctrl_idx=-7")) <= 16
    assert office.books.read(tables.TOTALS, [-7]).count() == 90_000


def test_small_partitions_are_written_in_parallel_to_one_file_each(office, configure):
    configure("spark.sql.adaptive.coalescePartitions.minPartitionNum", "4")
    office.books.publish(Append(tables.TOTALS, totals(office.spark, 20_000, "id % 12")))
    files = office.files("*/*/ctrl_idx=*")
    task_ids = {path.name.split("-")[1] for path in files}
    assert len(files) == 12 and len(task_ids) > 1


def test_compaction_partitions_seed_rows_then_merges_only_fragmented_partitions(office):
    def compact():
        return office.run(
            upkeep.compact_tables, names=["empleados_totales", "nomina_idx"]
        )

    office.put(tables.RUNS, live(1))
    office.put(tables.TOTALS, total(1, 1, 5), total(2, 1, 5), total(2, 2, 5))
    compact()
    # Deliberately corrupt the seed table to verify that it is not read after compaction.
    Path(office.data_dir, "empleados_totales.parquet").write_bytes(b"spoilt")
    office.books.publish(Append(tables.TOTALS, totals(office.spark, 4, "id % 2 + 2")))
    expected_partitions = [
        f"empleados_totales {entry}" for entry in ("1 1", "2 4", "3 2")
    ]
    assert_rows(compact(), *expected_partitions, "nomina_idx - 1")
    assert len(office.books.read(tables.TOTALS).inputFiles()) == 3
    assert [len(office.files(f"*/*/ctrl_idx={run_id}")) for run_id in (1, 2, 3)] == [
        1,
        3,
        1,
    ]
    files_before = office.files()
    compact()
    assert office.files() == files_before


def test_compaction_splits_large_run_from_single_seed_file(
    office, configure, monkeypatch
):
    monkeypatch.setattr(task_sizes, "BYTES_PER_TASK", 100_000)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    configure("parquet.block.size", "20000")
    seed_df = tables.TOTALS.conform(totals(office.spark, 100_000, "7")).coalesce(1)
    seed_df.write.parquet(f"{office.data_dir}/empleados_totales.parquet")
    summary_df = office.run(upkeep.compact_tables, names=["empleados_totales"])
    assert_rows(summary_df, "empleados_totales 7 100000")
    assert len(office.files("*/*/ctrl_idx=7")) >= 4


def test_selected_partitions_migrate_from_seed_table_once_without_data_loss(office):
    office.put(tables.TOTALS, total(1, 1, 5), total(2, 1, 5), total(3, 1, 5))
    office.books.publish(Append(tables.TOTALS, totals(office.spark, 1, "2")))
    office.books.publish(*office.books.partition(tables.TOTALS, [2, 3, 4]))
    assert office.books.partition(tables.TOTALS, [2, 4]) == []
    assert office.rows(tables.TOTALS, "ctrl_idx") == [1, 2, 2, 3]
    assert len(office.books.read(tables.TOTALS, [2, 4]).inputFiles()) == 1


def test_detail_lines_are_shuffled_once_and_written_to_both_tables_in_one_pass(
    office, configure, written, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.optimizer.dynamicPartitionPruning.enabled", "false")
    monkeypatch.setattr(details, "LINES_PER_FILE", 1_000)
    monkeypatch.setattr(details, "LINES_DEALT_TOGETHER", 10)
    # Skewed input: run 0 has most lines and employee 0 has half. Employee 49 has no totals.
    lines_df = office.spark.range(4_000, numPartitions=5).selectExpr(
        "id AS fila",
        "IF(id % 40 < 4, id % 40, 0) AS ctrl_idx",
        "IF(id < 2000, 0, id % 50) AS id_empleado",
        "1 AS valor",
        "2 AS valor1",
    )
    keys_df = lines_df.filter("id_empleado < 49").selectExpr(
        "ctrl_idx", "id_empleado", "100 * ctrl_idx + id_empleado AS key_quincena"
    )
    office.books.publish(
        Replace(tables.DETAIL, lines_df), Replace(tables.TOTALS, keys_df.distinct())
    )
    loaded_df = office.run(payroll.load_details)

    [combined_df] = (df for df in written if "table" in df.columns)
    plan = combined_df._jdf.queryExecution().executedPlan().toString()
    assert plan[: plan.index("FileScan")].count("Exchange") == 1
    assert [
        ",valor#" in line for line in plan.splitlines() if "FileScan" in line
    ].count(True) == 1
    has_expected_key = "key_quincena <=> 100 * ctrl_idx + nullif(id_empleado, 49)"
    sums_df = loaded_df.filter(has_expected_key).groupBy("side").sum("valor")
    assert values(sums_df) == [("deduction", 8_000), ("earning", 4_000)]
    for table in (tables.EARNINGS, tables.DEDUCTIONS):
        files = [
            office.files(f"*/*/table={table.name}/ctrl_idx={run_id}")
            for run_id in range(4)
        ]
        assert list(map(len, files)) == [4, 1, 1, 1]
