from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException

from paytally import tables
from paytally.scratch import new_scratch_path, materialize, temporary_stages
from paytally.session import run_concurrently
from paytally.sources import batch_tables
from paytally.sources.warehouse import (
    Append,
    ConcurrentModificationError,
    Replace,
    Warehouse,
)
from tests.support import Stopped, make_fee, total, values


@pytest.fixture
def batch(spark):
    return spark.sql(
        "SELECT * FROM VALUES (7.25, 1, 2), (NULL, 2, 3) AS t(liquido, id_empleado, ctrl_idx)"
    )


def test_keys_are_trimmed_on_read_but_stored_unchanged(office):
    office.put(tables.FEES, make_fee(1, " 7\t", 5))
    assert values(office.books.read(tables.FEES), "identificador") == ["7"]
    assert office.rows(tables.FEES, "identificador") == [" 7\t"]


def test_unwritten_table_is_empty_but_missing_directory_raises(office):
    assert office.rows(tables.CHANGE_LOG) == []
    with pytest.raises(FileNotFoundError):
        Warehouse(office.spark, f"{office.data_dir}/nowhere")


def test_append_resolves_columns_by_name_and_fills_defaults(office, batch):
    office.books.publish(Append(tables.TOTALS, batch))
    assert office.rows(
        tables.TOTALS, "ctrl_idx", "liquido", "pago_trf", "referencia"
    ) == [
        (2, Decimal("7.25"), False, None),
        (3, None, False, None),
    ]
    with pytest.raises(ValueError, match="no column bonus"):
        office.books.publish(Append(tables.TOTALS, batch.selectExpr("*", "1 AS bonus")))


def test_replacing_runs_supersedes_only_their_existing_rows(office, batch):
    office.put(tables.TOTALS, total(1, 8, 1), total(2, 9, 1))
    for _ in range(2):
        office.books.publish(Append(tables.TOTALS, batch, replacing=[2, 3]))
    assert office.rows(tables.TOTALS, "ctrl_idx", "id_empleado") == [
        (1, 8),
        (2, 1),
        (3, 2),
    ]
    office.books.publish(Append(tables.TOTALS, batch.limit(0), replacing=[3, 4]))
    assert office.rows(tables.TOTALS, "ctrl_idx", "id_empleado") == [(1, 8), (2, 1)]
    office.books.compact(tables.TOTALS)
    assert office.rows(tables.TOTALS, "ctrl_idx", "id_empleado") == [(1, 8), (2, 1)]


def test_multi_table_publish_is_atomic(office, batch):
    failing_df = office.spark.range(1).selectExpr(
        "raise_error('disk full') AS identificador"
    )
    with pytest.raises(PySparkException, match="disk full"):
        office.books.publish(
            Append(tables.TOTALS, batch), Replace(tables.FEES, failing_df)
        )
    assert office.rows(tables.TOTALS) == []


def test_concurrent_writes_conflict_only_on_same_table(office, batch):
    stale_warehouse = office.books
    office.books.publish(Append(tables.TOTALS, batch))
    stale_warehouse.publish(Append(tables.FEES, batch.drop("id_empleado")))
    assert stale_warehouse.read(tables.TOTALS).isEmpty()
    with pytest.raises(ConcurrentModificationError, match=tables.TOTALS.name):
        stale_warehouse.publish(Replace(tables.TOTALS, batch.limit(0)))
    assert len(office.rows(tables.TOTALS)) == len(office.rows(tables.FEES)) == 2


def test_temporary_stages_removes_only_files_created_in_scope(spark, batch):
    outer_df = materialize(batch)
    with temporary_stages(spark):
        [inner_df] = run_concurrently(spark, lambda: materialize(batch))
        assert inner_df.count() == 2
    assert not any(Path(urlparse(uri).path).exists() for uri in inner_df.inputFiles())
    assert outer_df.count() == 2


def test_scratch_path_requires_shared_storage_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///work/"}, sparkContext=context
    )
    assert new_scratch_path(session, "stage").startswith("hdfs:///work/paytally")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "stage")


@pytest.fixture(params=["folder", "database"])
def export(request, spark, configure, tmp_path):
    """Return an export table backed by a directory or an embedded in-memory Derby database."""
    jdbc_url = f"jdbc:derby:memory:{tmp_path.name};create=true"
    configure(
        "spark.paytally.location.export",
        str(tmp_path) if request.param == "folder" else jdbc_url,
    )
    return batch_tables.open_table(spark, tables.Table("export", tables.TOTALS.columns))


def test_batch_append_is_idempotent(export, batch):
    assert [export.append(batch_id, batch) for batch_id in ("a", "a", "b")] == [
        True,
        False,
        True,
    ]
    assert (
        values(export.scan(runs=[2], columns=["liquido"])) == [(Decimal("7.25"),)] * 2
    )


def test_interrupted_batch_is_not_visible_and_can_be_retried(
    export, batch, stop_publication, monkeypatch
):
    def raise_stopped(*_):
        raise Stopped

    stop_publication()
    with monkeypatch.context() as patcher, pytest.raises(Stopped):
        patcher.setattr(batch_tables.DatabaseTable, "_receipt", raise_stopped)
        export.append("a", batch)
    assert export.scan().count() == 0
    assert export.append("a", batch)
    assert export.scan().count() == 2
