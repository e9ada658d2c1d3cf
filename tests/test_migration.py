from decimal import Decimal

from paytally import tables
from paytally.plans import migration
from paytally.sources.database import scan_table
from paytally.sources.warehouse import Warehouse
from tests.support import values


def test_copy_database_seeds_warehouse_from_jdbc_tables(
    spark, tmp_path, configure, monkeypatch
):
    # Use an embedded, in-memory Derby database. Derby uppercases unquoted identifiers.
    jdbc_url = f"jdbc:derby:memory:{tmp_path.name};create=true"
    columns_by_table = {
        "empleados": ["int(id) AS ID_EMPLEADO", "true AS ACTIVO", "1 AS UNDECLARED"],
        "empleados_nomina": ["int(id) + 1 AS ID_EMPLEADO", "'007  ' AS NUM_CUENTA"],
        "t_cheques": ["nullif(id, 3) AS NUM_CHEQUE", "0.1D + 0.2D AS MONTO"],
    }
    for table_name, columns in columns_by_table.items():
        spark.range(20, numPartitions=1).selectExpr(*columns).write.jdbc(
            jdbc_url, table_name
        )
    monkeypatch.setattr(migration, "COPIED_TABLES", (tables.EMPLOYEES, tables.CHEQUES))
    configure("spark.paytally.jdbc.numPartitions", "3")

    assert scan_table(spark, jdbc_url, tables.CHEQUES).rdd.getNumPartitions() == 3
    row_counts_df = migration.copy_database(spark, jdbc_url, str(tmp_path))
    assert values(row_counts_df) == [("empleados", 20), ("t_cheques", 20)]
    warehouse = Warehouse(spark, str(tmp_path))
    assert (
        values(warehouse.read(tables.EMPLOYEES), "num_cuenta") == [None] + ["007"] * 19
    )
    assert set(values(warehouse.read(tables.CHEQUES), "monto", "estado")) == {
        (Decimal("0.3"), "creado")
    }
