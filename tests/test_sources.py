import os
import uuid
from decimal import Decimal
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.rows import make_df, make_tables, values
from tillbridge.sources.output import OutputFolder, Table
from tillbridge.sources.tables import DatabaseTable, JdbcTables, ParquetTables
from tillbridge.sources.workspace import materialize, scratch_space, shared_folder

NUMBERS_TABLE = Table("numbers", "id BIGINT", key="id")
LATEST_TABLE = Table("latest", "id BIGINT", replace=True)


def test_commits_append_to_or_overwrite_table(spark, out):
    assert out.read(NUMBERS_TABLE).dtypes == [("id", "bigint")]
    for start_id in (0, 10):
        out.write_all(
            {
                NUMBERS_TABLE: spark.range(start_id, start_id + 2),
                LATEST_TABLE: spark.range(start_id, start_id + 2),
            }
        )
    assert values(out.read(NUMBERS_TABLE), "id") == [0, 1, 10, 11]
    assert (
        values(out.read(LATEST_TABLE), "id")
        == values(out.read_last(NUMBERS_TABLE), "id")
        == [10, 11]
    )


def test_failed_write_preserves_committed_data(spark, out):
    out.write(LATEST_TABLE, spark.range(2))
    failing_df = spark.range(4).select(
        F.when(F.col("id") < 3, F.col("id"))
        .otherwise(F.raise_error("lost"))
        .alias("id")
    )
    with pytest.raises(Exception, match="lost"):
        out.write_all({LATEST_TABLE: spark.range(5), NUMBERS_TABLE: failing_df})
    assert values(out.read(LATEST_TABLE), "id") == [0, 1]
    assert not out.has(NUMBERS_TABLE)


def test_compaction_merges_recent_small_parts_and_preserves_rows_and_last_commit(
    spark, tmp_path
):
    out = OutputFolder(spark, tmp_path / "a, b", max_parts=2)
    out.write(NUMBERS_TABLE, spark.range(-20_000, 0))
    (large_part_path,), part_counts = out.paths(NUMBERS_TABLE), []
    for row_id in range(6):
        out.write(NUMBERS_TABLE, spark.range(row_id, row_id + 1, 1, 1))
        out.consolidate(NUMBERS_TABLE)
        part_counts.append(len(out.paths(NUMBERS_TABLE)))
        assert values(out.read_last(NUMBERS_TABLE), "id") == [row_id]
    assert (
        part_counts == [2, 3, 3, 3, 3, 3]
        and out.paths(NUMBERS_TABLE)[0] == large_part_path
    )
    assert values(out.read(NUMBERS_TABLE), "id") == list(range(-20_000, 6))
    assert len(os.listdir(f"{out.root}/numbers")) == 11


def test_scratch_space_uses_shared_folder_and_cleans_up_only_its_own_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "tillbridge.sources.workspace.shared_folder", lambda _: str(tmp_path)
    )
    retained_df = materialize(spark.range(3))
    with scratch_space(spark):
        assert all(
            str(tmp_path) in file for file in materialize(spark.range(3)).inputFiles()
        )
        assert len(os.listdir(tmp_path / "tillbridge")) == 2
    assert len(os.listdir(tmp_path / "tillbridge")) == 1
    assert retained_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        shared_folder(make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"}))
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_cluster_session({}))


def test_parquet_tables_resolve_mapped_names_and_validate_schemas(spark, tmp_path):
    make_tables(spark, tmp_path, categories=[(4, "Food", 1, 301)])
    make_df(spark, "category_id INT, name STRING, active INT").write.parquet(
        str(tmp_path / "old")
    )
    ParquetTables(spark, tmp_path).check("categories")
    with pytest.raises(
        ValueError,
        match="category_id should be bigint but is int; remote_id .* is missing",
    ):
        ParquetTables(spark, tmp_path, {"categories": "old"}).check("categories")
    with pytest.raises(ValueError, match="unknown table 'groups'"):
        ParquetTables(spark, tmp_path, {"groups": "old"})


def test_jdbc_tables_rename_and_cast_columns_and_push_down_filters(
    spark, tmp_path, capsys
):
    # Use Spark's bundled Derby as an embedded in-memory database, so no server is needed.
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    url = f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    source_df = make_df(
        spark,
        "ITEM INT, SHOP STRING, QTY DECIMAL(9,1)",
        [(1, "01", 2.5), (2, "o'1", 3), (3, "02", None)],
    )
    source_df.coalesce(1).write.option(
        "createTableColumnTypes", "SHOP VARCHAR(8)"
    ).jdbc(url, "LEVELS")
    partition_options = {
        "partitionColumn": "ITEM",
        "lowerBound": 1,
        "upperBound": 4,
        "numPartitions": 3,
    }
    table_mappings = {
        "store_stock": DatabaseTable(
            "LEVELS",
            {"sku": "ITEM", "store": "SHOP", "stock": "QTY"},
            partition_options,
        ),
        "product_lines": DatabaseTable(
            "LEVELS", {"line_code": "SHOP", "category_id": None}
        ),
        "exchange_rates": DatabaseTable(
            "LEVELS", {"rate_date": None, "official": "SHOP", "parallel": "QTY"}
        ),
    }
    tables = JdbcTables(spark, url, table_mappings)

    tables.check("store_stock")
    tables.check("product_lines")
    with pytest.raises(ValueError, match="table exchange_rates.*official"):
        tables.check("exchange_rates")
    assert values(tables.read("store_stock")) == [
        ("1", "01", Decimal("2.5")),
        ("2", "o'1", 3),
        ("3", "02", None),
    ]
    assert values(tables.read("store_stock", {"stock": None}), "sku") == ["3"]
    assert values(tables.read("product_lines", {"line_code": "02"})) == [("02", None)]
    filtered_df = tables.read("store_stock", {"store": "o'1"})
    assert values(filtered_df, "sku") == ["2"]
    filtered_df.explain("formatted")
    assert "EqualTo(SHOP,o'1)" in capsys.readouterr().out
    with pytest.raises(ValueError, match="no database table"):
        tables.read("products")
