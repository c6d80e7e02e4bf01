"""Tests for lake layers, upserts, text readers and the shared scratch directory."""

from datetime import date
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from cargolake.session import run_concurrently
from cargolake.sources import changelog
from cargolake.sources.changelog import LoggedTable
from cargolake.sources.files import exists, read_json
from cargolake.sources.lake import IncompleteLayerError, Lake, Layer
from cargolake.sources.literals import literal_table
from cargolake.sources.schemas import STAGING_TABLES
from cargolake.sources.scratch import materialize, get_shared_folder, temporary_steps
from cargolake.sources.tables import StagingFolder
from cargolake.sources.text import read_csv, read_json_lines
from cargolake.sources.upsert import UpsertTable, partition_by_key_range
from tests.support.compare import to_sorted_rows
from tests.support.files import SimulatedCrash, list_parquet_files, stop


@pytest.fixture
def layer(spark, tmp_path):
    return Layer(spark, tmp_path / "layer")


def test_declared_schemas_match_sample_files(spark, sample_data):
    folder = StagingFolder(spark, sample_data("sf0.001"))
    for name in STAGING_TABLES:
        assert folder.read(name).dtypes == folder.read_as_found(name).dtypes


def test_write_uses_zstd_and_preserves_schema_for_empty_tables_and_null_partitions(
    spark, layer
):
    df = literal_table(
        spark, "amount decimal(14,2), ano int", [(Decimal("0.10"), None)]
    )
    layer.write("no_year", df, partition_by="ano")
    layer.write("no_rows", df.filter("false"), partition_by="ano")
    assert layer.read("no_year").dtypes == layer.read("no_rows").dtypes == df.dtypes
    (file,) = list_parquet_files(layer.path)
    assert (
        pq.read_metadata(Path(layer.path, file)).row_group(0).column(0).compression
        == "ZSTD"
    )


def test_table_is_missing_after_failed_write(spark, layer):
    layer.write("numbers", spark.range(5))
    with pytest.raises(Exception, match="made to fail"):
        layer.write(
            "numbers",
            spark.range(5).filter("assert_true(id < 3, 'made to fail') IS NULL"),
        )
    assert layer.names() == []
    with pytest.raises(FileNotFoundError):
        layer.read("numbers")


def test_completed_rejects_unfinished_or_failed_build(layer):
    manifest = layer.begin_build()
    with pytest.raises(IncompleteLayerError):
        layer.completed()
    manifest.close(ok=False)
    with pytest.raises(IncompleteLayerError, match="failed its checks"):
        layer.completed()
    assert layer.completed(accept_failed=True).manifest()["verdict"] == "FAILED"


def test_missing_source_column_raises_instead_of_reading_null(spark, staging):
    source = staging(entrega=[{"dt_entrega": "2024-01-01"}])
    file = Path(source, "entrega.parquet")
    pq.write_table(pq.read_table(file).drop_columns("dt_entrega"), file)
    with pytest.raises(ValueError, match="entrega .* lacks dt_entrega"):
        StagingFolder(spark, source).read("entrega")


def test_copy_preserves_source_files_and_overwrites_target(spark, layer, tmp_path):
    target_layer = Layer(spark, tmp_path / "with space")
    for row_count in (5, 3):
        layer.write("numbers", spark.range(row_count))
        target_layer.copy_from(layer, "numbers")
    assert to_sorted_rows(target_layer.read("numbers")) == [(0,), (1,), (2,)]
    assert list_parquet_files(layer.path) <= list_parquet_files(target_layer.path)


@pytest.mark.parametrize("name", ["", "..", "../other", "/"])
def test_write_rejects_path_traversal_in_table_name(spark, layer, name):
    with pytest.raises(ValueError):
        layer.write(name, spark.range(1))


def test_write_does_not_overwrite_unmanaged_directory(spark, layer):
    spark.range(3).write.parquet(layer.location("theirs"))
    with pytest.raises(FileExistsError):
        layer.write("theirs", spark.range(1))
    assert spark.read.parquet(layer.location("theirs")).count() == 3


def test_append_does_not_commit_temporary_files_from_killed_job(spark, layer):
    layer.write("numbers", spark.range(3))
    spark.range(3, 5).write.parquet(
        layer.location("numbers", "_temporary", "0", "task_killed")
    )
    layer.append("numbers", spark.range(3, 5))
    assert to_sorted_rows(layer.read("numbers")) == [(0,), (1,), (2,), (3,), (4,)]


def test_read_json_returns_none_for_truncated_file(spark, tmp_path):
    (tmp_path / "cut.json").write_text('{"verdict": "O')
    assert read_json(spark, str(tmp_path / "cut.json")) is None


def test_register_views_prefixes_layer_name_and_skips_missing_layers(spark, tmp_path):
    lake = Lake(spark, tmp_path.as_uri())
    lake.bronze.write("numbers", spark.range(3))
    lake.gold.write(
        "years", spark.range(2).withColumn("ano", lit(2024)), partition_by="ano"
    )
    assert lake.register_views() == ["bronze_numbers", "gold_years"]
    assert spark.sql("SELECT sum(ano) FROM gold_years").first()[0] == 4048


def test_materialize_writes_to_shared_folder(spark):
    folder = get_shared_folder(spark).removeprefix("file:")
    assert all(folder in file for file in materialize(spark.range(3)).inputFiles())


def test_temporary_steps_cleans_up_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with temporary_steps():
        (temp_df,) = run_concurrently(spark, materialize, [spark.range(3)])
        files = temp_df.inputFiles()
    assert outer_df.count() == 3
    assert files and not any(exists(spark, file) for file in files)


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


class TestUpserts:
    """The table sums amounts by key, so a duplicated or lost batch changes the totals."""

    @pytest.fixture
    def add(self, spark, layer):
        def sum_by_key(df):
            return df.groupBy("key").agg(F.sum("amount").alias("amount"))

        def merge(batch_id, *rows, layout=lambda _: "int(key DIV 10)"):
            table = UpsertTable(layer, "sums", ["key"], layout)
            changes_df = literal_table(spark, "key bigint, amount bigint", rows)
            table.merge(batch_id, changes_df, sum_by_key)
            return table

        return merge

    def test_batch_replay_is_idempotent(self, add):
        add("a", (1, 5))
        add("b", (1, 2), (11, 1))
        table = add("a", (1, 5))
        assert to_sorted_rows(table.read()) == [(1, 7), (11, 1)]
        assert table.applied_batches() == ["a", "b"]

    def test_rewrites_only_affected_partitions(self, add, layer):
        add("a", (1, 5), (11, 1))
        files_before = list_parquet_files(layer.location("sums"))
        add("b", (12, 3))
        unchanged_files = files_before & list_parquet_files(layer.location("sums"))
        assert (
            unchanged_files
            == {file for file in files_before if file.startswith("folder=0/")}
            != set()
        )

    def test_file_count_stays_bounded_with_many_partitions(
        self, add, layer, without_broadcasts
    ):
        table = add("a", *((key, 1) for key in range(200)))
        assert table.read().count() == 200
        assert len(list_parquet_files(layer.location("sums"))) <= 20 + 8

    @pytest.mark.parametrize("spacing", [1, 10**15])
    def test_range_partitioning_handles_dense_and_sparse_keys(
        self, add, layer, spacing
    ):
        keys = [i * spacing for i in range(1000)] + [-(2**62)]
        add(
            "a",
            *((key, 1) for key in keys),
            layout=partition_by_key_range("key", rows_per_folder=250),
        )
        assert 4 <= layer.read("sums").select("folder").distinct().count() <= 6

    def test_initial_partition_layout_is_preserved(self, add):
        add("a", (11, 1))
        table = add("b", (11, 1), layout=lambda _: "int(key DIV 3)")
        assert to_sorted_rows(table.read()) == [(11, 2)]

    @pytest.mark.parametrize("step", ["_begin", "_publish", "commit"])
    def test_batch_is_applied_exactly_once_after_crash(self, add, monkeypatch, step):
        add("a", (1, 5), (11, 1))
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(UpsertTable, step, stop)
            add("b", (1, 2))
        assert to_sorted_rows(add("b", (1, 2)).read()) == [(1, 7), (11, 1)]

    @pytest.mark.parametrize("step", ["_write", "commit"])
    def test_first_batch_is_applied_exactly_once_after_crash(
        self, add, monkeypatch, step
    ):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(UpsertTable, step, stop)
            add("a", (1, 5))
        assert to_sorted_rows(add("a", (1, 5)).read()) == [(1, 5)]

    def test_recovers_rows_lost_during_interrupted_publish(
        self, spark, add, layer, monkeypatch
    ):
        add("a", (1, 5), (2, 1), layout=None)
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(UpsertTable, "_publish", stop)
            add("b", (1, 2))
        layer.write("sums", literal_table(spark, "key bigint, amount bigint", []))
        assert to_sorted_rows(add("c", (3, 1)).read()) == [(1, 7), (2, 1), (3, 1)]


class TestLoggedTables:
    @pytest.fixture
    def sums(self, spark, layer):
        def sum_by_key(df):
            return df.groupBy("key").agg(F.sum("amount").alias("amount"))

        table = LoggedTable(
            layer, "sums", ["key"], sum_by_key, lambda _: "int(key DIV 500)"
        )
        for batch_id, key_count in {"a": 1000, "b": 1, "c": 2}.items():
            assert table.append(
                batch_id, spark.range(key_count).selectExpr("id AS key", "1L AS amount")
            )
        return table

    @staticmethod
    def assert_each_batch_counts_once(table):
        assert not any(table.append(batch_id, table.read()) for batch_id in "abc")
        assert to_sorted_rows(table.read().filter("key < 3")) == [
            (0, 3),
            (1, 2),
            (2, 1),
        ]
        assert table.applied_batches() == ["a", "b", "c"]

    def test_append_writes_only_batch_rows(self, spark, sums, layer):
        files_before = list_parquet_files(layer.path)
        sums.append("d", spark.range(7, 8).selectExpr("id AS key", "1L AS amount"))
        written_files = [
            Path(layer.path, file)
            for file in list_parquet_files(layer.path) ^ files_before
        ]
        assert sum(pq.read_metadata(file).num_rows for file in written_files) == 1

    def test_compaction_preserves_results(self, sums):
        self.assert_each_batch_counts_once(sums)
        assert (sums.compact(), sums.compact(), sums.versions().count()) == (2, 0, 1000)
        self.assert_each_batch_counts_once(sums)

    def test_auto_compacts_when_pending_batches_exceed_limit(self, sums, monkeypatch):
        monkeypatch.setattr(changelog, "MOST_PENDING_BATCHES", 2)
        sums.append("d", sums.read().filter("key = 5"))
        assert sums.compact() == 0
        assert to_sorted_rows(sums.versions().filter("key IN (0, 5)")) == [
            (0, 3),
            (5, 2),
        ]

    @pytest.mark.parametrize("step", ["_begin", "_publish", "commit"])
    def test_next_writer_completes_interrupted_compaction(
        self, sums, monkeypatch, step
    ):
        with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
            patch.setattr(UpsertTable, step, stop)
            sums.compact()
        with pytest.raises(RuntimeError, match="compacted"):
            sums.read()
        sums.compact()
        self.assert_each_batch_counts_once(sums)


class TestTextFeeds:
    @pytest.fixture
    def read(self, spark, tmp_path):
        def parse(reader, text):
            (tmp_path / "feed").write_bytes(text.encode())
            schema = StructType.fromDDL("name string, amount decimal(18,2), day date")
            return to_sorted_rows(reader(spark, tmp_path / "feed", schema))

        return parse

    def test_csv_preserves_text_and_reads_empty_fields_as_null(self, read):
        text = 'name,amount,day\n" a, ""b""\nç ",-0.10,1899-12-30\n"",,\n007,1,\n'
        assert read(read_csv, text) == [
            (' a, "b"\nç ', Decimal("-0.10"), date(1899, 12, 30)),
            ("007", Decimal(1), None),
            (None, None, None),
        ]

    @pytest.mark.parametrize("ending", ["\n", "\r\n"])
    @pytest.mark.parametrize("quote", ["", '"'])
    def test_csv_preserves_quoted_line_breaks_with_lf_or_crlf(
        self, read, ending, quote
    ):
        lines = ["name,amount,'day'", "\"a\r\nb\nc\rd\",1,'2024-01-01'", "z,,''", ""]
        assert read(read_csv, ending.join(lines).replace("'", quote)) == [
            ("a\r\nb\nc\rd", Decimal(1), date(2024, 1, 1)),
            ("z", None, None),
        ]

    def test_csv_rejects_mismatched_header(self, read):
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            read(read_csv, "amount,name,day\n1,2,\n")

    def test_preserves_decimals_beyond_float_precision(self, read):
        text = '{"amount": "9007199254740993.01"}\n{"name": "", "amount": "1.500"}\n'
        assert read(read_json_lines, text) == [
            ("", Decimal("1.50"), None),
            (None, Decimal("9007199254740993.01"), None),
        ]

    # Synthetic invalid values: excess scale, a decimal comma, scientific notation and an overflow.
    @pytest.mark.parametrize("amount", ["1.005", "1,50", "1e-3", "9" * 17])
    def test_invalid_decimal_amount_raises(self, read, amount):
        with pytest.raises(PySparkException, match="amount is not a decimal"):
            read(read_json_lines, f'{{"amount": "{amount}"}}\n')
