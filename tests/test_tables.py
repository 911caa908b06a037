import pytest

from tests.support import rows, stop_at_publish
from tillcast.sources.tables import KeyedTable, Table


@pytest.fixture
def make(spark):
    return lambda *records: spark.createDataFrame(
        list(records), "month int, value string"
    ).coalesce(1)


def test_replace_preserves_snapshot_for_existing_readers(spark, tmp_path, make):
    snapshot = (
        Table(spark, str(tmp_path)).replace(make((1, "a")), source="first").read()
    )
    Table(spark, str(tmp_path)).replace(make((2, "b")), step=2)
    reopened = Table(spark, str(tmp_path))
    assert (rows(snapshot), rows(reopened.read())) == ([(1, "a")], [(2, "b")])
    assert reopened.notes == {"source": "first", "step": 2}


def test_incremental_read_returns_rows_appended_after_version(spark, tmp_path, make):
    table = Table(spark, str(tmp_path)).append(make((1, "a"))).append(make((2, "b")))
    assert [rows(table.read(after_version=n)) for n in range(3)] == [
        [(1, "a"), (2, "b")],
        [(2, "b")],
        [],
    ]


def test_replace_partitions_does_not_rewrite_other_partitions(spark, tmp_path, make):
    Table(spark, str(tmp_path), partition_by="month").replace(
        make((1, "a"), (2, "b"), (3, "c"))
    )
    table = Table(spark, str(tmp_path)).replace_partitions(make((2, "new")), [2, 3])
    assert rows(table.read()) == [(1, "a"), (2, "new")]
    assert len(list(tmp_path.glob("*/month=1"))) == 1


def test_uncommitted_write_is_not_visible(spark, tmp_path, make):
    path = f"{tmp_path}/totals"
    Table(spark, path).append(make((1, "a")))
    with stop_at_publish("totals"):
        Table(spark, path).append(make((2, "lost")))
    assert rows(Table(spark, path).append(make((3, "c"))).read()) == [
        (1, "a"),
        (3, "c"),
    ]


def test_concurrent_writer_cannot_overwrite_version(spark, tmp_path, make):
    first_writer = Table(spark, str(tmp_path))
    second_writer = Table(spark, str(tmp_path))
    first_writer.replace(make((1, "a")))
    with pytest.raises(FileExistsError):
        second_writer.replace(make((2, "b")))


def test_read_before_first_commit_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Table(spark, str(tmp_path)).read()


def test_upserts_keep_latest_row_per_key_across_compaction(spark, tmp_path, make):
    table = KeyedTable(spark, str(tmp_path), ["month"], max_folders=2)
    expected = {}
    for changes in ({1: "a", 2: "b"}, {2: None}, {3: "c", 1: "d"}, {1: "e"}):
        expected.update(changes)
        assert rows(table.append(make(*changes.items())).read()) == sorted(
            expected.items()
        )
        assert len(table.folders) <= 2
