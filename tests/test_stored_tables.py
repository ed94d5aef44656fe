"""Tables stored as a log of changes: small writes, nothing lost when a write breaks off or two meet."""

import os

import pytest

from hirelens.plans import merges
from hirelens.sources import stored


def files(table):
    return {os.path.join(folder, name): os.path.getsize(os.path.join(folder, name))
            for folder, _, names in os.walk(table) for name in names if name.endswith((".parquet", ".json"))}


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def numbered(spark, start, end, value):
    return spark.range(start, end).selectExpr("id", f"'{value}' as value")


NEWEST = stored.newest_rows(["id"])


def test_a_small_batch_writes_little_and_changes_no_file(spark, tmp_path):
    table = str(tmp_path / "table")
    stored.replace_rows(spark, table, numbered(spark, 0, 100_000, "old"), ["id"])
    before = files(table)
    stored.replace_rows(spark, table, numbered(spark, 5, 8, "new"), ["id"])
    after = files(table)
    assert before.items() <= after.items()
    assert sum(after.values()) - sum(before.values()) < sum(before.values()) / 20
    current = stored.read_stored(spark, table, NEWEST)
    assert current.count() == 100_000
    assert rows(current.where("value = 'new'")) == [(5, "new"), (6, "new"), (7, "new")]


def test_many_batches_leave_few_folders(spark, tmp_path):
    table, want = str(tmp_path / "table"), {}
    for i in range(12):
        batch = [(k, f"v{i}") for k in range(i, i + 4)] + [(None, f"v{i}")]
        want.update(batch)
        stored.replace_rows(spark, table, spark.createDataFrame(batch, "id long, value string"), ["id"])
    assert dict(rows(stored.read_stored(spark, table, NEWEST))) == want
    number, folders = stored.live_folders(spark, table)
    assert len(folders) <= 5
    named = {f"{table}/changes/{f['folder']}" for f in folders}
    unused = stored.unused_folders(spark, table)
    assert unused and not named & set(unused)


@pytest.mark.parametrize("broken", ["add_version", "_write_folder"])
def test_a_merge_that_breaks_off_loses_nothing_and_can_be_repeated(spark, tmp_path, monkeypatch, broken):
    schema = "submission_id long, person_id long, job_id long, submission_type string"
    table = str(tmp_path / "table")
    merges.merge_best_status(spark, table, spark.createDataFrame([(1, 1, 1, "lead"), (2, 1, 2, "offer")], schema))
    stored_rows = rows(merges.read_best_status(spark, table))
    batch = spark.createDataFrame([(3, 1, 1, "hired"), (4, 2, 2, "lead")], schema)

    def fails(*args):
        raise OSError("made-up failure")

    with monkeypatch.context() as patch:
        patch.setattr(stored, broken, fails)
        with pytest.raises(OSError):
            merges.merge_best_status(spark, table, batch)
    assert rows(merges.read_best_status(spark, table)) == stored_rows
    for _ in range(2):
        merges.merge_best_status(spark, table, batch)
    assert rows(merges.read_best_status(spark, table)) == [
        (1, 1, "hired", 1, 2), (1, 2, "offer", 2, 1), (2, 2, "lead", 8, 1)]


def test_two_writers_keep_both_changes(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "table")
    stored.replace_rows(spark, table, numbered(spark, 0, 9, "first"), ["id"])
    plain, met = stored.add_version, []

    def meets_another(spark, path, number, folders):
        if not met:
            met.append(number)
            stored.replace_rows(spark, table, numbered(spark, 20, 22, "other"), ["id"])
        return plain(spark, path, number, folders)

    monkeypatch.setattr(stored, "add_version", meets_another)
    stored.replace_rows(spark, table, numbered(spark, 30, 32, "mine"), ["id"])
    assert stored.read_stored(spark, table, NEWEST).count() == 13
